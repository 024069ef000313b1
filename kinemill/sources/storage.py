"""Shared storage: checkpoints, scratch folders, small JSON files and write-once versions.

All I/O goes through the session's Hadoop file system, so paths resolve as they do for
`spark.read`. Only folders created by the current run are ever deleted.
"""

import atexit
import hashlib
import json
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_DONE_SUFFIX = ".done"
_RUN_PREFIX = "run"
_MANIFEST_FILE = "_contents.json"
_checkpoint_dir_lock = threading.Lock()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> Iterator[str]:
    """List the entry names matching a glob pattern. Yields nothing if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    # Hadoop's own globbing fails if any name in the folder contains a colon.
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    entries = fs.listStatus(hadoop_path, glob_filter) if fs.exists(hadoop_path) else []
    return (entry.getPath().getName() for entry in entries)


def get_max_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the greatest name that `list_names` would yield, without fetching the others."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder within one file system. The destination must not exist."""
    (fs, source), (_, target) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Could not move {path} to {new_path}")


def move_missing_entries(spark: SparkSession, folder: str, new_folder: str) -> None:
    """Move entries to `new_folder`, skipping existing ones. Meant for folders with few entries."""
    for name in sorted(list_names(spark, folder)):
        if not exists(spark, f"{new_folder}/{name}"):
            move(spark, f"{folder}/{name}", f"{new_folder}/{name}")


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a small dictionary as a new UTF-8 JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, indent=2, ensure_ascii=False).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a file written by `write_json`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def replace_file_suffix(
    spark: SparkSession, folder: str, suffix: str, new_suffix: str
) -> None:
    """Replace the suffix of the files that Spark has just written to a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    for entry in fs.listStatus(hadoop_path):
        if (name := entry.getPath().getName()).endswith(suffix):
            move(
                spark,
                f"{folder}/{name}",
                f"{folder}/{name.removesuffix(suffix)}{new_suffix}",
            )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            sc.setCheckpointDir(configured_dir or _get_local_fallback_dir(sc.master))
    return sc.getCheckpointDir()


def _get_local_fallback_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="kinemill-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so that it survives executor loss."""
    _get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a folder in shared storage that is deleted when the application exits."""
    folder = f"{_get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def stage(table: DataFrame, *partition_by: str) -> DataFrame:
    """Like `materialize`, but as Parquet, so that downstream reads get column pruning."""
    spark = table.sparkSession
    folder = f"{create_scratch_dir(spark)}/table"
    table.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a driver GC so that Spark cleans up the shuffle files of finished jobs.

    Cleanup only happens after a driver GC, and a busy cluster can run for a long time without one.
    """
    spark._jvm.System.gc()


@contextmanager
def staged(spark: SparkSession, table: DataFrame) -> Iterator[DataFrame]:
    """Yield a Parquet copy of `table` in shared storage, read by `spark` and deleted on exit."""
    with drafting(spark, _get_checkpoint_dir(spark)) as folder:
        table.write.parquet(folder)
        yield spark.read.schema(table.schema).parquet(folder)


@contextmanager
def drafting(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under `parent`, and delete anything left there on exit."""
    fs, hadoop_path = _get_fs_and_path(
        spark, staging_dir := f"{parent}/draft-{uuid.uuid4().hex}"
    )
    try:
        yield staging_dir
    finally:
        fs.delete(hadoop_path, True)


class VersionedFolder:
    """Numbered, write-once folders under a root. Supports one writer at a time.

    A version is committed by a marker file next to its folder, so readers never see a partial
    version and a failed run leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        markers = sorted(list_names(spark, root, f"*{_DONE_SUFFIX}"))
        self._finished = [
            (int(match[1]), f"{root}/{match[0]}")
            for marker in markers
            if (
                match := re.fullmatch(
                    r"(\d{9})-\w+-\w+", marker.removesuffix(_DONE_SUFFIX)
                )
            )
        ]

    def newest(self) -> str | None:
        """Return the folder of the latest committed version, if any."""
        return self._finished[-1][1] if self._finished else None

    def last_number(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return self._finished[-1][0] if self._finished else -1

    def folder_for(self, version: int, identity: str, kind: str) -> str:
        """Return the folder path for a version."""
        return f"{self._root}/{version:09d}-{identity}-{kind}"

    def finish(self, version: int, folder: str) -> None:
        """Commit a fully written folder as the latest version."""
        fs, hadoop_path = _get_fs_and_path(self._spark, folder)
        fs.create(hadoop_path.suffix(_DONE_SUFFIX), False).close()
        self._finished.append((version, folder))

    @contextmanager
    def writing(self, version: int, kind: str) -> Iterator[str]:
        """Yield a new folder path, and commit it as `version` if the block succeeds."""
        folder = self.folder_for(version, uuid.uuid4().hex[:12], kind)
        with _removed_on_failure(self._spark, folder):
            yield folder
        self.finish(version, folder)


@contextmanager
def _removed_on_failure(spark: SparkSession, new_folder: str) -> Iterator[None]:
    fs, hadoop_path = _get_fs_and_path(spark, new_folder)
    try:
        yield
    except BaseException:
        fs.delete(hadoop_path, True)
        raise


@contextmanager
def new_run(spark: SparkSession, output_dir: str | None) -> Iterator[str]:
    """Yield the output folder for a new run, which supersedes earlier runs once committed.

    Uses a scratch folder if no `output_dir` is given.
    """
    runs = VersionedFolder(spark, output_dir or create_scratch_dir(spark))
    with runs.writing(runs.last_number() + 1, _RUN_PREFIX) as folder:
        yield folder


def compute_run_id(*parts: object) -> str:
    """Return a short hash identifying a job, its input and its settings."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def run_once(
    spark: SparkSession,
    output_dir: str | None,
    identity: str,
    produce: Callable[[str], None],
) -> str:
    """Return the run folder for `identity`, producing it unless it is already the latest run.

    Outputs are staged and then moved as a whole, so the job is idempotent: however often it is
    killed or rerun, `output_dir` gains exactly one complete copy. A killed run leaves staged files
    there, under `_drafts`, only if the checkpoint folder is on a different file system.
    """
    runs = VersionedFolder(spark, output_dir := output_dir or create_scratch_dir(spark))
    version = runs.last_number()
    if (latest := runs.newest()) == runs.folder_for(version, identity, _RUN_PREFIX):
        return latest
    while True:
        folder = runs.folder_for(version := version + 1, identity, _RUN_PREFIX)
        if not exists(spark, folder):
            staging_dir = (
                f"{get_staging_dir(spark, output_dir)}/draft-{uuid.uuid4().hex}"
            )
            with _removed_on_failure(spark, staging_dir):
                produce(staging_dir)
                write_json(
                    spark,
                    f"{staging_dir}/{_MANIFEST_FILE}",
                    {"files": _count_files(spark, staging_dir)},
                )
                move(spark, staging_dir, folder)
        elif not _is_move_complete(spark, folder):
            continue
        runs.finish(version, folder)
        return folder


def resume_run(
    spark: SparkSession,
    output_dir: str | None,
    identity: str,
    complete: Callable[[str], None],
) -> str:
    """Like `run_once`, but `complete` writes in place and an interrupted run keeps its folder.

    `complete` may therefore find existing outputs. Readers see the run only after it returns.
    """
    runs = VersionedFolder(spark, output_dir or create_scratch_dir(spark))
    version = runs.last_number()
    if (folder := runs.folder_for(version, identity, _RUN_PREFIX)) != runs.newest():
        complete(folder := runs.folder_for(version + 1, identity, _RUN_PREFIX))
        runs.finish(version + 1, folder)
    return folder


def get_staging_dir(spark: SparkSession, output_dir: str) -> str:
    """Return a staging folder on the same file system as `output_dir`, so outputs can be moved."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    checkpoint_uri, output_uri = (
        _get_fs_and_path(spark, folder)[0].getUri()
        for folder in (checkpoint_dir, output_dir)
    )
    return (
        checkpoint_dir if checkpoint_uri.equals(output_uri) else f"{output_dir}/_drafts"
    )


def _is_move_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether an interrupted run finished its move, which is not atomic on object stores."""
    if not exists(spark, manifest_path := f"{folder}/{_MANIFEST_FILE}"):
        return False
    return _count_files(spark, folder) > read_json(spark, manifest_path)["files"]


def _count_files(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()


def get_latest_run(spark: SparkSession, output_dir: str) -> str:
    """Return the folder of the latest committed run under `output_dir`."""
    if latest := VersionedFolder(spark, output_dir).newest():
        return latest
    raise FileNotFoundError(f"No complete run below {output_dir}")
