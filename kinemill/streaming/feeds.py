"""Streaming sources: a folder of incoming Parquet files, or a replayed archive."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from kinemill.operators.ordering import num_sort_tasks
from kinemill.session import apply_sql_defaults
from kinemill.sources.storage import (
    VersionedFolder,
    exists,
    move,
    read_json,
    write_json,
)

BATCH_BYTES_SETTING = "spark.kinemill.batchBytes"
_BATCH_BYTES = 64 * 2**30
_FILE_BYTES = 64 * 2**20
_MIN_REPLAY_BATCHES = 3
_PLAN_FILE = "plan.json"


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving under `folder`, oldest first, in size-limited batches.

    Files may overlap in time. Streaming job results do not depend on how the input is split.
    """
    reader = (
        apply_sql_defaults(spark)
        .readStream.schema(schema)
        .option("recursiveFileLookup", True)
    )
    return reader.option(
        "maxBytesPerTrigger", batch_bytes or _get_batch_bytes(spark)
    ).parquet(folder)


def for_each_batch(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` with each micro-batch and its batch ID."""
    writer = stream.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{folder}/progress")


def replay(
    archive: DataFrame,
    arrival_expr: str,
    job: Callable[[DataFrame], DataStreamWriter],
    folder: str,
    archive_bytes: int = 0,
) -> None:
    """Replay an archived table through a streaming job in its original arrival order.

    `arrival_expr` defines the order. The archive is split into at least three batches, targeting the
    configured batch size, which are moved into the source folder one at a time. All state is stored
    in `folder`, so calling again after an interruption resumes from the unfinished batch.
    """
    spark = archive.sparkSession
    feed_dir = f"{folder}/feed"
    pending_dir = _split_into_replay_batches(
        archive, arrival_expr, f"{folder}/waiting", archive_bytes
    )

    def process_available() -> None:
        # Replay batches are already size-limited, so read each one as a single micro-batch.
        stream = read_feed(spark, feed_dir, archive.schema, batch_bytes=2**63 - 1)
        query = job(stream).trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    if exists(spark, feed_dir):
        process_available()
    for batch_index in range(
        read_json(spark, f"{pending_dir}/{_PLAN_FILE}")["deliveries"]
    ):
        if exists(spark, batch_dir := f"{pending_dir}/rows/delivery={batch_index}"):
            move(spark, batch_dir, f"{feed_dir}/{batch_index:09d}")
            process_available()


def _get_batch_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(_BATCH_BYTES)))


def _split_into_replay_batches(
    archive: DataFrame, arrival_expr: str, root: str, archive_bytes: int
) -> str:
    """Range-partition an archive by arrival, writing the batches only once. Return their folder."""
    spark = archive.sparkSession
    versions = VersionedFolder(spark, root)
    if versions.last_number() < 0:
        num_batches = max(
            _MIN_REPLAY_BATCHES, ceil(archive_bytes / _get_batch_bytes(spark))
        )
        # Each task sorts one file's rows, and a full-size file of readings holds millions of them.
        num_files = max(1, archive_bytes / _FILE_BYTES, num_sort_tasks(archive.count()))
        files_per_batch = ceil(num_files / num_batches)
        partitioned = archive.repartitionByRange(
            num_batches * files_per_batch, F.expr(arrival_expr)
        )
        batched = partitioned.selectExpr(
            "*", f"spark_partition_id() DIV {files_per_batch} AS delivery"
        )
        with versions.writing(0, "deliveries") as folder:
            batched.write.partitionBy("delivery").parquet(f"{folder}/rows")
            write_json(spark, f"{folder}/{_PLAN_FILE}", {"deliveries": num_batches})
    return versions.newest()
