"""Read and write folders of text files, preserving file names and line numbers.

Spark's data sources list and read the files, and Spark partitions and sorts the output lines.
`file_names` works around two Spark limitations: it skips certain input file names, and it can't
set output file names.

A *text* DataFrame has `source_file`, `header`, `lines` and `first_line_no` columns. The header is
a file's first non-empty line and is numbered 0. Empty lines aren't counted.
"""

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kinemill.functions import csv_text
from kinemill.functions.sql import columns
from kinemill.operators.joins import Lookup
from kinemill.session import run_concurrently
from kinemill.sources import file_names
from kinemill.sources.storage import (
    is_folder,
    materialize,
    list_names,
    qualify_path,
    stage,
    escape_glob,
)

WHOLE_FILE_BYTES_SETTING = "spark.kinemill.wholeFileBytes"
_WHOLE_FILE_BYTES = 8 * 2**20
_FILES_PER_WRITER = 256
_IS_UNSAFE_PATH = r"path IS NULL OR path RLIKE r'(\A|/)\.{0,2}(/|\z)'"

Transform = Callable[[DataFrame], DataFrame]


class TextFolder:
    """The files with a given suffix under a folder. The constructor lists but doesn't read them.

    `listing` holds each file's relative path (`source_file`), `size` and `modified` time.
    `fingerprint` changes whenever the listing does.
    """

    def __init__(self, spark: SparkSession, folder: str, suffix: str) -> None:
        if not is_folder(spark, folder):
            raise FileNotFoundError(f"There is no folder {folder}")
        self._spark = spark
        self._folder = folder
        self._suffix = suffix
        self._limit = int(
            spark.conf.get(WHOLE_FILE_BYTES_SETTING, str(_WHOLE_FILE_BYTES))
        )
        self._ordinary, self._skipped = run_concurrently(
            spark,
            lambda: self._scan("binaryFile", "content"),
            lambda: file_names.skipped_files(spark, folder, suffix),
        )
        self.listing = self._ordinary.select(*self._skipped.columns).union(
            self._skipped
        )
        self.file_count, self._odd_count, self._large_count, self.fingerprint = (
            self.listing.selectExpr(
                "count(*)",
                f"count_if({file_names.HAS_ODD_NAME})",
                f"count_if(size > {self._limit} AND NOT {file_names.HAS_ODD_NAME})",
                "bit_xor(xxhash64(source_file, size, modified))",
            ).first()
        )

    def text(self, header_transform: Transform = lambda df: df) -> DataFrame:
        """Read all files into a text DataFrame in a single scan.

        `header_transform` may add columns derived from `header`. It is not evaluated per line.
        """
        whole_files = self._ordinary.filter(f"size <= {self._limit}").selectExpr(
            "source_file",
            f"{csv_text.first_line('value')} AS header",
            "0L AS first_line_no",
            f"{csv_text.split_lines('value')} AS lines",
        )
        dfs = [header_transform(whole_files)]
        if self._large_count:
            raw_lines = self._scan("text", "value", lineSep="\n").filter(
                f"size > {self._limit}"
            )
            dfs.append(_add_line_numbers(raw_lines, header_transform))
        if self._odd_count:
            skipped_files = self._skipped.filter(file_names.HAS_ODD_NAME)
            dfs.append(
                header_transform(
                    file_names.read_skipped(
                        skipped_files, self._odd_count, self._folder
                    )
                )
            )
        return reduce(DataFrame.unionByName, dfs)

    def _scan(self, file_format: str, content_col: str, **options: str) -> DataFrame:
        """Scan the files that Spark can read natively. Filters on name and size prune files."""
        scheme_and_host = r"\A[^/]*(//[^/]*)?"
        root = re.sub(
            scheme_and_host, "", qualify_path(self._spark, self._folder)
        ).rstrip("/")
        path_expr = f"regexp_replace(_metadata.file_path, r'{scheme_and_host}', '')"
        return (
            self._spark.read.format(file_format)
            .options(
                recursiveFileLookup=True, pathGlobFilter=f"*{self._suffix}", **options
            )
            .load(escape_glob(self._folder))
            .selectExpr(
                f"substring(url_decode(replace({path_expr}, '+', '%2B')), {len(root) + 2}) source_file",
                "_metadata.file_size AS size",
                "unix_millis(_metadata.file_modification_time) AS modified",
                "_metadata.file_block_start AS split",
                f"string({content_col}) AS value",
            )
            .filter(f"size > 0 AND NOT {file_names.HAS_ODD_NAME}")
        )


def _add_line_numbers(raw_lines: DataFrame, header_transform: Transform) -> DataFrame:
    """Number the lines of files read in multiple input splits, without shuffling the lines.

    Each task assigns consecutive IDs to its lines. The IDs are staged with the lines and used to
    compute each split's offset.
    """
    lines = stage(
        raw_lines.selectExpr(
            "source_file", "split", r"trim(TRAILING '\r' FROM value) AS line"
        )
        .filter("line != ''")
        .selectExpr("*", "monotonically_increasing_id() AS place")
    )
    file_window = "OVER (PARTITION BY source_file ORDER BY split)"
    splits = materialize(
        lines.groupBy("source_file", "split")
        .agg(*columns(line_count="count(*)", place="min(place)"))
        .selectExpr("*", f"sum(line_count) {file_window} - line_count - place AS shift")
    )
    header_lookup = Lookup(
        splits.filter("place + shift = 0").select("place"), ["place"]
    )
    headers = header_lookup.join(lines, "left_semi").selectExpr(
        "source_file", "line AS header"
    )
    offsets = splits.select("source_file", "split", "shift").join(
        headers, "source_file"
    )
    return (
        Lookup(header_transform(offsets), ["source_file", "split"])
        .join(lines)
        .selectExpr("*", "place + shift AS first_line_no", "array(line) AS lines")
        .drop("split", "line", "place", "shift")
    )


def write_files(lines: DataFrame, folder: str, header: str | None = None) -> None:
    """Write one file per `path` to a new folder: the header, then each `line` in `position` order.

    Several columns may be given instead of `line`. They are comma-separated, with nulls as empty
    fields. Each task streams its files directly to their final paths. A partitioned write would
    create, commit and remove a folder per file, which takes far longer than writing a small file.
    """
    if any(list_names(lines.sparkSession, folder)):
        raise FileExistsError(f"The folder {folder} is not empty")
    paths = lines.select("path").distinct()
    file_count, invalid_row = paths.selectExpr(
        "count(*)", f"any_value(struct(path)) FILTER (WHERE {_IS_UNSAFE_PATH})"
    ).first()
    if invalid_row:
        raise ValueError(f"{invalid_row.path!r} is not a plain relative path")

    lines = lines.selectExpr("path", "* EXCEPT (path)")
    partitioned_lines = file_names.spread(lines, file_count, _FILES_PER_WRITER)
    sorted_lines = partitioned_lines.sortWithinPartitions("path", "position").drop(
        "position"
    )
    file_names.write_named(
        sorted_lines, folder, b"" if header is None else f"{header}\n".encode()
    )
