"""Writing tables and reports for people and for other tools."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinemill.functions.csv_text import escape_field
from kinemill.functions.sql import columns, literal
from kinemill.schema import SAMPLE_COLUMNS, SAMPLE_SCHEMA
from kinemill.sources.storage import VersionedFolder, escape_glob

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# Each write task sorts its samples by subject, which needs about 35 times their Parquet size.
_EXPORT_SPLIT_BYTES = "8m"
# Skip the shuffle if the existing partitioning yields at most _FILES_PER_SUBJECT files per subject,
# plus one extra file per _ROWS_PER_EXTRA_FILE rows.
_FILES_PER_SUBJECT = 2
_ROWS_PER_EXTRA_FILE = 100_000


def write_csv(table: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write UTF-8 CSV files with headers. Nulls become empty fields; empty strings are quoted."""
    table.write.options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv` losslessly."""
    # Without a sentinel nullValue, Spark also reads quoted empty strings as null.
    options = _CSV_OPTIONS | {"multiLine": True, "nullValue": uuid.uuid4().hex}
    reader = spark.read.options(**options, recursiveFileLookup=True).schema(schema)
    return reader.csv(escape_glob(folder))


def export_by_subject(samples: DataFrame, folder: str) -> None:
    """Write all sample columns as CSV, partitioned by subject.

    Shuffles only if subjects span enough input partitions to produce many small files. After
    rebalancing, a small subject gets one file and a large one is split across multiple tasks.
    """
    with _use_small_splits(samples.sparkSession):
        export_df = samples.selectExpr(
            *SAMPLE_COLUMNS, f"{_encode_folder_name('subject_id')} AS subject"
        )
        if _needs_repartition_by_subject(samples):
            export_df = export_df.hint("rebalance", "subject")
        write_csv(export_df, folder, ["subject"])


def _needs_repartition_by_subject(samples: DataFrame) -> bool:
    subject_partitions = samples.selectExpr(
        "subject_id", "spark_partition_id() AS task"
    )
    rows_per_file = subject_partitions.groupBy(*subject_partitions.columns).count()
    subject_stats = rows_per_file.groupBy("subject_id").agg(
        *columns(files="count(*)", rows="sum(count)")
    )
    max_files_expr = (
        f"{_FILES_PER_SUBJECT} * count(*) + sum(rows) / {_ROWS_PER_EXTRA_FILE}"
    )
    return subject_stats.selectExpr(
        f"coalesce(sum(files) > {max_files_expr}, false)"
    ).first()[0]


@contextmanager
def _use_small_splits(spark: SparkSession) -> Iterator[None]:
    previous_split_size = spark.conf.get(_SPLIT_SETTING)
    spark.conf.set(_SPLIT_SETTING, _EXPORT_SPLIT_BYTES)
    try:
        yield
    finally:
        # With concurrent exports, only the first one saw the session's original value.
        if previous_split_size != _EXPORT_SPLIT_BYTES:
            spark.conf.set(_SPLIT_SETTING, previous_split_size)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read samples written by `export_by_subject`, using the latest run of a versioned folder."""
    return read_csv(
        spark, VersionedFolder(spark, folder).newest() or folder, SAMPLE_SCHEMA
    )


def write_matrices(
    cells: DataFrame,
    row_key: str,
    column_key: str,
    value: str,
    folder: str,
    keys: Sequence[str] = (),
) -> None:
    """Write a dense grid of cells as a CSV matrix with sorted axes, one per `keys` group.

    Each matrix has its own set of columns, which a pivot cannot produce.
    """

    def build_line_expr(label_expr: str, field: str) -> str:
        escaped_cell = escape_field(f"string(cell.{field})")
        return f"concat_ws(',', {escape_field(label_expr)}, transform(cells, cell -> {escaped_cell}))"

    partition_exprs = [
        f"{_encode_folder_name(f'string({key})')} AS {key}" for key in keys
    ]
    # Emit the header with every row, using a null sort key so that it sorts first.
    header_and_row = f"stack(2, NULL, {build_line_expr(literal(row_key), column_key)}, {row_key}, {build_line_expr(row_key, value)})"
    lines_df = (
        cells.groupBy(*keys, row_key)
        .agg(*columns(cells=f"sort_array(collect_list(struct({column_key}, {value})))"))
        .selectExpr(*partition_exprs, f"{header_and_row} AS (place, line)")
    )
    partitioned_df = lines_df.repartition(*keys) if keys else lines_df.repartition(1)
    sorted_df = (
        partitioned_df.distinct().sortWithinPartitions(*keys, "place").drop("place")
    )
    sorted_df.write.partitionBy(*keys).text(folder)


def write_overview(overview: DataFrame, sections: Sequence[str], folder: str) -> None:
    """Write a profile as one JSON document: totals, then each section in descending order."""

    def build_section_expr(name: str, entry_fields: str) -> str:
        items_expr = (
            f"collect_list(IF(section = '{name}', struct(-amount, item, amount), NULL))"
        )
        return f"transform(sort_array({items_expr}), it -> struct({entry_fields}))"

    count_fields = "it.item AS value, bigint(it.amount) AS row_count"
    document_exprs = {
        "totals": f"map_from_entries({build_section_expr('totals', count_fields)})",
        **{name: build_section_expr(name, count_fields) for name in sections},
        "missing_rate": f"map_from_entries({build_section_expr('missing_rate', 'it.item, it.amount')})",
    }
    overview.agg(*columns(document_exprs)).write.json(folder, ignoreNullFields=False)


def write_class_reports(scores: DataFrame, keys: Sequence[str], folder: str) -> None:
    """Write a `class_scores` table as one nested JSON document per `keys` group."""
    metrics_expr = "struct(precision_score AS precision, recall_score AS recall, f1_score, support)"
    per_class_expr = f"collect_list(IF(row_kind = 'class', struct(class_name, {metrics_expr}), NULL))"
    average_exprs = {
        kind: f"max(IF(row_kind = '{kind}', {metrics_expr}, NULL))"
        for kind in ("macro_avg", "weighted_avg")
    }
    reports_df = scores.groupBy(*keys).agg(
        *columns(
            classes=f"map_from_entries(sort_array({per_class_expr}))",
            accuracy="max(accuracy)",
        ),
        *columns(average_exprs),
    )
    encoded_keys = ", ".join(_encode_folder_name(f"string({key})") for key in keys)
    output_df = reports_df.selectExpr("*", f"concat_ws('.', {encoded_keys}) AS report")
    output_df.write.partitionBy("report").json(folder)


def _encode_folder_name(text: str) -> str:
    """Build a SQL expression that encodes any string or null as a unique, filesystem-safe name."""
    sanitized_prefix = rf"left(regexp_replace({text}, r'[^\w-]', '_'), 64)"
    return rf"""CASE
        WHEN {text} IS NULL THEN '~null'
        WHEN {text} RLIKE r'\A[\w-]{{1,64}}\z' THEN {text}
        ELSE {sanitized_prefix} || '~' || md5({text})
    END"""
