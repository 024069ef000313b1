"""Readers for the corpus tables, and helpers for passing their columns through an operator.

documents   doc_id, text, lang, source, n_chars
labels      doc_id, quality, toxic
pages       page_id, url, html
embeddings  vec_id, embedding
benchmark   item_id, text
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from kinemill.functions.sql import identifier
from kinemill.session import apply_sql_defaults

# Minimum on-disk size worth a task, and the file size above which to expect multiple row groups.
_LEAST_TASK_BYTES, _ROW_GROUP_BYTES = 2**19, 2**27


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, including any extra columns."""
    return apply_sql_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table like `read_corpus_table`, repartitioning small inputs for CPU-bound work.

    Each row group is read by a single task, so a few small files would leave most cores idle. The
    table is repartitioned only in that case.
    """
    df = read_corpus_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    files = spark.read.format("binaryFile").load(f"{data_dir}/{name}.parquet")
    file_sizes = [size for (size,) in files.select("length").take(num_cores)]
    num_row_groups = sum(ceil(size / _ROW_GROUP_BYTES) for size in file_sizes)
    num_partitions = min(num_cores, sum(file_sizes) // _LEAST_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions >= 2 * num_row_groups > 0
        else df
    )


def alias_to_internal_names(df: DataFrame) -> list[Column]:
    """Alias all columns to positional names that cannot collide with an operator's columns."""
    return [
        F.col(identifier(name)).alias(f"_{index}")
        for index, name in enumerate(df.columns)
    ]


def restore_column_names(df: DataFrame) -> list[Column]:
    """Alias the columns from `alias_to_internal_names` back to their original names in `df`."""
    return [F.col(f"_{index}").alias(name) for index, name in enumerate(df.columns)]


def cogroup_tables(
    left: DataFrame, right: DataFrame, keys: Sequence[str], num_partitions: int
) -> PandasCogroupedOps:
    """Cogroup two DataFrames, which may share lineage, with an explicit partition count.

    Adaptive query execution coalesces by size and would put many small, costly groups in one task.
    """
    repartitioned = (
        df.toDF(*df.columns).repartition(num_partitions, *keys) for df in (left, right)
    )
    left_grouped, right_grouped = (df.groupBy(*keys) for df in repartitioned)
    return left_grouped.cogroup(right_grouped)
