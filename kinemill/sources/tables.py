"""Helpers for reading a data folder's Parquet tables and creating small DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinemill.schema import TABLE_SCHEMAS
from kinemill.session import apply_sql_defaults


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema. Missing columns are null."""
    return (
        apply_sql_defaults(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def get_table_file_stats(spark: SparkSession, data_dir: str, name: str) -> Row:
    """Return a table's `size` in bytes and a `fingerprint` that changes when any file changes."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return (
        reader.load(f"{data_dir}/{name}.parquet")
        .selectExpr(
            "coalesce(sum(length), 0) AS size",
            "bit_xor(xxhash64(path, length, modificationTime)) AS fingerprint",
        )
        .first()
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame (e.g. of model parameters) that needs no Python worker to read."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
