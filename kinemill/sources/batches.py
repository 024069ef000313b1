"""Append-only Parquet tables with one partition per micro-batch or load.

    <root>/batch=000000007/bucket=19/part-....parquet

Files are never rewritten, and any Parquet reader can open these tables. Spark handles partition
discovery and pruning. Current rows are selected with a join or window function, as in `newest`.
"""

from collections.abc import Iterable, Sequence
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinemill.sources.storage import (
    drafting,
    exists,
    get_max_name,
    move,
    list_names,
    escape_glob,
)
from kinemill.sources.tables import create_small_table

# Allowed bucket counts per batch. A batch with n buckets uses bucket IDs n to 2n - 1.
_BUCKET_COUNTS = tuple(2**power for power in range(15))
_SINGLE_BUCKET_ROWS = 1_024


class BatchTable:
    """A table partitioned by `batch` and, if `key` is set, by a hash `bucket` of the key.

    The bucket count is chosen per batch. Bucket count and size both grow with the square root of
    the batch size, so key lookups scan a smaller fraction of larger batches while avoiding small
    files. `partition_cols` are additional schema columns to partition by.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        key: str | None = None,
        partition_cols: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._root = root
        self._key = key
        self._marks = partition_cols
        fields = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).fields
        self.columns = [field.name for field in fields]
        self._stored = (
            StructType([*fields]).add("batch", "long").add("bucket", "integer")
        )

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has already been appended."""
        return exists(self._spark, self._folder(batch_id))

    def last_batch(self) -> int:
        """Return the highest batch ID, or -1 if there are no batches."""
        return int(
            (get_max_name(self._spark, self._root, "batch=*") or "=-1").partition("=")[
                2
            ]
        )

    def first_mark(self, batch_id: int) -> int | None:
        """Return a batch's value for the first of `partition_cols`, or None if the batch is empty.

        Assumes that all rows in the batch have the same integer value.
        """
        names = list_names(self._spark, self._folder(batch_id), f"{self._marks[0]}=*")
        return next((int(name.partition("=")[2]) for name in names), None)

    def append(self, batch_id: int, df: DataFrame, row_count: int = 0) -> None:
        """Atomically append a batch of about `row_count` rows. Retries are idempotent."""
        if self.holds(batch_id):
            return
        df = df.select(*self.columns)
        partition_cols = [*self._marks]
        if self._key:
            target_buckets = isqrt(row_count // _SINGLE_BUCKET_ROWS)
            num_buckets = next(
                (count for count in _BUCKET_COUNTS if count >= target_buckets),
                _BUCKET_COUNTS[-1],
            )
            df = df.selectExpr("*", f"{self._bucket(num_buckets)} AS bucket")
            df = df.hint("rebalance", "bucket")
            partition_cols.append("bucket")
        with drafting(self._spark, f"{self._root}/_drafts") as staging_dir:
            df.write.partitionBy(*partition_cols).parquet(staging_dir)
            move(self._spark, staging_dir, self._folder(batch_id))

    def read(self) -> DataFrame:
        """Read all batches, including the `batch` column."""
        return self._scan([self._root]).drop("bucket")

    def of_batch(self, *batch_ids: int) -> DataFrame:
        """Read only the given batches, without listing the other partitions."""
        return self._scan(map(self._folder, batch_ids)).drop("bucket")

    def pruned_to(self, keys_df: DataFrame) -> DataFrame:
        """Read only the buckets that may contain the keys in the materialized `keys_df`.

        If `keys_df` has a `batch` column, only those batches are listed; if it is empty, none are.
        The result also includes rows for other keys in the same buckets.
        """
        if not exists(self._spark, self._root):
            return self.read()
        bucket_exprs = ", ".join(map(self._bucket, _BUCKET_COUNTS))
        pruning_cols = ["bucket", "batch"] if "batch" in keys_df.columns else ["bucket"]
        candidates = keys_df.selectExpr(
            *pruning_cols[1:], f"explode(array({bucket_exprs})) AS bucket"
        )
        partitions = candidates.agg(
            *(F.collect_set(name).alias(name) for name in pruning_cols)
        ).first()
        if not partitions.bucket:
            return self.of_batch()
        df = self._scan(
            map(self._folder, partitions.batch)
            if "batch" in pruning_cols
            else [self._root]
        )
        return df.filter(f"bucket IN ({', '.join(map(str, partitions.bucket))})").drop(
            "bucket"
        )

    def _bucket(self, num_buckets: int) -> str:
        return f"int({num_buckets} + pmod(xxhash64({self._key}), {num_buckets}))"

    def _folder(self, batch_id: int) -> str:
        return f"{self._root}/batch={batch_id:09d}"

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [
            escape_glob(folder) for folder in folders if exists(self._spark, folder)
        ]
        if not paths:
            return create_small_table(self._spark, [], self._stored)
        reader = self._spark.read.schema(self._stored).option("basePath", self._root)
        return reader.parquet(*paths).select(*self._stored.names)


def newest(df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows from each key's latest batch. Assumes few rows per key and batch."""
    latest_batch_expr = f"max(batch) OVER (PARTITION BY {', '.join(keys)}) AS _last"
    return df.selectExpr("*", latest_batch_expr).filter("batch = _last").drop("_last")
