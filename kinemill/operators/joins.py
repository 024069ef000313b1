"""Join a large table with potentially skewed keys to a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinemill.sources.storage import materialize

BROADCAST_BYTES_SETTING = "spark.kinemill.broadcastBytes"
_BROADCAST_BYTES = 32 * 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from `left`."""
    aliases = {key: f"_other_{key}" for key in join_keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


class Lookup:
    """A materialized lookup table that is broadcast if its estimated size is within the threshold.

    Larger tables use a sort-merge join, where adaptive query execution splits skewed partitions.
    """

    def __init__(self, df: DataFrame, join_keys: Sequence[str]) -> None:
        self.table = materialize(df)
        self._keys = join_keys
        max_bytes = int(
            df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES))
        )
        (estimated_bytes,) = self.table.selectExpr(
            "sum(octet_length(to_json(struct(*))))"
        ).first()
        self.is_small = (estimated_bytes or 0) <= max_bytes

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table using null-safe equality on the join keys."""
        strategy = "broadcast" if self.is_small else "merge"
        return null_safe_join(df, self.table.hint(strategy), self._keys, how)
