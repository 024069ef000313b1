"""Partition a mixed corpus into training shards using only DataFrame operations.

Shards are roughly equal in size and preserve the corpus's source proportions, with blocks
apportioned by the Sainte-Laguë method. Rows within a shard are in seeded random order, so sources
interleave and copies of a document are placed independently. The layout is computed from hashes
and sizes, so the full rows are shuffled only into their final order.

Rows must have a `source` column. Edge cases:

- Each row is assigned exactly once, to the shard it overlaps most. Rows are never split, so a
  source may miss its quota by half a row at either end.
- Null is a valid source, and a null or zero size counts as 1.
- Empty input produces empty output. Existing `shard` and `position` columns are overwritten.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinemill.functions.sql import identifier
from kinemill.llm.mixing import MixSettings, mix_sources
from kinemill.llm.tables import restore_column_names, alias_to_internal_names
from kinemill.operators.joins import Lookup
from kinemill.sources.storage import stage

_MAX_TASKS = 2**17


def assign_shards(
    df: DataFrame, size: Column, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Assign each row a 0-based `shard` and a `position` in [0, 1), and sort by both."""
    payload = df.drop("shard", "position")
    staged_df = df.select(
        *alias_to_internal_names(payload),
        "source",
        F.greatest(size, F.lit(1)).cast("long").alias("size"),
        _content_hash(payload).alias("content"),
        F.monotonically_increasing_id().alias("serial"),
    )
    staged_df = stage(staged_df)
    assignments = Lookup(_compute_shard_positions(staged_df, settings), ["serial"])
    (last_shard,) = assignments.table.selectExpr("coalesce(max(shard), 0)").first()
    # Whole blocks may leave a source's last few words unassigned; default to the last shard.
    shard = F.coalesce("shard", F.lit(last_shard)).alias("shard")
    sharded = assignments.join(staged_df).select(
        *restore_column_names(payload), shard, "position"
    )
    num_partitions = min(
        max(last_shard + 1, df.sparkSession.sparkContext.defaultParallelism), _MAX_TASKS
    )
    partition_id = F.floor(
        (F.col("shard") + F.col("position")) * (num_partitions / (last_shard + 1))
    ).cast("int")
    return sharded.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shard", "position"
    )


def _compute_shard_positions(staged_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute a `shard` and `position` per row. Duplicate rows share their smallest `serial`."""
    distinct_rows = staged_df.groupBy("source", "size", "content")
    distinct_rows = distinct_rows.agg(
        F.min("serial").alias("serial"), F.count("*").alias("copies")
    )
    copies = distinct_rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    copies = stage(
        copies.selectExpr("source", "size", "serial", "xxhash64(content, copy) doc_id")
    )
    weights = copies.groupBy("source").agg(F.sum("size").cast("double").alias("weight"))
    single_epoch_settings = replace(settings, total_share=1, max_epochs=1)
    sort_hash = F.xxhash64("doc_id", F.lit(settings.seed))
    return (
        mix_sources(copies, F.col("size"), weights, single_epoch_settings)
        .groupBy("row.serial", "row.doc_id")
        .agg(F.expr("max(struct(end_word - first_word, shard)).shard AS shard"))
        .select(
            "serial",
            "shard",
            (F.shiftrightunsigned(sort_hash, 11) / 2**53).alias("position"),
        )
    )


def _content_hash(df: DataFrame) -> Column:
    """Hash all columns, handling nulls (which Spark skips) and maps and variants (unsupported)."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        column = F.col(identifier(name))
        is_hashable = "map<" not in dtype and "variant" not in dtype
        hash_inputs += [
            column.isNull(),
            column if is_hashable else column.cast("string"),
        ]
    return F.xxhash64(*hash_inputs)
