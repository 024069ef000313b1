"""Mix sources to target weights with Sainte-Laguë apportionment, using only DataFrame operations.

The mix is a sequence of shards, each with a fixed number of equal-sized blocks of words. Blocks are
allocated one at a time to the source with the highest quotient `target / (2 * blocks so far + 1)`,
which gives each source an integer quota per shard and keeps every prefix of the mix proportional.

The blocks are then sampled. A source's documents, in seeded order, form a circular sequence of
words. Its quotas are filled with consecutive blocks from a seeded starting block, so no word is
repeated until a full epoch is complete, and only documents at a quota boundary are split.

Documents must have `doc_id` and `source` columns. Edge cases are handled as follows:

- Null is treated as a regular source. A source without a positive weight contributes nothing.
- A null size counts as 0, so the document is never sampled. A long document may span many shards.
- Duplicate rows and rows with a null id are each treated as a separate document.
- Ties between quotients are broken by source in ascending order, nulls last.
- Empty input gives empty output, and extra columns never collide with internal column names.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinemill.llm.tables import restore_column_names, alias_to_internal_names
from kinemill.operators.joins import Lookup, null_safe_join
from kinemill.operators.ordering import number_rows
from kinemill.sources.storage import materialize, stage

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The block size is reduced if the mix is too small to average this many blocks per source.
_MIN_BLOCKS_PER_SOURCE = 1024
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `total_share` times the corpus, capped at `max_epochs` per source."""

    total_share: float = 1.5
    max_epochs: int = 2
    block_words: int = 128
    shard_blocks: int = 2**17
    # Approximate documents per shuffle bucket. Bucketing avoids sorting a whole source in one task.
    bucket_rows: int = 4096
    seed: int = 42


class _MixPlan(NamedTuple):
    """A mix plan derived from bucket-level totals. Its tables measure in words, not blocks."""

    # `rows` holds the bucketed documents; `buckets` holds each bucket's source totals and offsets.
    rows: DataFrame
    buckets: Lookup
    quotas: Lookup
    sources: int
    blocks: int
    block_words: int


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern` over the sorted sources, nulls last."""
    sources = materialize(docs.select("source").distinct()).withColumn(
        "last", F.isnull("source")
    )
    weight = F.lit([float(weight) for weight in pattern])[F.col("turn") % len(pattern)]
    numbered_sources = number_rows(sources, [], ["last", "source"], "turn")
    return numbered_sources.select("source", weight.alias("weight"))


def add_capped_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add a `target` column to a materialized table of sources with `source_size` and `weight`.

    Any excess over a source's cap is redistributed by weight until no source exceeds its cap.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        num_capped, uncapped_weight, remaining = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(~is_capped, weight)),
            F.sum("source_size") * float(total_share)
            - F.sum(F.when(is_capped, cap).otherwise(0)),
        ).first()
        if num_capped == prev_num_capped or uncapped_weight is None:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = max(words_per_weight, remaining / uncapped_weight)
        prev_num_capped = num_capped


def compute_shard_quotas(
    shares: DataFrame, num_blocks: int, shard_blocks: int
) -> DataFrame:
    """Compute the block `quota` and its starting offset, `first_block`, per `source` and `shard`.

    `shares` has each source's positive `target` and its `share` of all targets. With `n` sources,
    a source's allocation of the first `h` blocks is between its share of `h - n/2` and `h + n/2`.
    Only the quotients within those bounds are ranked, so the cost is independent of shard size.
    """
    margin = shares.count() / 2 + 1
    last_shard = max(ceil(num_blocks / shard_blocks) - 1, 0)
    shard_end = F.least((F.col("shard") + 1) * shard_blocks, F.lit(num_blocks))
    guaranteed_blocks = F.greatest(
        F.floor(F.col("share") * (shard_end - margin)), F.lit(0)
    )
    candidate_blocks = F.sequence(
        "certain", F.ceil(F.col("share") * (shard_end + margin))
    )
    shard_window = Window.partitionBy("shard")
    quotient = F.col("target") / (2 * F.col("block") + 1)
    rank_window = shard_window.orderBy(quotient.desc(), F.asc_nulls_last("source"))
    source_window = Window.partitionBy("source").orderBy("shard")
    return (
        shares.repartition("source")
        .withColumn("shard", F.expr(f"explode(sequence(0L, {last_shard}L))"))
        .withColumn("certain", guaranteed_blocks)
        .withColumn("open", shard_end - F.sum("certain").over(shard_window))
        .withColumn("block", F.explode(candidate_blocks))
        .withColumn("won", F.row_number().over(rank_window) <= F.col("open"))
        .groupBy("shard", "source")
        .agg((F.max("certain") + F.count_if("won")).alias("end_block"))
        .withColumn("first_block", F.lag("end_block", 1, 0).over(source_window))
        .selectExpr(
            "source", "shard", "first_block", "end_block - first_block AS quota"
        )
        .filter("quota > 0")
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Build the mix, returning one row per span of words that a shard samples from a document.

    The columns are the document's `row`, `source`, `size` and `place` (its position in the source);
    the `source_size`, `target` and effective `block_words`; and the span's `shard`, `first_word`
    and `end_word` (exclusive). A document that is not sampled gets a single row in which the last
    three are null.
    """
    plan = _build_mix_plan(docs, size, weights, settings)

    def estimate_shard(word_offset: Column, margin: float) -> Column:
        block_index = (F.floor(word_offset / plan.block_words) + 0.5) / F.col(
            "share"
        ) + margin
        clamped_index = F.least(F.greatest(block_index, F.lit(0)), F.lit(plan.blocks))
        return F.floor(clamped_index / settings.shard_blocks)

    # A block's position in the mix is known to within half the number of sources, so a document's
    # quotas can be found with an equi-join, usually on a single candidate shard.
    start = F.col("start")
    end = F.col("start") + F.col("size")
    margin = plan.sources / 2 + 1
    shards = F.sequence(estimate_shard(start, -margin), estimate_shard(end, margin))
    first_word = F.greatest(start, "quota_start") - start
    end_word = F.least(end, "quota_end") - start
    df = _placed(plan.rows, plan.buckets)
    df = df.withColumn("start", F.explode_outer(_selected_start_offsets(settings)))
    df = df.withColumn("shard", F.explode_outer(F.when(start.isNotNull(), shards)))
    return (
        plan.quotas.join(df, "left")
        .withColumns({"first_word": first_word, "end_word": end_word})
        .filter("start IS NULL OR quota_start IS NOT NULL AND first_word < end_word")
        .select(
            F.struct(restore_column_names(docs)).alias("row"),
            *("source", "size", "place", "source_size", "target"),
            F.lit(plan.block_words).alias("block_words"),
            *("shard", "first_word", "end_word"),
        )
    )


def mix_whole_documents(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Build a mix of whole documents, emitting a document each time its middle word is sampled.

    A source's sampled range starts and ends in at most two buckets, so only their documents are
    shuffled for numbering. Within any other bucket, all documents are sampled equally often.
    """
    plan = _build_mix_plan(docs, size, weights, settings)
    source_size = F.col("source_size")
    sample_size = F.col("source_taken")
    bucket_start = F.col("words_before")

    def repeat_per_epoch(df: DataFrame, word_offset: Column) -> DataFrame:
        relative_offset = F.pmod(
            word_offset - F.col("origin"), F.greatest(source_size, F.lit(1))
        )
        offsets = F.array(
            *(
                relative_offset + epoch * source_size
                for epoch in range(settings.max_epochs)
            )
        )
        offsets = F.filter(offsets, lambda offset: offset < sample_size)
        return (
            df.filter("size > 0")
            .withColumn("lap", F.explode(offsets))
            .select(restore_column_names(docs))
        )

    sample_bounds = F.col("origin"), F.pmod(
        F.col("origin") + sample_size, F.greatest(source_size, F.lit(1))
    )
    is_boundary = F.exists(
        F.array(*sample_bounds),
        lambda x: (bucket_start < x) & (x < bucket_start + F.col("words")),
    )
    join_keys = ["source", "bucket"]
    buckets = plan.buckets.table.filter(sample_size > 0)
    boundary_buckets = Lookup(buckets.filter(is_boundary), join_keys)
    whole_buckets = Lookup(
        buckets.filter(~is_boundary).select(
            *join_keys, source_size, sample_size, bucket_start, "origin"
        ),
        join_keys,
    )
    boundary_docs = _placed(boundary_buckets.join(plan.rows, "semi"), boundary_buckets)
    midpoint = F.expr("offset + size DIV 2")
    return repeat_per_epoch(whole_buckets.join(plan.rows), bucket_start).union(
        repeat_per_epoch(boundary_docs, midpoint)
    )


def _build_mix_plan(
    docs: DataFrame, size: Column, weights: DataFrame, settings: MixSettings
) -> _MixPlan:
    bucketed_docs = _assign_buckets(docs, size, settings)
    buckets = bucketed_docs.groupBy("source", "bucket")
    buckets = stage(
        buckets.agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    )
    sources = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources = stage(null_safe_join(sources, weights, ["source"], "left"))
    sources = add_capped_targets(sources, settings.total_share, settings.max_epochs)

    total_target, num_sources = sources.selectExpr(
        "coalesce(sum(target), 0D)", "count(*)"
    ).first()
    # Round off floating-point error so that summation order cannot affect block allocation.
    total_target = float(f"{total_target:.12g}")
    block_words = max(
        1,
        min(
            settings.block_words,
            int(total_target / max(num_sources, 1) / _MIN_BLOCKS_PER_SOURCE),
        ),
    )
    num_blocks = round(total_target / block_words)
    sources = sources.withColumn("share", F.try_divide("target", F.lit(total_target)))
    quotas = compute_shard_quotas(
        sources.filter("target > 0"), num_blocks, settings.shard_blocks
    )
    # Truncate a source's last block so that rounding up never exceeds its cap.
    quotas = null_safe_join(quotas, sources, ["source"], "inner").selectExpr(
        "source",
        "shard",
        f"first_block * {block_words} AS quota_start",
        f"least((first_block + quota) * {block_words}, source_size * {settings.max_epochs}) AS quota_end",
    )
    quotas = Lookup(quotas, ["source", "shard"])
    sample_sizes = quotas.table.groupBy("source").agg(
        F.max("quota_end").alias("source_taken")
    )
    blocks_per_epoch = F.greatest(F.floor(F.col("source_size") / block_words), F.lit(1))
    origin = (
        F.pmod(F.xxhash64(F.lit(settings.seed), "source"), blocks_per_epoch)
        * block_words
    )
    sources = null_safe_join(sources, sample_sizes, ["source"], "left").withColumn(
        "origin", origin
    )

    source_window = (
        Window.partitionBy("source").orderBy("bucket").rowsBetween(*_CUMULATIVE_FRAME)
    )
    offset_cols = {
        f"{c}_before": F.sum(c).over(source_window) - F.col(c)
        for c in ("rows", "words")
    }
    buckets = null_safe_join(
        buckets.withColumns(offset_cols), sources, ["source"], "inner"
    )
    return _MixPlan(
        bucketed_docs,
        Lookup(buckets, ["source", "bucket"]),
        quotas,
        num_sources,
        num_blocks,
        block_words,
    )


def _assign_buckets(docs: DataFrame, size: Column, settings: MixSettings) -> DataFrame:
    df = docs.select(
        *alias_to_internal_names(docs),
        "source",
        F.greatest(size, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(settings.seed), "doc_id").alias("ticket"),
    )
    num_buckets = F.ceil(F.count("*") / settings.bucket_rows).alias("buckets")
    df = Lookup(docs.groupBy("source").agg(num_buckets), ["source"]).join(df)
    return df.withColumn("bucket", F.pmod("ticket", "buckets")).drop("buckets")


def _placed(df: DataFrame, buckets: Lookup) -> DataFrame:
    """Add each document's zero-based index (`place`) and word `offset` within its source."""
    bucket_window = Window.partitionBy("source", "bucket").orderBy("ticket", "size")
    bucket_window = bucket_window.rowsBetween(*_CUMULATIVE_FRAME)
    df = df.select(
        "*",
        (F.row_number().over(bucket_window) - 1).alias("place"),
        (F.sum("size").over(bucket_window) - F.col("size")).alias("offset"),
    )
    return buckets.join(df).withColumns(
        {
            "place": F.expr("place + rows_before"),
            "offset": F.expr("offset + words_before"),
        }
    )


def _selected_start_offsets(settings: MixSettings) -> Column:
    """Return a document's start offset in its source's sample, for each epoch that includes it."""
    relative_offset = F.col("offset") - F.col("origin")
    source_size = F.col("source_size")
    starts = [
        relative_offset + epoch * source_size
        for epoch in range(settings.max_epochs + 1)
    ]
    size = F.col("size")
    sample_size = F.col("source_taken")
    return F.filter(
        F.array(*starts), lambda x: (size > 0) & (x + size > 0) & (x < sample_size)
    )
