"""Exact top-k inner product search over a sharded, impact-ordered index.

Vectors are partitioned round-robin into shards, so duplicates cause no skew, and each shard's index
is built and stored once. Queries are split into size-bounded batches (lanes) that are broadcast to
the stored indexes. Each lane searches the shards in waves that grow eightfold, using each query's
current k-th best match as the threshold for the next wave. Tasks emit only matches that beat it,
about 7 * k rows per query and wave, so the shuffle size doesn't scale with queries times shards.

Both inputs must have `vec_id` and an integer array `vector`. Edge cases:

- Rows with a null id or vector are ignored; `quantize` returns null for a vector with a null or
  non-finite component. Shorter vectors, including empty ones, are zero-padded.
- Score ties go to the smaller id, and a query never matches its own id. Duplicate vector rows are
  separate candidates, while queries are deduplicated by id, keeping the largest vector.
- Scores that could overflow 64 bits raise an error rather than wrap around.
- If either input is empty, so is the output. Extra columns never cause name conflicts.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinemill.llm.impact_index import ImpactIndex
from kinemill.session import run_concurrently
from kinemill.sources.storage import create_scratch_dir, stage
from kinemill.sources.tables import create_small_table

_MATCHES_SCHEMA = "query_id long, vec_id long, score long"
_RANKED_SCHEMA = "query_id long, rank int, vec_id long, score long"
_LANE_BYTES = 2**24
_LANES_AT_ONCE = 4


def quantize(embedding: Column | str, scale: float) -> Column:
    """Scale and floor each component. Return null if any component is null or non-finite."""
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 8192,
    lane_rows: int = 4096,
) -> DataFrame:
    """Return each query's top `k` matches as `query_id`, 1-based `rank`, `vec_id` and `score`."""
    return search_index(
        stage(build_index(vectors, shard_rows), "wave"), queries, k, lane_rows
    )


def build_index(vectors: DataFrame, shard_rows: int = 8192) -> DataFrame:
    """Build one row per shard with its `index` and `wave`. Store it partitioned by `wave`."""

    def build_shard_index(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            index = ImpactIndex(
                *_to_padded_matrix(pa.Table.from_batches(shard_batches))
            )
            yield pa.record_batch({"index": [index.to_bytes()]})

    num_shards = max(ceil(vectors.count() / shard_rows), 1)
    sharded = vectors.select("vec_id", "vector").dropna().repartition(num_shards)
    octal_digits = F.length(F.conv(F.spark_partition_id(), 10, 8))
    return sharded.mapInArrow(build_shard_index, "index binary").withColumn(
        "wave", octal_digits - 1
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int, lane_rows: int = 4096
) -> DataFrame:
    """Run the `top_k` search against a materialized index from `build_index`."""
    spark = index.sparkSession
    output_dir = create_scratch_dir(index.sparkSession)
    queries = queries.select("vec_id", "vector").dropna().groupBy("vec_id")
    queries = stage(queries.agg(F.max("vector").alias("vector")))
    num_queries, max_dim = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    (last_wave,) = index.agg(F.max("wave")).first()
    if not num_queries or last_wave is None:
        return create_small_table(spark, [], _RANKED_SCHEMA)
    num_lanes = ceil(
        max(num_queries / lane_rows, 8 * num_queries * max_dim / _LANE_BYTES)
    )
    # Query ids are unique, so hashing them balances the lanes.
    queries = queries.withColumn("lane", F.pmod(F.xxhash64("vec_id"), F.lit(num_lanes)))
    queries = stage(queries.repartition("lane"), "lane") if num_lanes > 1 else queries

    def search_lane(lane: int) -> None:
        query_ids, matrix = _to_padded_matrix(
            queries.filter(F.col("lane") == lane).toArrow().sort_by("vec_id")
        )
        top_matches = create_small_table(spark, [], _RANKED_SCHEMA)
        for wave in range(last_wave + 1):
            top_matches = _update_top_k(
                top_matches, index.filter(F.col("wave") == wave), query_ids, matrix, k
            )
            top_matches = stage(top_matches) if wave < last_wave else top_matches
        top_matches.write.parquet(f"{output_dir}/lane={lane}")

    for lane_group in batched(range(num_lanes), _LANES_AT_ONCE):
        run_concurrently(spark, *(partial(search_lane, lane) for lane in lane_group))
    return spark.read.schema(_RANKED_SCHEMA).parquet(output_dir).drop("lane")


def _update_top_k(
    top_matches: DataFrame,
    shards: DataFrame,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> DataFrame:
    """Merge matches from `shards` into a lane's top k. `query_ids` must be sorted ascending."""
    kth_matches = top_matches.filter(F.col("rank") == k).toArrow()
    thresholds, kth_vec_ids = np.full((2, len(query_ids)), np.iinfo(np.int64).min)
    positions = np.searchsorted(query_ids, kth_matches["query_id"])
    thresholds[positions], kth_vec_ids[positions] = (
        kth_matches["score"],
        kth_matches["vec_id"],
    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for serialized in (
            serialized for batch in batches for serialized in batch["index"]
        ):
            index = ImpactIndex.from_bytes(serialized.as_py())
            resized_queries = queries[:, : index.width]
            resized_queries = np.pad(
                resized_queries, [(0, 0), (0, index.width - resized_queries.shape[1])]
            )
            for hits in index.search(query_ids, resized_queries, k, thresholds):
                query_indices = np.searchsorted(query_ids, hits.query_id)
                wins_tie = (hits.score == thresholds[query_indices]) & (
                    hits.vec_id < kth_vec_ids[query_indices]
                )
                matches = pa.record_batch(list(hits[:3]), hits._fields[:3])
                yield matches.filter(
                    (hits.score > thresholds[query_indices]) | wins_tie
                )

    candidates = (
        shards.select("index")
        .mapInArrow(search_shards, _MATCHES_SCHEMA)
        .unionByName(top_matches.drop("rank"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_padded_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector ids and a matrix of the vectors, zero-padded to the same length."""
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    value_mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape, np.int64)
    matrix[value_mask] = pc.list_flatten(table["vector"]).to_numpy()
    return table["vec_id"].to_numpy().astype(np.int64), matrix
