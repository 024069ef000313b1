"""Batch top-k document retrieval with integer BM25 and pipelined, term-partitioned evaluation.

Terms are partitioned into a few *stages* by document frequency, rarest first. Queries are batched
into *bundles*, which hold a sparse accumulator for each query and document seen so far. At each
stage, a bundle is cogrouped with that stage's postings, and their score contributions are added to
the accumulators (Moffat, Webber, Zobel and Baeza-Yates, 2007).

Each (bundle, index block) pair has its own pipeline, which avoids task skew from frequent terms and
queries with many matches. Pruning is exact: an accumulator is dropped only if all remaining terms
together could not raise it to the k-th best score in its block.

Given N documents with terms and L terms in total, a term with document frequency df has weight
w = floor(1000 ln((2N + 2) / (2 df + 1))). A document of n terms has norm m = 25 + (75 n N) div L,
and each query term, including repeats, adds w * ((10^9 tf) div (1000 tf + 8 m)).

Documents need an integer `doc_id` and `text`; queries need `item_id` and `text`. Edge cases:

- A null or empty text has no terms. Such a document is excluded from N, and such a query returns
  no results, like any query whose scores are all 0. Long texts are not truncated.
- Ties are broken by ascending `doc_id`, nulls last.
- Duplicate document rows are all counted and ranked. Query rows are deduplicated, and different
  texts with the same `item_id` are ranked separately.
- If either input is empty, so is the output. Extra columns never conflict, whatever their names.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from kinemill.functions.sql import columns, literal
from kinemill.llm.postings import (
    FREQUENCY,
    PLACE,
    InvertedIndex,
    build_index,
    extract_terms,
)
from kinemill.llm.tables import cogroup_tables
from kinemill.operators.joins import Lookup
from kinemill.sources.storage import stage

# A term's score contribution is always less than its weight times this scale.
_SATURATION_SCALE = 10**6
_ACCUMULATOR_DTYPE = np.dtype([("place", PLACE), ("score", "<i8")])
_PIPELINE_KEYS = ("block", "bundle")
_PIPELINES_PER_TASK = 8
_HITS_SCHEMA = pa.schema(
    dict(bundle=pa.int64(), slot=pa.int32(), doc_id=pa.int64(), score=pa.int64())
)


@dataclass(frozen=True)
class RankingConfig:
    """BM25 parameters, plus partitioning settings that do not affect results."""

    length_percent: int = 75
    # BM25 k1 in tenths: the term frequency at which a contribution reaches half its maximum.
    saturation_tenths: int = 8
    # Document frequency cutoffs between stages, as fractions of the document count.
    stage_shares: tuple[float, ...] = (0.02, 0.2)
    bundle_items: int = 256
    block_docs: int = 16_384


def search_documents(
    docs: DataFrame, queries: DataFrame, k: int, config: RankingConfig = RankingConfig()
) -> DataFrame:
    """Return the top k documents per query: `item_id`, 1-based `rank`, `doc_id` and `score` > 0."""
    bundled_queries = _bundle_queries(queries, config)
    index = build_index(
        docs, bundled_queries.selectExpr("explode(terms) AS term"), config.block_docs
    )
    return _search(index, bundled_queries, k, config)


def search_index(
    index: InvertedIndex,
    queries: DataFrame,
    k: int,
    config: RankingConfig = RankingConfig(),
) -> DataFrame:
    """Search a prebuilt, reusable index, with the same output as `search_documents`."""
    return _search(index, _bundle_queries(queries, config), k, config)


def _bundle_queries(queries: DataFrame, config: RankingConfig) -> DataFrame:
    """Deduplicate queries, extract their `terms`, and assign each a `bundle` and a `slot` in it."""
    bundle_count = max(1, ceil(queries.count() / config.bundle_items))
    return stage(
        queries.select("item_id", "text")
        .distinct()
        .selectExpr("*", f"pmod(xxhash64(item_id, text), {bundle_count}) AS bundle")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY bundle ORDER BY item_id, text) - 1 slot",
        )
        .select("item_id", "bundle", "slot", extract_terms("text").alias("terms"))
    )


def _search(
    index: InvertedIndex, queries: DataFrame, k: int, config: RankingConfig
) -> DataFrame:
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    block_count, doc_count, term_count = index.blocks.selectExpr(
        "count(*)",
        "coalesce(sum(size(lengths)), 0)",
        "coalesce(sum(aggregate(lengths, 0L, (total, n) -> total + n)), 1)",
    ).first()
    routes = Lookup(_routes(index.postings, queries, doc_count, config), ["term"])
    routed_postings = routes.join(index.postings.drop("doc_count"))
    if not routes.is_small:
        routed_postings = stage(routed_postings)

    stage_count = len(config.stage_shares) + 1
    length_percent = config.length_percent
    norm_expr = f"{100 - length_percent} + CAST(n AS decimal(19)) * {length_percent * doc_count}BD DIV {term_count}"
    blocks = index.blocks.selectExpr(
        "block", "doc_ids", f"transform(lengths, n -> {norm_expr}) norms"
    )
    (bundle_count,) = queries.selectExpr("coalesce(max(bundle), 0) + 1").first()
    bundles = blocks.selectExpr(
        "*", f"explode(sequence(0L, {bundle_count - 1})) AS bundle"
    )
    bundles = Lookup(_init_bundles(routes.table, stage_count), ["bundle"]).join(bundles)

    pipeline_count = block_count * bundle_count
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    partition_count = max(
        1, min(pipeline_count, parallelism), pipeline_count // _PIPELINES_PER_TASK
    )
    for stage_idx in range(stage_count):
        postings = routed_postings.where(f"stage = {stage_idx}").drop("term", "stage")
        scorer = _StageScorer(stage_idx, k, config)
        cogrouped = cogroup_tables(bundles, postings, _PIPELINE_KEYS, partition_count)
        if stage_idx < stage_count - 1:
            bundles = cogrouped.applyInArrow(partial(_forward, scorer), bundles.schema)
    hits = cogrouped.applyInArrow(
        partial(_select_top_k, scorer), from_arrow_schema(_HITS_SCHEMA)
    )
    rank_window = (
        "OVER (PARTITION BY bundle, slot ORDER BY score DESC, doc_id NULLS LAST)"
    )
    top_hits = hits.selectExpr("*", f"row_number() {rank_window} AS rank").where(
        f"rank <= {k}"
    )
    return top_hits.join(queries, ["bundle", "slot"]).select(
        "item_id", "rank", "doc_id", "score"
    )


def _routes(
    postings: DataFrame, queries: DataFrame, doc_count: int, config: RankingConfig
) -> DataFrame:
    """Return `weight`, `stage` and queries (`askers`) per positive-weight `term` and `bundle`."""
    cutoff_exprs = (
        f"int(df > {literal(fraction * float(doc_count))})"
        for fraction in config.stage_shares
    )
    weights = (
        postings.groupBy("term")
        .agg(*columns(df="sum(doc_count)"))
        .selectExpr(
            "term",
            f"floor(1000 * ln({2 * doc_count + 2}D / (2 * df + 1))) AS weight",
            f"{' + '.join(cutoff_exprs) or 0} AS stage",
        )
    )
    return (
        queries.selectExpr("bundle", "slot", "explode(terms) AS term")
        .groupBy("term", "bundle", "slot")
        .count()
        .groupBy("term", "bundle")
        .agg(*columns(askers="collect_list(struct(slot, count AS repeats))"))
        .join(weights.where("weight > 0"), "term")
    )


def _init_bundles(routes: DataFrame, stage_count: int) -> DataFrame:
    """Initialize each bundle's `items`; `gain` bounds a query's remaining score after each stage."""
    gain_exprs = (
        f"sum(IF(stage > {i}, repeats * weight * {_SATURATION_SCALE}, 0))"
        for i in range(stage_count)
    )
    return (
        routes.selectExpr("bundle", "stage", "weight", "inline(askers)")
        .groupBy("bundle", "slot")
        .agg(*columns(gain=f"array({', '.join(gain_exprs)})"))
        .groupBy("bundle")
        .agg(*columns(items="collect_list(struct(slot, gain, X'' AS accumulators))"))
    )


@dataclass(frozen=True)
class _StageScorer:
    """Scores a query bundle against one stage's postings for one index block."""

    stage: int
    k: int
    ranking: RankingConfig

    def accumulate(
        self, bundle: pa.Table, postings: pa.Table
    ) -> Iterator[tuple[dict, np.ndarray]]:
        """Yield each query with the updated accumulators that can still reach the top k."""
        scaled_norms = (
            self.ranking.saturation_tenths * bundle["norms"][0].values.to_numpy()
        )
        queries = bundle["items"][0].as_py()
        terms_by_slot = {query["slot"]: [] for query in queries}
        for term in postings.to_pylist():
            doc_idx = np.frombuffer(term["places"], PLACE)
            scaled_tf = 1000 * np.frombuffer(term["frequencies"], FREQUENCY).astype(
                np.int64
            )
            term_scores = term["weight"] * (
                _SATURATION_SCALE * scaled_tf // (scaled_tf + scaled_norms[doc_idx])
            )
            for query_term in term["askers"]:
                terms_by_slot[query_term["slot"]].append(
                    (doc_idx, term_scores, query_term["repeats"])
                )

        for query in queries:
            scores = np.zeros(len(scaled_norms), np.int64)
            accumulators = np.frombuffer(query["accumulators"], _ACCUMULATOR_DTYPE)
            scores[accumulators["place"]] = accumulators["score"]
            for doc_idx, term_scores, query_tf in terms_by_slot[query["slot"]]:
                scores[doc_idx] += query_tf * term_scores
            doc_idx = np.flatnonzero(scores)
            if len(doc_idx) > self.k:
                threshold = np.partition(scores[doc_idx], -self.k)[-self.k]
                doc_idx = doc_idx[
                    scores[doc_idx] + query["gain"][self.stage] >= threshold
                ]
            yield query, np.rec.fromarrays(
                [doc_idx, scores[doc_idx]], _ACCUMULATOR_DTYPE
            )


def _forward(owner: _StageScorer, bundle: pa.Table, postings: pa.Table) -> pa.Table:
    """Return the bundle with its accumulators updated for the next stage."""
    queries = [
        query | {"accumulators": accumulators.tobytes()}
        for query, accumulators in owner.accumulate(bundle, postings)
    ]
    column_idx = bundle.schema.get_field_index("items")
    return bundle.set_column(
        column_idx, "items", pa.array([queries], bundle["items"].type)
    )


def _select_top_k(
    owner: _StageScorer, bundle: pa.Table, postings: pa.Table
) -> pa.Table:
    """Score the final stage and return each query's top k documents in the block."""
    slots, hits_per_query = [], []
    for query, accumulators in owner.accumulate(bundle, postings):
        hits_per_query.append(
            accumulators[np.argsort(-accumulators["score"], kind="stable")[: owner.k]]
        )
        slots += [query["slot"]] * len(hits_per_query[-1])
    top_hits = np.concatenate(hits_per_query)
    doc_ids = bundle["doc_ids"][0].values.take(top_hits["place"].copy())
    hit_columns = [
        pa.repeat(bundle["bundle"][0], len(doc_ids)),
        slots,
        doc_ids,
        top_hits["score"].copy(),
    ]
    return pa.table(hit_columns, schema=_HITS_SCHEMA)
