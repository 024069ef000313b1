"""An inverted index that is built incrementally and persisted as Parquet across applications.

The corpus is read only once, however many benchmarks are later searched against it. Document
frequencies and mean document length are computed at query time, so scores match those of a single
index over all batches.

A batch with no terms adds nothing. Documents are not deduplicated: one that appears in two batches
counts twice, like any duplicate row. Searching an empty store returns no results.
"""

from pyspark.sql import DataFrame, SparkSession

from kinemill.functions.sql import with_expressions
from kinemill.llm.lexical_search import RankingConfig, search_index
from kinemill.llm.postings import InvertedIndex, build_index, extract_terms
from kinemill.sources.batches import BatchTable

_BLOCKS_SCHEMA = "block string, doc_ids array<long>, lengths array<long>"
_POSTINGS_SCHEMA = (
    "block string, term binary, doc_count long, places binary, frequencies binary"
)


class IndexStore:
    """Persistent storage for each batch's document blocks and their postings, bucketed by term."""

    def __init__(
        self, spark: SparkSession, folder: str, ranking: RankingConfig = RankingConfig()
    ) -> None:
        self._ranking = ranking
        self._blocks = BatchTable(spark, f"{folder}/blocks", _BLOCKS_SCHEMA)
        self._postings = BatchTable(
            spark, f"{folder}/postings", _POSTINGS_SCHEMA, "term"
        )

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents. An interrupted batch is ignored and is safe to retry."""
        # Blocks depend on partitioning, so a retry can't reuse the failed attempt's postings.
        batch_id = self._postings.last_batch() + 1
        index = build_index(docs, block_docs=self._ranking.block_docs)
        prefix_exprs = {"block": f"'{batch_id}:' || block"}
        self._postings.append(
            batch_id,
            with_expressions(index.postings, prefix_exprs),
            index.postings.count(),
        )
        self._blocks.append(batch_id, with_expressions(index.blocks, prefix_exprs))

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top `k` documents across batches, reading only its terms' buckets."""
        terms = queries.select(extract_terms("text").alias("terms")).selectExpr(
            "explode(terms) AS term"
        )
        blocks = self._blocks.read()
        committed_batches = blocks.select("batch").distinct()
        postings = self._postings.pruned_to(terms).join(
            committed_batches, "batch", "left_semi"
        )
        index = InvertedIndex(blocks.drop("batch"), postings.drop("batch"))
        return search_index(index, queries, k, self._ranking)
