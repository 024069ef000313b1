"""Group spelling variants by mapping rare words to a common spelling through single edits.

Two words are *neighbors* if they differ by one character insertion, deletion or substitution. A
word's *form* is its most frequent neighbor, provided that neighbor is at least twice as frequent.
Its *root* is the last word in the resulting chain of forms.

The letter-count vectors of neighbors are within an L1 distance of two, so words of each length are
indexed in a k-d tree over those vectors. The top levels are fitted on a bounded sample and
partition the words into cells; each task builds the subtree for its cell. A word probes only the
cells in range, for its own length and the next shorter one. Matching pairs are aggregated locally
and never shuffled.

Edge cases:

- Null or empty texts yield no words, and null words are ignored. Long input is not truncated.
- Ties between equally frequent neighbors go to the first in code-point order.
- Every occurrence is counted, including those in duplicate rows.
- Oversized cells (e.g. many anagrams) are split across searches without affecting the result.
- Empty input produces no rows, and extra columns never cause name collisions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinemill.functions.sql import columns
from kinemill.llm.fitting import sample_rows
from kinemill.llm.letter_tree import (
    ThresholdEncoder,
    KdTree,
    find_one_edit_pairs,
    to_code_point_matrix,
)
from kinemill.llm.tables import cogroup_tables
from kinemill.llm.texts import sanitize_text
from kinemill.operators.joins import Lookup
from kinemill.sources.storage import stage

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"
# Longer words are too rare to need partitioning, and excluding them bounds the sample's byte size.
_MAX_SAMPLED_WORD_LENGTH = 64
_CELL_KEYS = ("length", "cell")

PartitionTrees = dict[int, tuple[ThresholdEncoder, KdTree]]


@dataclass(frozen=True)
class VariantConfig:
    """Thresholds for filtering words and picking forms. Task and sample sizes only affect speed."""

    min_length: int = 5
    min_count: int = 3
    form_ratio: float = 2.0
    # Approximate maximum number of words on the indexed or probe side of one search.
    task_words: int = 2**17
    # Maximum number of words sampled to fit the partition trees.
    sample_words: int = 200_000

    def __post_init__(self) -> None:
        if self.form_ratio <= 1 or self.min_length < 1:
            raise ValueError(
                f"form_ratio must exceed 1 and min_length be positive, got {self}"
            )


def extract_words(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of letters, lowercasing only A-Z."""
    runs = F.regexp_extract_all(
        sanitize_text("text"), F.lit(f"{letter_pattern}{{{min_length},}}+"), 0
    )
    # `lower` is several times faster than `translate`, but would also change non-ASCII letters.
    lowercased = F.when(
        F.length("run") == F.octet_length("run"), F.lower("run")
    ).otherwise(F.translate("run", ascii_uppercase, ascii_lowercase))
    exploded = docs.select("doc_id", F.explode(runs).alias("run"))
    return exploded.select("doc_id", lowercased.alias("word"))


def group_spellings(
    occurrences: DataFrame, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Return `form`, `root`, frequency `n`, `n_near` and `form_n` for each eligible `word`."""
    by_word = occurrences.filter(F.length("word") >= config.min_length).groupBy("word")
    words = stage(
        by_word.agg(*columns(n="count(*)")).filter(f"n >= {config.min_count}")
    )
    best_expr = "min(struct(-form_n AS rarity, form))"
    neighbors = (
        _find_neighbors(words, config)
        .groupBy("word")
        .agg(*columns(n_near="sum(n_near)", best=best_expr))
    )
    is_form = f"-best.rarity >= {config.form_ratio} * n"
    forms = stage(
        words.join(neighbors, "word", "left").selectExpr(
            *("word", f"IF({is_form}, best.form, NULL) AS form", "n"),
            *(
                "coalesce(n_near, 0) AS n_near",
                f"IF({is_form}, -best.rarity, NULL) AS form_n",
            ),
        )
    )
    return forms.join(_resolve_roots(forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the `root` of each word that has a form, using pointer jumping (path doubling)."""
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        jumps = roots.join(roots.toDF("root", "beyond"), "root", "left")
        jumps = stage(
            jumps.selectExpr(
                "word", "nvl(beyond, root) root", "isnotnull(beyond) moved"
            )
        )
        roots = jumps.drop("moved")
        if jumps.filter("moved").isEmpty():
            return roots


def _find_neighbors(words: DataFrame, config: VariantConfig) -> DataFrame:
    """Return each matched word's neighbor count and most frequent neighbor, per cell search."""
    spark = words.sparkSession
    task_words = config.task_words
    broadcast_trees = spark.sparkContext.broadcast(_fit_top_levels(words, config))
    schema = "word string, n long, length int, cell int, is_home boolean"
    probes = stage(
        words.mapInArrow(
            lambda batches: _assign_search_cells(batches, broadcast_trees.value), schema
        )
    )
    salt_counts = columns(
        parts=f"ceil(count_if(is_home) / {task_words})",
        lanes=f"ceil(count(*) / {task_words})",
    )
    cells = Lookup(
        probes.groupBy(*_CELL_KEYS).agg(*salt_counts).filter("parts > 0"), _CELL_KEYS
    )
    probes = cells.join(probes)
    (num_searches,) = cells.table.selectExpr("coalesce(sum(parts * lanes), 1)").first()
    num_partitions = min(
        num_searches, max(4 * spark.sparkContext.defaultParallelism, num_searches // 4)
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return df.selectExpr(
            *(*_CELL_KEYS, "word", "n", "is_home"),
            f"pmod(xxhash64(word), {salt_col}s) AS {salt_col}",
            f"explode(sequence(0L, {replica_col}s - 1)) AS {replica_col}",
        )

    indexed_words = salt_and_replicate(probes.filter("is_home"), "part", "lane")
    cogrouped = cogroup_tables(
        indexed_words,
        salt_and_replicate(probes, "lane", "part"),
        (*_CELL_KEYS, "part", "lane"),
        num_partitions,
    )
    return cogrouped.applyInArrow(
        _search_cell, "word string, n_near long, form_n long, form string"
    )


def _fit_top_levels(words: DataFrame, config: VariantConfig) -> PartitionTrees:
    """Fit a partition tree per word length, sizing cells for about three extra probes per word."""
    short_words = words.filter(F.length("word") <= _MAX_SAMPLED_WORD_LENGTH)
    sample = sample_rows(
        short_words, F.xxhash64("word"), config.sample_words, F.col("word")
    )
    leaf_size = max(1, config.task_words * len(sample) // (4 * short_words.count() + 1))
    trees = {}
    for length, _, code_points in _group_by_length(sample):
        encoder = ThresholdEncoder.fit([code_points])
        trees[length] = encoder, KdTree.build(
            encoder.vectors(code_points), leaf_size, False
        )
    return trees


def _group_by_length(words: pa.Table) -> Iterator[tuple[int, pa.Table, np.ndarray]]:
    lengths = pc.utf8_length(words["word"]).to_numpy()
    for length in np.unique(lengths).tolist():
        group = words.filter(lengths == length)
        yield length, group, to_code_point_matrix(group["word"], length)


def _assign_search_cells(
    batches: Iterator[pa.RecordBatch], trees: PartitionTrees
) -> Iterator[pa.RecordBatch]:
    """Assign each word to its home cell and to the other cells it must probe.

    A word probes in-range cells of its own length with a higher id, and in-range cells of words
    one character shorter.
    """
    single_cell_tree = ThresholdEncoder.fit([np.zeros((1, 1), int)]), KdTree.build(
        np.zeros(1, "u8"), 1, False
    )
    for batch in batches:
        for word_length, words, code_points in _group_by_length(pa.table(batch)):
            for length in (word_length, word_length - 1):
                encoder, tree = trees.get(length, single_cell_tree)
                vectors = encoder.vectors(code_points)
                home_cells = (
                    tree.leaves_of(vectors)
                    if length == word_length
                    else np.full(len(words), -1)
                )
                for word_indices, cells in tree.search(
                    vectors, may_lack=int(length == word_length)
                ):
                    probes = words.take(word_indices)
                    probes = probes.append_column(
                        "length", [np.full(len(cells), length, np.int32)]
                    )
                    probes = probes.append_column("cell", [cells])
                    probes = probes.append_column(
                        "is_home", [cells == home_cells[word_indices]]
                    )
                    yield from probes.filter(
                        cells >= home_cells[word_indices]
                    ).to_batches()


def _search_cell(residents: pa.Table, visitors: pa.Table) -> pa.Table:
    """Match probe words (`visitors`) against a cell's indexed words (`residents`).

    Return neighbor statistics for the words on both sides of each match.
    """
    length = len(residents["word"][0].as_py())
    all_words = pa.concat_tables(
        side.select(["word", "n"]) for side in (residents, visitors)
    )
    order = pc.sort_indices(all_words, [("n", "descending"), ("word", "ascending")])
    ranks = np.argsort(order)
    neighbor_counts = np.zeros(len(all_words), np.int64)
    best_ranks = np.full(len(all_words), len(all_words))
    indexed_words = to_code_point_matrix(residents["word"], length)
    for _, group, probes in _group_by_length(
        visitors.append_column("rank", [ranks[len(residents) :]])
    ):
        probe_ranks = group["rank"].to_numpy()
        is_home = group["is_home"].to_numpy()
        for probe_indices, word_indices in find_one_edit_pairs(probes, indexed_words):
            # Words in the same cell match in both directions, so count each pair only once.
            should_count = ~is_home[probe_indices] | (
                probe_ranks[probe_indices] < ranks[word_indices]
            )
            endpoints = (
                probe_ranks[probe_indices[should_count]],
                ranks[word_indices[should_count]],
            )
            for src, dst in (endpoints, endpoints[::-1]):
                np.add.at(neighbor_counts, src, 1)
                np.minimum.at(best_ranks, src, dst)
    matched_ranks = np.flatnonzero(neighbor_counts)
    matched_words, forms = (
        all_words.take(order.take(indices))
        for indices in (matched_ranks, best_ranks[matched_ranks])
    )
    result_columns = [
        matched_words["word"],
        neighbor_counts[matched_ranks],
        forms["n"],
        forms["word"],
    ]
    return pa.table(result_columns, names=["word", "n_near", "form_n", "form"])
