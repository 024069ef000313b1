"""Test SimHash fingerprints, the Gray-order index and connected components against brute force."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from kinemill.llm import jobs, simhash
from kinemill.llm.components import connected_components
from kinemill.llm.gray_index import GrayTree, build_pages, find_spanning_edges
from kinemill.sources.tables import create_small_table
from tests.comparing import assert_same_rows
from tests.llm.made_up import generate_text, make_documents, read_table_rows, table


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(ids, codes, max_distance):
    codes = np.array(codes, np.uint64)
    adjacency = np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    labels = np.array(ids, float)
    while True:
        next_labels = np.fmin.reduce(np.where(adjacency, labels, np.nan), axis=1)
        if np.array_equal(next_labels, labels, equal_nan=True):
            return [None if np.isnan(label) else int(label) for label in labels]
        labels = next_labels


def make_clustered_codes(seed):
    """Generate random code pairs within Hamming distance 4, a long chain and a dense cluster."""
    rng = np.random.default_rng(seed)

    def make_flip_masks(count, max_flips, bits=np.arange(64)):
        return np.bitwise_xor.reduce(
            1 << rng.choice(bits, (max_flips, count)).astype(np.uint64)
        )

    base_codes = rng.integers(0, 2**64, 300, np.uint64)
    neighbours = [base_codes[i::4] ^ make_flip_masks(75, i + 1) for i in range(4)]
    chain = base_codes[0] ^ np.bitwise_xor.accumulate(make_flip_masks(200, 2))
    cluster = base_codes[1] ^ make_flip_masks(900, 7, np.arange(0, 64, 4))
    return np.concatenate(
        [base_codes, *neighbours, chain, cluster, np.array([0, 1, 2**63], "u8")]
    )


def test_fingerprints_and_groups_match_brute_force(spark, any_corpus):
    docs = read_table_rows(any_corpus, "documents")
    ids = [row["doc_id"] for row in docs]
    codes = [reference_fingerprint(row["text"]) for row in docs]
    expected = [
        {"doc_id": doc_id, "fingerprint": f"{code:016x}", "component_id": group}
        for doc_id, code, group in zip(ids, codes, brute_force_groups(ids, codes, 2))
    ]
    assert_same_rows(jobs.simhash_groups(spark, any_corpus), expected)


def test_single_shingle_fingerprint_equals_hash_and_tied_bits_are_zero(spark):
    first_hash = F.xxhash64(F.lit("a b É"))
    second_hash = F.xxhash64(F.lit("b É d"))
    one_shingle, two_shingles = (
        simhash.fingerprint(F.lit(text)) for text in (" A\tb É", "a b É\nD")
    )
    assert spark.range(1).select(
        one_shingle == first_hash, two_shingles == first_hash.bitwiseAND(second_hash)
    ).first() == (1, 1)


def test_gray_tree_paths_cover_each_bit_once_and_search_is_exact():
    codes = np.unique(make_clustered_codes(0))
    tree = GrayTree(codes)
    node, bit_counts = np.arange(len(codes)), 0
    for _, masks in reversed(tree.levels):
        node, bit_counts = node // 4, bit_counts + np.bitwise_count(masks[node])
    assert set(bit_counts) == {64}
    actual_pairs = {
        pair for probe, leaf in tree.search(codes, 3) for pair in zip(probe, leaf)
    }
    assert actual_pairs == set(
        zip(*np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= 3))
    )


@pytest.mark.parametrize(
    ("max_distance", "page_codes"), [(2, 16), (3, 1_000), (0, 500)]
)
def test_grouping_preserves_edges_across_pages(spark, max_distance, page_codes):
    codes = make_clustered_codes(max_distance)
    ids = np.random.default_rng(1).permutation(len(codes)).tolist()
    fingerprints_df = create_small_table(
        spark, zip(ids, codes.view(np.int64)), "doc_id long, fingerprint long"
    )
    groups = simhash.group_fingerprints(
        fingerprints_df, max_distance, page_codes
    ).collect()
    expected = brute_force_groups(ids, codes, max_distance)
    assert {row.doc_id: row.component_id for row in groups} == dict(zip(ids, expected))


def test_dense_cluster_is_split_across_pages_and_emits_few_edges(spark):
    pages = build_pages(spark.range(4_096).toDF("code"), 2, page_codes=1_024)
    assert pages.selectExpr("max(length(codes)) / 8").first()[0] <= 1_024
    n_neighbour_pairs = 4_096 * (12 + 66) // 2
    assert find_spanning_edges(pages, 2).count() < n_neighbour_pairs / 4


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(300).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(2_000, leaf) for leaf in range(1_000, 1_200)]
    roots = connected_components(
        create_small_table(spark, edges, "node long, neighbour long")
    )
    star_roots = dict.fromkeys([*range(1_001, 1_200), 2_000], 1_000)
    assert dict(roots.collect()) == dict.fromkeys(range(1, 300), 0) | star_roots


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    long_text = generate_text(5_000, 0)
    other_text = generate_text(50, 1)
    rows = make_documents(
        [
            other_text,
            long_text + " more",
            long_text.replace("k", "K"),
            long_text,
            None,
            "",
            generate_text(50, 2),
        ]
    )
    docs = table(
        spark, "documents", [*rows, rows[0], rows[3], {"text": generate_text(50, 3)}]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == dict.fromkeys(
        [0, 1, 4, 6, None], 1
    )
