"""Tests for ranked lexical search against brute-force scoring of every document-query pair."""

import math
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from kinemill.llm import jobs, jobs_sql
from kinemill.llm.index_store import IndexStore
from kinemill.llm.lexical_search import RankingConfig, search_documents, search_index
from kinemill.llm.postings import build_index
from kinemill.operators.joins import BROADCAST_BYTES_SETTING
from kinemill.sources.batches import BatchTable
from tests.comparing import assert_same_rows
from tests.llm import made_up


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(docs, items, k):
    doc_tfs = [
        (doc["doc_id"], tf) for doc in docs if (tf := Counter(tokenize(doc["text"])))
    ]
    total_tokens = sum(tf.total() for _, tf in doc_tfs)
    doc_freq = Counter(t for _, tf in doc_tfs for t in tf)

    def compute_bm25(query_terms, tf):
        length_norm = 25 + 75 * tf.total() * len(doc_tfs) // total_tokens
        idfs = (
            math.log((2 * len(doc_tfs) + 2) / (2 * doc_freq[term] + 1))
            for term in query_terms
        )
        tf_weights = (
            10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm)
            for term in query_terms
        )
        return sum(
            math.floor(1000 * idf) * tf_weight
            for idf, tf_weight in zip(idfs, tf_weights)
        )

    for item_id, text in {(item["item_id"], item["text"]) for item in items}:
        query_terms = tokenize(text)
        ranked = sorted(
            (-compute_bm25(query_terms, tf), doc_id is None, doc_id)
            for doc_id, tf in doc_tfs
        )
        for rank, (neg_score, _, doc_id) in enumerate(ranked[:k], 1):
            if neg_score:
                yield {
                    "item_id": item_id,
                    "rank": rank,
                    "doc_id": doc_id,
                    "score": -neg_score,
                }


@pytest.fixture(scope="module")
def docs():
    """Return edge-case documents, duplicates that tie, and texts of which a third share a term."""
    texts = [
        made_up.generate_text(5 + seed % 90, seed) + " hot" * (seed % 3 == 0)
        for seed in range(300)
    ]
    duplicates = made_up.make_documents([made_up.generate_text(30, 7)] * 40, 5_000)[
        ::-1
    ]
    duplicates.append(duplicates[0] | {"doc_id": None})
    return [
        *made_up.make_edge_case_documents(),
        *made_up.make_documents(texts, 2_000),
        *duplicates,
    ]


@pytest.fixture(scope="module")
def items():
    texts = [
        made_up.generate_text(1 + seed, seed) for seed in range(30)
    ] + made_up.EDGE_CASE_TEXTS
    texts += [
        "hot",
        "HOT hot ka",
        "unheard",
        "İstanbul ẞ",
        made_up.generate_text(2_000, 1),
    ]
    rows = [{"item_id": i, "text": text} for i, text in enumerate(texts)]
    return [
        *rows,
        rows[3],
        {"item_id": 3, "text": "ka"},
        {"item_id": None, "text": "ki ku"},
    ]


def test_job_matches_reference_sql(spark, supplied):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{supplied}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(jobs_sql.BENCHMARK_MATCHES))
    matches_df = jobs.benchmark_matches(spark, supplied)
    assert [dtype for _, dtype in matches_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(matches_df, expected)


def test_job_matches_brute_force_on_edge_cases(spark, docs, items, tmp_path):
    data_dir = made_up.write_tables(tmp_path, documents=docs, benchmark=items)
    assert_same_rows(
        jobs.benchmark_matches(spark, data_dir),
        list(brute_force_search(docs, items, 10)),
    )


@pytest.mark.parametrize(
    ("ranking", "broadcast_bytes"),
    [
        (
            RankingConfig(
                stage_shares=(0.01, 0.05, 0.1, 0.4), bundle_items=9, block_docs=50
            ),
            2**20,
        ),
        (RankingConfig(stage_shares=(), bundle_items=20, block_docs=7), 0),
    ],
)
def test_results_are_independent_of_tuning_and_broadcast_settings(
    spark, docs, items, configure, ranking, broadcast_bytes
):
    configure(BROADCAST_BYTES_SETTING, broadcast_bytes)
    input_dfs = made_up.table(spark, "documents", docs), made_up.table(
        spark, "benchmark", items
    )
    assert_same_rows(
        search_documents(*input_dfs, 3, ranking),
        list(brute_force_search(docs, items, 3)),
    )


def test_full_index_search_matches_brute_force_with_one_cogroup_per_stage(
    spark, docs, items, capsys
):
    index = build_index(made_up.table(spark, "documents", docs))
    matches_df = search_index(index, made_up.table(spark, "benchmark", items), 1_000)
    matches_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FlatMapCoGroups") == 3 and not re.search(
        "Cartesian|NestedLoop", plan
    )
    assert_same_rows(matches_df, list(brute_force_search(docs, items, 1_000)))


@pytest.mark.parametrize(
    ("text", "asked"), [([], ["a"]), (["a"], []), ([None, "a"], ["b", "!"])]
)
def test_returns_no_rows_when_nothing_matches(spark, tmp_path, text, asked):
    benchmark = [{"item_id": 1, "text": query} for query in asked]
    data_dir = made_up.write_tables(
        tmp_path, documents=made_up.make_documents(text), benchmark=benchmark
    )
    assert jobs.benchmark_matches(spark, data_dir).collect() == []


def test_index_store_loads_incrementally_and_ignores_interrupted_load(
    spark, docs, items, tmp_path
):
    store = IndexStore(spark, str(tmp_path))
    queries_df = made_up.table(spark, "benchmark", items)
    first_df, second_df = (
        made_up.table(spark, "documents", docs[i::2]) for i in range(2)
    )
    assert store.search(queries_df, 5).collect() == []
    store.add(first_df)
    store.add(first_df.limit(0))
    original_append = BatchTable.append

    def append_postings_then_fail(*args):
        original_append(*args)
        raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(BatchTable, "append", append_postings_then_fail)
        store.add(second_df)
    store.add(second_df)
    matches_df = IndexStore(spark, str(tmp_path)).search(queries_df, 5)
    assert_same_rows(matches_df, list(brute_force_search(docs, items, 5)))
