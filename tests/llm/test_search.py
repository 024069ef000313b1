"""Test exact top-k search against brute-force scoring."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from kinemill.llm import jobs, jobs_sql, search
from kinemill.llm.impact_index import ImpactIndex
from kinemill.sources.storage import stage
from kinemill.sources.tables import create_small_table
from tests.comparing import assert_same_rows
from tests.llm.made_up import write_tables


def brute_force_top_k(vectors, queries, k):
    expected = []
    for query_id, query in queries:
        candidates = [
            (vec_id, vector) for vec_id, vector in vectors if vec_id != query_id
        ]
        scored = sorted(
            (-sum(map(int.__mul__, query, vector)), candidate_id)
            for candidate_id, vector in candidates
        )
        expected += [
            {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": -neg_score}
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return expected


def test_nearest_vectors_match_sql_reference(spark, supplied):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{supplied}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(jobs_sql.NEAREST_VECTORS))
    assert expected.num_rows == 500
    assert_same_rows(jobs.nearest_vectors(spark, supplied), expected)


@pytest.mark.parametrize(
    ("count", "spread", "density"),
    [
        (3, 8, 1),
        (900, 0.7, 1),
        (900, 8, 1),
        (900, 3_000, 0.2),
        (900, 1e8, 1),
        (50, 0, 1),
    ],
)
def test_index_returns_exact_top_k(count, spread, density):
    rng = np.random.default_rng(count)
    vectors = rng.normal(0, spread, (count, 16)) * (rng.random((count, 16)) < density)
    vectors = vectors.astype(np.int64)
    ids = rng.permutation(count)
    vectors[: count // 3] = vectors[0]
    batches = ImpactIndex(ids, vectors).search(ids[::6], vectors[::6], 5)
    rows = list(zip(ids.tolist(), vectors.tolist()))
    assert sorted(row for batch in batches for row in zip(*batch[:3])) == sorted(
        (row["query_id"], row["vec_id"], row["score"])
        for row in brute_force_top_k(rows, rows[::6], 5)
    )


def test_segments_are_sorted_by_descending_impact_and_search_terminates_early():
    vectors = np.random.default_rng(0).lognormal(1, 1.5, (4_000, 32)).astype(np.int64)
    index = ImpactIndex(np.arange(4_000), vectors)
    impacts = [abs(impact) for tier in index.tiers for _, impact, _ in tier.segments]
    assert impacts == sorted(impacts, reverse=True)
    postings_scanned = np.concatenate(
        [m.postings for m in index.search(np.arange(40), vectors[:40], 10)]
    )
    assert postings_scanned.max() < np.count_nonzero(vectors) / 2


def test_int64_score_overflow_raises():
    vectors = np.full((2, 4), 2**31)
    with pytest.raises(OverflowError):
        list(ImpactIndex(np.arange(2), vectors).search(np.arange(2), vectors, 1))


def test_top_k_is_exact_across_multiple_shards_and_lanes(spark):
    rows = list(enumerate(np.random.default_rng(0).integers(-2, 3, (300, 4)).tolist()))
    vectors = create_small_table(spark, rows, "vec_id long, vector array<long>")
    result_df = search.top_k(
        vectors, vectors.filter("vec_id < 40"), 7, shard_rows=32, lane_rows=16
    )
    assert_same_rows(result_df, brute_force_top_k(rows, rows[:40], 7))


def test_index_serialization_round_trips_and_min_scores_prune_search():
    vectors = (
        np.random.default_rng(0)
        .normal(0, 40, (3_000, 32))
        .astype(np.int64)
        .clip(-128, 127)
    )
    ids = np.append(np.arange(2_999), np.iinfo(np.int64).min)
    index = ImpactIndex(ids, vectors)
    restored_index = ImpactIndex.from_bytes(index.to_bytes())
    baseline, restored = (
        np.hstack(list(i.search(ids[:9], vectors[:9], 5)))
        for i in (index, restored_index)
    )
    assert (baseline == restored).all()

    min_scores = np.array(
        [baseline[2, baseline[0] == query].max() for query in range(9)]
    )
    pruned = np.hstack(list(restored_index.search(ids[:9], vectors[:9], 5, min_scores)))
    assert [
        pruned[2, pruned[0] == query].max() for query in range(9)
    ] == min_scores.tolist()
    assert pruned[3].mean() < baseline[3].mean()


def test_later_search_rounds_emit_few_matches_despite_more_shards(spark, monkeypatch):
    vectors = np.random.default_rng(0).integers(-50, 50, (2_560, 8))
    vectors[::3] = 0
    vectors_df = create_small_table(
        spark, list(enumerate(vectors.tolist())), "vec_id long, vector array<long>"
    )
    index = stage(search.build_index(vectors_df, shard_rows=40), "wave")
    match_counts = []
    map_in_arrow = type(index).mapInArrow

    def spy_map_in_arrow(*args):
        match_counts.append((matches := stage(map_in_arrow(*args))).count())
        return matches

    monkeypatch.setattr(type(index), "mapInArrow", spy_map_in_arrow)
    result_df = search.search_index(index, vectors_df.filter("vec_id < 30"), 5)
    rows = list(enumerate(vectors.tolist()))
    assert_same_rows(result_df, brute_force_top_k(rows, rows[:30], 5))
    assert match_counts[0] == 8 * 30 * 5 and match_counts[1] < 1.5 * match_counts[0]


def test_nearest_vectors_handles_edge_cases_and_skips_invalid_rows(spark, tmp_path):
    valid = [
        (0, [0.5, -0.001]),
        (0, [0.5, -0.001]),
        (-20, []),
        (3, [1.0]),
        (4, [0.25, 1.0, 9.0]),
    ]
    valid += [(5, [1.0]), (5, [1.0])]
    invalid = [
        (20, None),
        (40, [1.0, None]),
        (60, [np.nan]),
        (7, [-np.inf]),
        (None, [1.0]),
    ]
    rows = [
        {"vec_id": vec_id, "embedding": embedding}
        for vec_id, embedding in valid + invalid
    ]
    result_df = jobs.nearest_vectors(spark, write_tables(tmp_path, embeddings=rows))
    vectors = [
        (vec_id, [int(np.floor(64 * x)) for x in embedding])
        for vec_id, embedding in valid
    ]
    assert_same_rows(result_df, brute_force_top_k(vectors, vectors[1:3], 20))
