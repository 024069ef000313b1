"""Tests for the corpus pipeline stages, and for every job on empty input."""

from collections import Counter
from functools import partial
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kinemill.errors import NotEnoughDataError
from kinemill.llm import jobs, texts
from kinemill.llm.mixing import MixSettings
from kinemill.llm.tables import read_corpus_table
from kinemill.session import run_concurrently
from kinemill.sources.storage import stage
from tests.comparing import to_records
from tests.llm.made_up import (
    generate_text,
    make_documents,
    read_table_rows,
    write_tables,
)
from tests.stopping import get_file_mtimes

JOBS = [
    jobs.quality_verdicts,
    jobs.source_mix,
    jobs.simhash_groups,
    jobs.archived_pages,
    jobs.licence_scan,
    jobs.page_texts,
    jobs.token_round_trip,
    jobs.document_languages,
    jobs.nearest_vectors,
    jobs.document_likelihoods,
    jobs.document_token_counts,
    jobs.benchmark_matches,
    corpus_pipeline.run,
]


def test_each_stage_transforms_previous_stage_output(spark, supplied):
    docs_df = read_corpus_table(spark, supplied, "documents")
    results = []
    for _, stage_fn in corpus_pipeline.STAGES:
        docs_df = stage(stage_fn(spark, docs_df, supplied))
        results.append(to_records(docs_df))
    docs_by_id = {row["doc_id"]: row for row in read_table_rows(supplied, "documents")}
    assert all(
        row == docs_by_id[row["doc_id"]] for rows in results[:-1] for row in rows
    )

    lang_filtered, quality_filtered, deduped, mixed, encoded = (
        Counter(r["doc_id"] for r in rows) for rows in results
    )
    assert (
        lang_filtered.keys() > quality_filtered.keys() > deduped.keys() > mixed.keys()
    )
    assert len(lang_filtered) >= 0.99 * len(docs_by_id) and len(deduped) >= 0.7 * len(
        docs_by_id
    )
    assert len({docs_by_id[doc_id]["text"] for doc_id in deduped}) == len(deduped)

    def count_words(doc_counts):
        return sum(
            len(docs_by_id[doc_id]["text"].split()) for doc_id in doc_counts.elements()
        )

    assert set(mixed.values()) == {1, 2}
    assert count_words(mixed) == pytest.approx(1.5 * count_words(deduped), rel=0.02)
    assert encoded == mixed
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["ids"]) for row in results[-1]
    )

    sorted_rows = sorted(results[-1], key=lambda row: (row["shard"], row["position"]))
    assert len(list(groupby(row["source"] for row in sorted_rows))) > 0.85 * len(
        sorted_rows
    )


def test_drops_low_quality_documents_when_source_has_enough_labels(spark, supplied):
    docs_df = read_corpus_table(spark, supplied, "documents").withColumn(
        "source", F.lit("web")
    )
    filtered_df = corpus_pipeline.keep_good_quality(spark, docs_df, supplied)
    retained_ids = {row.doc_id for row in filtered_df.collect()}
    low_quality_ids = {
        label["doc_id"]
        for label in read_table_rows(supplied, "labels")
        if label["quality"] == 0
    }
    assert (
        len(low_quality_ids & retained_ids) <= 0.1 * len(low_quality_ids)
        and len(retained_ids) >= 0.8 * docs_df.count()
    )


def test_shards_preserve_source_token_proportions(spark, tmp_path):
    rows = [generate_text(10, seed) for seed in range(900)]
    rows = make_documents(rows[:600], source="large") + make_documents(
        rows[600:], 600, source="small"
    )
    docs_df = read_corpus_table(
        spark, write_tables(tmp_path, documents=rows), "documents"
    )
    settings = MixSettings(block_words=4, shard_blocks=1_000)
    token_counts = Counter()
    for row in (
        rows := corpus_pipeline.tokenize(
            spark, docs_df, str(tmp_path), settings
        ).collect()
    ):
        token_counts[row.shard, row.source] += row.n_tokens
    total_tokens = token_counts.total()
    max_doc_tokens = max(row.n_tokens for row in rows)
    assert total_tokens > 3 * 4_000
    expected = docs_df.select(
        "doc_id", jobs.load_multilingual_codec().encode("text").ids
    ).collect()
    assert {row.doc_id: row.ids for row in rows} == dict(expected)
    assert rows == sorted(rows, key=lambda row: (row.shard, row.position))
    for source in ("large", "small"):
        quota = (
            4_000
            * sum(row.n_tokens for row in rows if row.source == source)
            / total_tokens
        )
        assert all(
            abs(token_counts[shard, source] - quota) <= max_doc_tokens + 4
            for shard in range(total_tokens // 4_000)
        )


def test_consecutive_duplicates_are_computed_once_across_chunks():
    seen = []
    compute_lengths = texts.skip_consecutive_duplicates(
        lambda batch: seen.extend(batch.to_pylist()) or pc.utf8_length(batch)
    )
    chunks = [["", "", "ab"], ["ab"], [], ["ab", "c", "c", "ab"]]
    actual = [
        compute_lengths(pa.array(chunk, pa.large_string())).to_pylist()
        for chunk in chunks
    ]
    assert actual == [[len(text) for text in chunk] for chunk in chunks]
    assert seen == ["", "ab", "c", "ab"]


def test_raises_on_corpus_without_language_labels(spark, tmp_path):
    unlabelled_dir = write_tables(
        tmp_path, documents=make_documents([generate_text(50, 0)], lang=None)
    )
    with pytest.raises(NotEnoughDataError):
        corpus_pipeline.run(spark, unlabelled_dir)


def test_each_stage_handles_edge_case_documents_in_isolation(spark, odd_corpus):
    docs_df = read_corpus_table(spark, odd_corpus, "documents")

    def run_stage(stage_fn):
        return to_records(stage_fn(spark, docs_df, odd_corpus).drop("text"))

    tasks = (partial(run_stage, stage_fn) for _, stage_fn in corpus_pipeline.STAGES)
    *filtered, encoded = run_concurrently(spark, *tasks)
    input_rows = to_records(docs_df.drop("text"))
    assert all(row in input_rows for rows in filtered for row in rows)
    lang_filtered, quality_filtered, deduped, mixed = (
        Counter(row["doc_id"] for row in rows) for rows in filtered
    )
    assert (
        lang_filtered[0],
        lang_filtered[5],
        lang_filtered[12],
        lang_filtered[13],
        lang_filtered[997],
    ) == (0, 0, 1, 1, 2)
    assert (
        quality_filtered[0],
        quality_filtered[11],
        quality_filtered[12],
        quality_filtered[13],
        quality_filtered[997],
    ) == (0, 0, 0, 1, 2)
    assert (deduped[0], deduped[1], deduped[13], deduped[997], deduped[None]) == (
        1,
        0,
        1,
        1,
        1,
    )
    assert (mixed[0], mixed[997], mixed[None]) == (0, 4, 2)
    assert [row["round_trips"] for row in encoded] == [True] * len(input_rows)


def test_pipeline_resumes_after_failure_with_edge_case_documents(
    spark, odd_corpus, tmp_path
):
    def run_pipeline():
        tokens_df = corpus_pipeline.run(spark, odd_corpus, str(tmp_path))
        return tokens_df.select("doc_id", "round_trips").collect()

    with pytest.MonkeyPatch.context() as patch, pytest.raises(FileNotFoundError):
        patch.setenv("TOKENIZER_DIR", str(tmp_path / "absent"))
        run_pipeline()
    partial_mtimes = get_file_mtimes(tmp_path)
    rows = run_pipeline()
    final_mtimes = get_file_mtimes(tmp_path)
    assert any(path.parent.name == "source_mixing" for path in partial_mtimes)
    assert partial_mtimes.items() < final_mtimes.items()
    assert any(path.parent.name == "shard=0" for path in final_mtimes)
    assert (
        Counter(run_pipeline()) == Counter(rows)
        and get_file_mtimes(tmp_path) == final_mtimes
    )
    doc_counts = Counter(row.doc_id for row in rows)
    assert all(row.round_trips for row in rows)
    assert doc_counts.keys().isdisjoint(range(13))
    assert doc_counts[997] == doc_counts[None] == doc_counts[311] == 2


def test_jobs_return_no_rows_for_empty_input(spark, empty_corpus):
    count_tasks = (
        lambda job=job: job(spark, empty_corpus).toArrow().num_rows for job in JOBS
    )
    assert run_concurrently(spark, *count_tasks) == [0] * len(JOBS)
