"""Tests for mixing targets, Sainte-Laguë quotas and block selection against reference implementations."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from kinemill.llm import jobs, mixing
from kinemill.llm.mixing import MixSettings
from kinemill.llm.sharding import assign_shards
from kinemill.operators.joins import BROADCAST_BYTES_SETTING
from kinemill.sources.tables import create_small_table
from tests.comparing import assert_same_rows, to_records
from tests.llm.made_up import generate_text, make_documents, read_table_rows, table


def sort_nulls_last(sources):
    return sorted(sources, key=lambda source: (source is None, source))


def reference_targets(source_sizes):
    weights = {
        source: (3, 1, 2)[i % 3]
        for i, source in enumerate(sort_nulls_last(source_sizes))
    }
    targets = {}
    remaining_budget = Fraction(3, 2) * sum(source_sizes.values())
    while True:
        budget_per_weight = remaining_budget / sum(weights.values())
        shares = {
            source: budget_per_weight * weight for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def reference_quotas(targets, n_blocks, blocks_per_shard):
    allocated, quotas = Counter(), Counter()
    for block_index in range(n_blocks):
        selected = max(
            sort_nulls_last(targets),
            key=lambda source: targets[source] / (2 * allocated[source] + 1),
        )
        allocated[selected] += 1
        quotas[selected, block_index // blocks_per_shard] += 1
    return quotas


def test_sampled_sizes_approximate_redistributed_targets(spark, any_corpus):
    docs = read_table_rows(any_corpus, "documents")
    mix_rows = to_records(jobs.source_mix(spark, any_corpus))
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in docs:
        row["size"] = len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or ""))
        source_sizes[row["source"]] += row["size"]
    doc_counts = (
        Counter((row["doc_id"], row["size"]) for row in rows)
        for rows in (docs, mix_rows)
    )
    assert next(doc_counts) == next(doc_counts)
    targets = reference_targets(source_sizes)
    for row in mix_rows:
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    assert all(
        abs(sampled_sizes[source] - target) <= 3 * 128
        for source, target in targets.items()
    )


def test_quotas_match_sainte_lague_reference(spark):
    targets = {
        "huge": 900.0,
        "tied": 50.0,
        None: 50.0,
        "thrice": 150.0,
        "tiny": 1.5,
        "nil": 0.01,
    }
    rows = [
        (source, target, target / sum(targets.values()))
        for source, target in targets.items()
    ]
    shares_df = create_small_table(
        spark, rows, "source string, target double, share double"
    )
    quotas = mixing.compute_shard_quotas(shares_df, 1_003, 7).collect()
    expected = reference_quotas(targets, 1_003, 7)
    assert {(row.source, row.shard): row.quota for row in quotas} == expected
    for row in quotas:
        assert row.first_block == sum(
            expected[row.source, shard] for shard in range(row.shard)
        )


def test_spans_fill_quotas_and_exhaust_each_source_before_repeating(
    spark, configure, capsys
):
    rows = make_documents(
        [generate_text(20, seed) for seed in range(200)], source="hot"
    )
    rows += make_documents(
        [generate_text(1_500, 0), None, generate_text(500, 1)], 200, source=None
    )
    rows += make_documents([generate_text(100, 2)], 300, source="capped") * 2
    rows += make_documents([generate_text(200, 3)], 400, source="unweighted")
    docs = table(spark, "documents", rows)
    weights = [("hot", 7.0), (None, 3.0), ("capped", 9.0)]
    weights = create_small_table(spark, weights, "source string, weight double")
    settings = MixSettings(
        total_share=1.5, block_words=2, shard_blocks=150, bucket_rows=16
    )
    mix_df = mixing.mix_sources(docs, mixing.word_count("text"), weights, settings)

    words_by_source_shard = Counter()
    sample_counts = defaultdict(Counter)
    for span in (spans := to_records(mix_df)):
        for word_index in range(span["first_word"] or 0, span["end_word"] or 0):
            words_by_source_shard[span["source"], span["shard"]] += 1
            sample_counts[span["source"]][span["place"], word_index] += 1
    quotas = reference_quotas({"hot": 6_440, None: 2_760, "capped": 400}, 4_800, 150)
    assert words_by_source_shard == {key: 2 * quota for key, quota in quotas.items()}
    assert {
        source: Counter(counts.values()) for source, counts in sample_counts.items()
    } == {
        "hot": {1: 1_560, 2: 2_440},
        None: {1: 1_240, 2: 760},
        "capped": {2: 200},
    }

    whole_docs_df = mixing.mix_whole_documents(
        docs, mixing.word_count("text"), weights, settings
    )
    mix_df.explain()
    whole_docs_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert whole_docs_df.columns == docs.columns
    sampled_spans = [span for span in spans if span["shard"] is not None]
    midpoint_spans = [
        span
        for span in sampled_spans
        if span["first_word"] <= span["size"] // 2 < span["end_word"]
    ]
    assert_same_rows(whole_docs_df, [span["row"] for span in midpoint_spans])
    doc_counts = Counter(span["source"] for span in midpoint_spans)
    assert (doc_counts["hot"], doc_counts["capped"], doc_counts["unweighted"]) == (
        322,
        4,
        0,
    )

    configure(BROADCAST_BYTES_SETTING, 0)
    repartitioned_mix_df = mixing.mix_sources(
        docs.repartition(3), mixing.word_count("text"), weights, settings
    )
    assert_same_rows(repartitioned_mix_df, spans)


def test_samples_nothing_when_all_documents_are_blank(spark):
    docs = table(spark, "documents", make_documents([None, " "]))
    mix_df = mixing.mix_sources(
        docs, F.lit(None), mixing.assign_cyclic_weights(docs, [1])
    )
    assert mix_df.select("size", "target", "shard").collect() == [(0, 0, None)] * 2


def test_shards_follow_quotas_and_interleave_sources(spark, configure):
    rows = (
        make_documents(
            [generate_text(seed % 9, seed) for seed in range(1_500)], source="hot"
        )
        * 2
    )
    rows += make_documents(
        [generate_text(6, seed) for seed in range(700)], 2_000, source=None
    )
    rows += make_documents(
        [None, *(generate_text(8, seed) for seed in range(100))], 3_000, source="rare"
    )
    rows += [
        {"doc_id": None, "text": text, "source": "rare"} for text in ("a b", "c d")
    ]
    docs = table(spark, "documents", rows).withColumn(
        "tags", F.create_map(F.lit("id"), "doc_id")
    )
    settings = MixSettings(block_words=4, shard_blocks=500)

    def run_sharding(docs):
        sharded_df = assign_shards(docs, mixing.word_count("text"), settings)
        return to_records(
            sharded_df.select("doc_id", "text", "source", "shard", "position")
        )

    def count_by_id_and_text(rows):
        return Counter((row["doc_id"], row["text"]) for row in rows)

    sharded_rows = run_sharding(docs)
    source_sizes = Counter()
    words_by_source_shard = Counter()
    assert count_by_id_and_text(sharded_rows) == count_by_id_and_text(rows)
    assert sharded_rows == sorted(
        sharded_rows, key=lambda row: (row["shard"], row["position"])
    )
    for row in sharded_rows:
        size = max(len((row["text"] or "").split()), 1)
        source_sizes[row["source"]] += size
        words_by_source_shard[row["source"], row["shard"]] += size
    quotas = reference_quotas(source_sizes, round(source_sizes.total() / 4), 500)
    assert words_by_source_shard.keys() == quotas.keys() and len(quotas) == 27
    assert all(
        abs(words_by_source_shard[key] - 4 * quota) <= 8
        for key, quota in quotas.items()
    )

    assert (
        len(list(groupby(row["source"] for row in sharded_rows)))
        > len(sharded_rows) / 4
    )
    assert len({(row["doc_id"], row["shard"]) for row in sharded_rows}) > 0.9 * len(
        sharded_rows
    )
    configure(BROADCAST_BYTES_SETTING, 0)
    assert run_sharding(docs.repartition(3)) == sharded_rows
