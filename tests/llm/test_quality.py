"""Test quality signals against a Python reference and the cutoffs' false-rejection guarantee."""

import re
from collections import Counter
from fractions import Fraction
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinemill.llm import jobs, quality
from kinemill.llm.quality import (
    RiskControlConfig,
    QualityRule,
    assess_quality,
    calibrate,
    filter_by_quality,
)
from kinemill.operators.joins import BROADCAST_BYTES_SETTING
from tests.comparing import assert_same_rows, to_records
from tests.llm.made_up import generate_text, make_documents, read_table_rows, table

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_base_signals(row):
    text = row["text"] or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(text.count(symbol) for symbol in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def check_filter_levels(row, config):
    """Return whether the document passes the filter at each strictness level."""
    text = row["text"]
    signals = reference_base_signals(row) | {
        "n_lines": sum(bool(WORD_PATTERN.search(line)) for line in text.split("\n")),
        "n_capitals": len(re.findall("[A-Z]", text)),
    }
    passes_by_rule = [
        signals[rule.numerator] / signals[rule.denominator]
        <= np.geomspace(rule.lenient, rule.strict, config.levels)
        for rule in config.rules
    ]
    return [True, *np.all(passes_by_rule, axis=0)]


def reference_calibrated_verdicts(rows, is_good, config):
    """Return whether each document is kept, evaluating every level with exact fractions."""
    eligible = [row for row in rows if not reference_base_signals(row)["base_failed"]]
    passes = {row["doc_id"]: check_filter_levels(row, config) for row in eligible}
    labelled = [row for row in eligible if row["doc_id"] in is_good]
    sources = {row["source"] for row in labelled}
    levels = Counter()
    risk = Fraction(str(config.max_false_rejection))
    for source in sources:
        ids = [row["doc_id"] for row in labelled if row["source"] == source]
        n, errors = sum(is_good[doc_id] for doc_id in ids), {}
        for level in range(config.levels + 1):
            false_rejections = sum(
                is_good[doc_id] and not passes[doc_id][level] for doc_id in ids
            )
            p_value = sum(
                comb(n, k) * risk**k * (1 - risk) ** (n - k)
                for k in range(false_rejections + 1)
            )
            if level == 0 or p_value <= (1 - config.confidence) / len(sources):
                errors[level] = sum(
                    is_good[doc_id] != passes[doc_id][level] for doc_id in ids
                )
        best_levels = [
            level for level, count in errors.items() if count == min(errors.values())
        ]
        levels[source] = best_levels[len(best_levels) // 2]
    is_kept = {
        row["doc_id"]: passes[row["doc_id"]][levels[row["source"]]] for row in eligible
    }
    return {row["doc_id"]: is_kept.get(row["doc_id"], False) for row in rows}


def make_texts(count, word_suffix):
    return [
        generate_text(30, seed).replace(" ", f"{word_suffix} ") for seed in range(count)
    ]


def make_label_table(spark, is_good):
    rows = [
        {"doc_id": doc_id, "quality": int(good)} for doc_id, good in is_good.items()
    ]
    return table(spark, "labels", rows)


def test_signals_match_python_reference(spark, any_corpus):
    expected = [
        reference_base_signals(row) for row in read_table_rows(any_corpus, "documents")
    ]
    verdicts = to_records(jobs.quality_verdicts(spark, any_corpus))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in verdicts], expected
    )
    assert all(
        row["kept"] != bool(row["base_failed"] or row["failed_rules"])
        for row in verdicts
    )


@pytest.mark.parametrize(
    "control", [RiskControlConfig(stratum="corpus"), RiskControlConfig(borrow=True)]
)
def test_filter_generalizes_to_held_out_documents(spark, supplied, control):
    labels = read_table_rows(supplied, "labels")
    docs = spark.read.parquet(f"{supplied}/documents.parquet").withColumn(
        "corpus", F.lit("all")
    )
    calibration_labels = table(
        spark, "labels", [label for label in labels if label["doc_id"] % 3]
    )
    verdicts = {
        row["doc_id"]: row
        for row in to_records(assess_quality(docs, calibration_labels, control))
    }
    kept_by_label = {0: [], 1: []}
    for label in labels:
        if label["doc_id"] % 3 == 0 and not verdicts[label["doc_id"]]["base_failed"]:
            kept_by_label[label["quality"]].append(verdicts[label["doc_id"]]["kept"])
    assert np.mean(kept_by_label[1]) >= 0.98 and np.mean(kept_by_label[0]) <= 0.2


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_per_stratum_cutoffs_retain_good_documents(spark, configure, broadcast_bytes):
    configure(BROADCAST_BYTES_SETTING, broadcast_bytes)
    good = make_documents(make_texts(100, ""), 0, source=None) + make_documents(
        make_texts(100, "*"), 100, source="code"
    )
    bad = make_documents(make_texts(20, "*"), 200, source=None) + make_documents(
        make_texts(20, "***"), 220, source="code"
    )
    labels = [
        {"doc_id": row["doc_id"], "quality": int(row["doc_id"] < 200)}
        for row in good + bad
    ]
    unlabelled = make_documents(make_texts(1, "***"), 300, source="new")
    docs = table(spark, "documents", good + bad + unlabelled)
    labels = table(spark, "labels", labels)
    config = RiskControlConfig(max_false_rejection=0.1)

    filtered_df = filter_by_quality(docs, labels, config)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [*range(200), 300]
    calibration_df = calibrate(docs.union(docs), labels.union(labels), config)
    strata = {row.stratum: row for row in calibration_df.collect()}
    assert strata[None].cutoffs.symbols < 0.15 < strata["code"].cutoffs.symbols
    for row in strata.values():
        assert (row.n_good, row.good_rejected, row.bad_rejected) == (100, 0, 20)
        # Up to 4 of 100 good documents may be rejected at a significance level of 0.05 / 2.
        assert row.certified and row.risk_bound == pytest.approx(0.099257, abs=1e-6)


def test_verdicts_match_reference_calibration(spark):
    rng = np.random.default_rng(3)
    rows = []
    is_good = {}
    for source, count, mean_symbols in [
        ("web", 400, 2),
        (None, 250, 6),
        ("code", 120, 20),
        ("few", 9, 2),
    ]:
        for doc_id in range(len(rows), len(rows) + count):
            good = bool(rng.random() < 0.7)
            symbols = "#" * int(
                rng.exponential(mean_symbols if good else 5 * mean_symbols)
            )
            rows += make_documents(
                [generate_text(doc_id % 40 + 8, doc_id) + symbols],
                doc_id,
                source=source,
            )
            is_good |= {doc_id: good} if doc_id % 4 else {}
    config = RiskControlConfig(max_false_rejection=0.1)
    verdicts = assess_quality(
        table(spark, "documents", rows), make_label_table(spark, is_good), config
    )
    verdicts = {row["doc_id"]: row for row in to_records(verdicts)}
    is_kept = {doc_id: row["kept"] for doc_id, row in verdicts.items()}
    assert is_kept == reference_calibrated_verdicts(rows, is_good, config)
    assert sum(bool(row["failed_rules"]) for row in verdicts.values()) > 50
    for row in rows:
        assert verdicts[row["doc_id"]]["certified"] == (row["source"] != "few")
        assert verdicts[row["doc_id"]]["risk_bound"] <= 0.1


@pytest.mark.parametrize("borrow", [False, True])
def test_small_outlier_source_retains_good_documents(spark, borrow):
    good, bad = make_documents(make_texts(20, "*"), source="code"), []
    for i in range(1, 13):
        good += make_documents(make_texts(20, ""), 100 * i, source=f"prose {i}")
        bad += make_documents(make_texts(5, "*"), 100 * i + 50, source=f"prose {i}")
    is_good = {row["doc_id"]: row in good for row in good + bad}
    docs = table(spark, "documents", good + bad)
    config = RiskControlConfig(0.2, borrow=borrow)
    verdicts = to_records(
        assess_quality(docs, make_label_table(spark, is_good), config)
    )
    assert all(
        row["kept"] == (is_good[row["doc_id"]] or not borrow) for row in verdicts
    )
    expected_bound = pytest.approx(1 - (0.05 / 13) ** (1 / 20) if borrow else 0)
    assert all(
        not row["certified"] and row["risk_bound"] == expected_bound for row in verdicts
    )


def test_cutoff_is_inclusive(spark):
    words = " ".join("abcdefghijkl")
    rows = make_documents([words] * 40 + [words + "#" * count for count in (12, 4, 5)])
    rule = QualityRule("symbols", "n_symbols", "word_chars", 0.25, 0.25)
    config = RiskControlConfig(max_false_rejection=0.1, rules=(rule,), levels=1)
    labels = make_label_table(spark, {doc_id: doc_id < 40 for doc_id in range(41)})
    filtered_df = filter_by_quality(table(spark, "documents", rows), labels, config)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [*range(40), 41]


def test_verdicts_are_uncertified_with_too_few_labels(spark, odd_corpus):
    verdicts = jobs.quality_verdicts(spark, odd_corpus).collect()
    assert {(row.risk_bound, len(row.failed_rules)) for row in verdicts} == {(0, 0)}
    assert not any(row.certified for row in verdicts)


def test_binomial_cdf_and_upper_bound_match_known_values():
    p = Fraction(1, 50)
    pmf = [comb(300, k) * p**k * (1 - p) ** (300 - k) for k in range(301)]
    assert quality.binomial_cdf(300, 300, 0.02) == pytest.approx(
        np.cumsum(pmf).astype(float)
    )
    assert quality.binomial_cdf(20_000, 10**6, 0.02)[-1] == pytest.approx(
        0.5, abs=0.005
    )
    assert quality.binomial_upper_bound(2, 20, 0.025) == pytest.approx(0.3170, abs=1e-4)


def test_false_rejection_guarantee_holds_when_stricter_levels_reduce_errors():
    config = RiskControlConfig()
    rng = np.random.default_rng(0)
    risks = np.linspace(0, 0.06, config.levels + 1)
    selected_risks = []
    for _ in range(400):
        good_counts = rng.multinomial(1_000, [0, *np.diff(risks), 1 - risks[-1]])
        histogram = [
            {"fails_from": level, "good": n, "bad": 100}
            for level, n in enumerate(good_counts)
            if level
        ]
        selected_risks.append(
            risks[quality.choose_level(histogram, config, 0.05)["level"]]
        )
    assert np.mean(np.array(selected_risks) > config.max_false_rejection) <= 0.05
    assert np.mean(selected_risks) > config.max_false_rejection / 2
