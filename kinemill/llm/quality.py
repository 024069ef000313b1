"""Rule-based quality filtering with a statistical guarantee on the false rejection rate.

Candidate cutoffs form a fixed grid of strictness levels, across which all rules tighten together.
The grid does not depend on the labels, so all of them serve as a holdout set. Each stratum is
calibrated on its own labels: their count determines how many good documents a level may reject
while the exact binomial (Clopper-Pearson) upper bound stays within the limit. Levels are nested,
so a single bound covers every level within that allowance, and the significance level is split
across the labelled strata (Bonferroni correction). The eligible level with the fewest
misclassifications is selected.

Documents must have `doc_id`, `text` and the stratum column. Labels must have `doc_id` and `quality`
(1 for good, 0 for bad). Edge cases:

- A null or empty text has no words and fails the base rule. Long texts are not truncated.
- Null is a valid stratum. A stratum with too few labels to bound any level is not `certified`,
  and only the base rule applies to it.
- Labels with a null id or quality are ignored. Duplicate rows and labels count once in calibration,
  and a document is good if any of its labels is. Every duplicate row still gets a result.
- A value equal to its cutoff passes. If several levels tie, the middle one is selected.
- Empty input produces empty output. Extra columns never cause name conflicts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log1p

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinemill.llm import texts
from kinemill.llm.tables import restore_column_names, alias_to_internal_names
from kinemill.operators.joins import Lookup
from kinemill.sources.storage import stage

_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20
_REPEAT_WINDOW = 5

_IS_WORD_BYTE = ~texts.build_byte_mask(texts.WHITESPACE)
_IS_WORD_CHAR_START = _IS_WORD_BYTE & ~texts.build_byte_mask(bytes(range(0x80, 0xC0)))
_IS_SYMBOL = texts.build_byte_mask(b"#*$%&|<>")
_IS_CAPITAL = texts.build_byte_mask(bytes(range(ord("A"), ord("Z") + 1)))

_SIGNALS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_lines long, n_capitals long"
)
_CALIBRATION_SCHEMA = (
    "level long, n_good long, n_bad long, good_rejected long, bad_rejected long,"
    " certified boolean, risk_bound double"
)


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text if a ratio of two signals exceeds a cutoff between `lenient` and `strict`."""

    name: str
    numerator: str
    denominator: str
    lenient: float
    strict: float


RULES = (
    QualityRule("symbols", "n_symbols", "word_chars", 0.5, 0.01),
    QualityRule("capitals", "n_capitals", "word_chars", 0.9, 0.3),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.95, 0.5),
    QualityRule("long_words", "word_chars", "n_words", 100.0, 12.0),
    QualityRule("short_words", "n_words", "word_chars", 0.9, 0.4),
)


@dataclass(frozen=True)
class RiskControlConfig:
    """Settings that bound the false rejection rate of each stratum.

    With probability `confidence`, no stratum's rate exceeds `max_false_rejection`. The rate is
    measured over the good texts that pass the base rule.

    `borrow` waives that limit for uncertified strata. They fall back to the level calibrated on
    the pooled labels, relaxed until it rejects none of the stratum's labelled good texts. Only
    their own, looser `risk_bound` is then guaranteed. A stratum with no good labels does not use
    the fallback.
    """

    max_false_rejection: float = 0.02
    confidence: float = 0.95
    stratum: str = "source"
    rules: tuple[QualityRule, ...] = RULES
    levels: int = 32
    borrow: bool = False

    def ladder(self, rule: QualityRule) -> Column:
        """Return an array of the rule's cutoffs, indexed by level. Level 0 rejects nothing."""
        return F.lit(
            [np.inf, *np.geomspace(rule.lenient, rule.strict, self.levels).tolist()]
        )


def assess_quality(
    docs: DataFrame, labels: DataFrame, config: RiskControlConfig = RiskControlConfig()
) -> DataFrame:
    """Return each document's quality signals, `base_failed`, `kept` and `failed_rules`.

    `certified` and `risk_bound` describe its stratum. The bound is 0 if no cutoffs apply.
    """
    assessed = _apply_rules(docs, calibrate(docs, labels, config), config)
    return assessed.select(
        "doc_id",
        "signals.*",
        "base_failed",
        "kept",
        "failed_rules",
        "certified",
        "risk_bound",
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, config: RiskControlConfig = RiskControlConfig()
) -> DataFrame:
    """Return the documents that `assess_quality` marks as `kept`, with their original columns."""
    assessed = _apply_rules(docs, calibrate(docs, labels, config), config)
    return assessed.filter("kept").select(restore_column_names(docs))


def calibrate(
    docs: DataFrame, labels: DataFrame, config: RiskControlConfig
) -> DataFrame:
    """Return the selected level, cutoffs and holdout statistics for each labelled stratum."""
    rejection_counts = stage(_count_holdout_rejections(docs, labels, config))
    alpha = (1 - config.confidence) / max(
        rejection_counts.select("stratum").distinct().count(), 1
    )
    fallback_level = 0
    if config.borrow:
        sums = (F.sum(name).alias(name) for name in ("good", "bad"))
        pooled_counts = (
            rejection_counts.groupBy("fails_from").agg(*sums).toArrow().to_pylist()
        )
        fallback_level = choose_level(pooled_counts, config, 1 - config.confidence)[
            "level"
        ]

    @F.arrow_udf(_CALIBRATION_SCHEMA)
    def choose_level_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [
                    choose_level(counts, config, alpha, fallback_level)
                    for counts in batch.to_pylist()
                ]
            )

    selected_levels = (
        rejection_counts.groupBy("stratum")
        .agg(F.collect_list(F.struct("fails_from", "good", "bad")).alias("tally"))
        .select("stratum", choose_level_udf("tally").alias("choice"))
        .select("stratum", "choice.*")
    )
    cutoffs = [
        config.ladder(rule)[F.col("level")].alias(rule.name) for rule in config.rules
    ]
    return stage(selected_levels.withColumn("cutoffs", F.struct(*cutoffs)))


def binomial_cdf(max_events: int, trials: int, p: float) -> np.ndarray:
    """Return the binomial CDF evaluated at 0, 1, ..., `max_events`."""
    events = np.arange(1, max_events + 1)
    log_ratios = np.log((trials - events + 1) / events) + log(p) - log1p(-p)
    return np.cumsum(
        np.exp(trials * log1p(-p) + np.concatenate([[0], np.cumsum(log_ratios)]))
    )


def binomial_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound on the event rate at significance level `alpha`."""
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        if binomial_cdf(events, trials, middle)[-1] > alpha:
            low = middle
        else:
            high = middle
    return high


def choose_level(
    rejection_counts: list[dict],
    config: RiskControlConfig,
    alpha: float,
    fallback_level: int = 0,
) -> dict:
    """Select the level with the fewest misclassifications that satisfies the risk limit.

    `rejection_counts` holds the number of `good` and `bad` texts first rejected at each level. With
    too few labels to certify a level, use `fallback_level`, lowered until it rejects no labelled
    good text, or level 0 if there are no good labels.
    """
    counts = np.zeros((config.levels + 2, 2), np.int64)
    for entry in rejection_counts:
        counts[entry["fails_from"]] = entry["good"], entry["bad"]
    n_good, n_bad = counts.sum(axis=0)
    good_rejected, bad_rejected = counts.cumsum(axis=0)[:-1].T
    limit = config.max_false_rejection
    max_rejections = (
        np.count_nonzero(binomial_cdf(int(n_good * limit), n_good, limit) <= alpha) - 1
    )
    if certified := bool(max_rejections >= 0):
        gains = (bad_rejected - good_rejected)[good_rejected <= max_rejections]
        best_levels = np.flatnonzero(gains == gains.max())
        level = best_levels[len(best_levels) // 2]
    else:
        level = min(
            fallback_level if n_good else 0, np.count_nonzero(good_rejected == 0) - 1
        )
    return {
        "level": level,
        "n_good": n_good,
        "n_bad": n_bad,
        "good_rejected": good_rejected[level],
        "bad_rejected": bad_rejected[level],
        "certified": certified,
        "risk_bound": (
            binomial_upper_bound(max(max_rejections, 0), n_good, alpha)
            if level
            else 0.0
        ),
    }


def _count_holdout_rejections(
    docs: DataFrame, labels: DataFrame, config: RiskControlConfig
) -> DataFrame:
    """Count good and bad documents by stratum and by the first level that rejects them."""
    doc_labels = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = Lookup(
        doc_labels.agg(F.expr("max(quality) = 1 AS is_good")), ["doc_id"]
    )
    df = docs.select("doc_id", "text", F.col(config.stratum).alias("stratum"))
    signals = texts.map_texts("text", _compute_signals, _SIGNALS_SCHEMA)
    # Avoid shuffling text: either broadcast the labels or compute the signals before the join.
    if doc_labels.is_small:
        df = doc_labels.join(df).withColumn("signals", signals)
    else:
        df = doc_labels.join(df.select("doc_id", "stratum", signals.alias("signals")))

    def count_levels_passed(rule: QualityRule) -> Column:
        return F.size(
            F.filter(config.ladder(rule), lambda cutoff: _signal_ratio(rule) <= cutoff)
        )

    first_failing_level = F.array_min(F.array(*map(count_levels_passed, config.rules)))
    return (
        df.filter(~_fails_base_rule())
        .select("doc_id", "stratum", "is_good", first_failing_level.alias("fails_from"))
        .distinct()
        .groupBy("stratum", "fails_from")
        .agg(
            F.expr("count_if(is_good) AS good"), F.expr("count_if(NOT is_good) AS bad")
        )
    )


def _apply_rules(
    docs: DataFrame, calibration: DataFrame, config: RiskControlConfig
) -> DataFrame:
    strata = Lookup(
        calibration.select("stratum", "level", "certified", "risk_bound"), ["stratum"]
    )
    df = docs.select(
        *alias_to_internal_names(docs),
        "doc_id",
        F.col(config.stratum).alias("stratum"),
        texts.map_texts("text", _compute_signals, _SIGNALS_SCHEMA).alias("signals"),
    )
    df = strata.join(df, "left").fillna(
        {"level": 0, "certified": False, "risk_bound": 0.0}
    )
    level = F.col("level")
    failures = [
        F.when(_signal_ratio(r) > config.ladder(r)[level], r.name) for r in config.rules
    ]
    result_columns = {
        "base_failed": _fails_base_rule(),
        "failed_rules": F.array_compact(F.array(*failures)),
    }
    passes_all_rules = F.expr("NOT base_failed AND size(failed_rules) = 0")
    return df.withColumns(result_columns).withColumn("kept", passes_all_rules)


def _signal_ratio(rule: QualityRule) -> Column:
    return F.try_divide(f"signals.{rule.numerator}", f"signals.{rule.denominator}")


def _fails_base_rule() -> Column:
    n_words = F.col("signals.n_words")
    n_repeat_words = F.col("signals.n_repeat_words")
    return (n_words < _MIN_WORDS) | (
        100 * n_repeat_words > _MAX_REPEAT_PERCENT * n_words
    )


def _compute_signals(chunk: pa.LargeStringArray) -> pa.StructArray:
    data, bounds = texts.unpack(chunk)
    words = texts.split_runs(data, bounds, _IS_WORD_BYTE[data])
    lines = texts.split_runs(data, bounds, data != ord("\n"))
    has_word = (
        np.diff(np.searchsorted(words.starts, np.append(lines.starts, len(data)))) > 0
    )
    _, line_ids = texts.distinct(lines.values)
    distinct_lines = np.unique(
        (texts.segment_ids(lines.bounds) << 32 | line_ids)[has_word]
    )
    n_lines = texts.segment_sums(has_word, lines.bounds)
    return texts.to_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=texts.segment_sums(_IS_WORD_CHAR_START[data], bounds),
        n_symbols=texts.segment_sums(_IS_SYMBOL[data], bounds),
        n_dup_lines=n_lines - np.bincount(distinct_lines >> 32, minlength=len(chunk)),
        n_repeat_words=texts.segment_sums(_repeated_ngram_mask(words), words.bounds),
        n_lines=n_lines,
        n_capitals=texts.segment_sums(_IS_CAPITAL[data], bounds),
    )


def _repeated_ngram_mask(words: texts.Tokens) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    _, word_ids = texts.distinct(words.values)
    mask = np.zeros(len(word_ids), bool)
    if len(word_ids) < _REPEAT_WINDOW:
        return mask
    text_ids = texts.segment_ids(words.bounds).astype(word_ids.dtype)
    start_text_ids = text_ids[: 1 - _REPEAT_WINDOW]
    end_text_ids = text_ids[_REPEAT_WINDOW - 1 :]
    ngrams = np.column_stack(
        [start_text_ids, sliding_window_view(word_ids, _REPEAT_WINDOW)]
    )
    keys = texts.pack(ngrams.ravel(), np.arange(len(ngrams) + 1) * ngrams[0].nbytes)
    _, ngram_ids = texts.distinct(keys)
    valid_starts = np.flatnonzero(start_text_ids == end_text_ids)
    ngram_ids = ngram_ids[valid_starts]
    repeated_starts = valid_starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    for shift in range(_REPEAT_WINDOW):
        mask[repeated_starts + shift] = True
    return mask
