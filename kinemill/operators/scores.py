"""Degradation score analysis: cohorts, score distributions and flag rates."""

from collections.abc import Sequence
from fractions import Fraction
from math import floor

from pyspark.sql import DataFrame

from kinemill.functions.labels import exertion_band
from kinemill.functions.sql import array_literal, columns, literal
from kinemill.operators.distributions import summarize
from kinemill.operators.ordering import number_rows
from kinemill.schema import BASELINE_PHASE, WINDOW_KEY, WORKING_PHASES

SCORE_COLUMN = "movement_degradation_score"
GROUP_COLUMNS = ("grouped_by", "group_name")


def summarize_cohorts(windows: DataFrame) -> DataFrame:
    """Count windows and subjects by session phase and exertion; flag baseline/evaluation cohorts."""
    return (
        windows.groupBy("session_phase", *columns(rpe_weak_label=exertion_band("rpe")))
        .agg(
            *columns(
                window_count="count(*)", subject_count="count(DISTINCT subject_id)"
            )
        )
        .selectExpr(
            "*",
            f"session_phase = '{BASELINE_PHASE}' AS in_baseline",
            f"array_contains({array_literal(WORKING_PHASES)}, session_phase) AS in_evaluation",
        )
    )


def explode_by_phase_and_exertion(scores: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot each score (as `value`) into one row for its session phase and one for its exertion."""
    values = scores.withColumnRenamed(SCORE_COLUMN, "value")
    return values.unpivot(
        [*id_cols, "value"], ["session_phase", "rpe_weak_label"], *GROUP_COLUMNS
    )


def flagged_by_threshold(scores: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Count the windows each candidate threshold would flag, by session phase and by exertion."""
    candidates = array_literal(sorted(set(thresholds)))
    num_exceeded = f"size(filter({candidates}, threshold -> value > threshold))"
    counts = columns(
        window_count="sum(count)", flagged_count="sum(IF(place < exceeded, count, 0))"
    )
    return (
        explode_by_phase_and_exertion(scores)
        .groupBy(*GROUP_COLUMNS, *columns(exceeded=num_exceeded))
        .count()
        .selectExpr("*", f"posexplode({candidates}) AS (place, threshold)")
        .groupBy("threshold", *GROUP_COLUMNS)
        .agg(*counts)
        .selectExpr("*", "flagged_count / window_count AS flagged_share")
    )


def lowest_threshold(scores: DataFrame, max_flag_rate: float) -> float | None:
    """Return the lowest score exceeded by at most `max_flag_rate` of the windows, or None."""
    max_flagged = floor(Fraction(str(max_flag_rate)) * scores.count())
    negated_scores = scores.selectExpr(
        *WINDOW_KEY, SCORE_COLUMN, f"-{SCORE_COLUMN} AS negated"
    )
    ranked = number_rows(negated_scores, [], ["negated", *WINDOW_KEY], "place")
    matches = ranked.filter(f"place = {max_flagged}").collect()
    return matches[0][SCORE_COLUMN] if matches else None


def flagged_by_split(scores: DataFrame, threshold: float) -> DataFrame:
    """Compute each split's fraction of windows above `threshold`, by session phase and by exertion."""
    flagged_count = f"count_if(value > {literal(threshold)})"
    return (
        explode_by_phase_and_exertion(scores, "split_name")
        .groupBy("split_name", *GROUP_COLUMNS)
        .agg(*columns(window_count="count(*)", flagged_count=flagged_count))
        .selectExpr("*", "flagged_count / window_count AS flagged_share")
    )


def summary_by_variant(scores: DataFrame) -> DataFrame:
    """Compute score count, mean, median and standard deviation per `variant` and session phase."""
    keys = ["variant", "session_phase"]
    return summarize(
        scores.selectExpr(*keys, f"{SCORE_COLUMN} AS value"), keys
    ).selectExpr(
        *keys,
        "value_count AS window_count",
        "mean_value AS mean_score",
        "median_value AS median_score",
        "std_value AS std_score",
    )


def risk_by_subject(postures: DataFrame, scores: DataFrame) -> DataFrame:
    """Summarize each subject's risky posture rate and degradation scores."""
    windows = postures.select("subject_id", "posture_class").unionByName(
        scores.select("subject_id", SCORE_COLUMN, "fatigue_anomaly"),
        allowMissingColumns=True,
    )
    stoop_count, twist_count = (
        f"count_if(posture_class = '{kind}_risk')" for kind in ("stoop", "twist")
    )
    return windows.groupBy("subject_id").agg(
        *columns(
            posture_count="count(posture_class)",
            stoop_count=stoop_count,
            twist_count=twist_count,
            risk_share=f"try_divide({stoop_count} + {twist_count}, count(posture_class))",
            degradation_count=f"count({SCORE_COLUMN})",
            flagged_count="count_if(fatigue_anomaly)",
            mean_score=f"avg({SCORE_COLUMN})",
            max_score=f"max({SCORE_COLUMN})",
        )
    )
