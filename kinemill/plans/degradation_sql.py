"""DuckDB reference queries for validating the degradation scoring jobs.

SQL has no pseudo-inverse. Each feature is instead regressed out of the later ones, and the score
sums the squared residuals divided by their baseline variances. This equals the squared Mahalanobis
distance as long as the features that vary in the baseline are linearly independent there.
"""

from collections.abc import Sequence

from kinemill.operators.feature_sets import DEGRADATION, VIBRATION
from kinemill.plans.datasets_sql import HAS_ALL_METADATA
from kinemill.plans.features_sql import (
    DEGRADATION_FEATURES,
    VIBRATION_FEATURES,
    degradation_columns,
)
from kinemill.plans.signals_sql import DEGRADATION_METADATA, REQUEST_TICKS
from kinemill.plans.spectra_sql import box_plot_stats_sql

_IS_FRESH = "session_phase = 'fresh_baseline'"
_IS_WORKING_PHASE = (
    "session_phase IN ('fresh_baseline', 'repeated_task', 'fatigue_like')"
)
_OVER_BASELINE = f"FILTER ({_IS_FRESH}) OVER ()"
_EXERTION = """CASE WHEN rpe IS NULL OR NOT isfinite(rpe) THEN 'unknown' WHEN rpe <= 3 THEN 'fresh'
    WHEN rpe <= 6 THEN 'medium_fatigue' ELSE 'fatigue_like' END"""
CLEAN_LABEL_FEATURES = f"FROM ({DEGRADATION_FEATURES}) WHERE label_quality = 'clean'"


def _with_distance(windows_sql: str, features: Sequence[str]) -> str:
    centred = ", ".join(
        f"{name} - avg({name}) {_OVER_BASELINE} AS {name}" for name in features
    )
    ctes = [
        f"step0 AS MATERIALIZED (SELECT * REPLACE ({centred}), 0e0 AS score FROM ({windows_sql}))"
    ]
    for i, name in enumerate(features):
        variance = f"nullif(var_pop({name}) {_OVER_BASELINE}, 0)"
        replacements = [f"score + coalesce({name} ** 2 / {variance}, 0) AS score"] + [
            f"""{other} - coalesce({name} * covar_pop({name}, {other}) {_OVER_BASELINE}
                / {variance}, 0) AS {other}""" for other in features[i + 1 :]
        ]
        step_sql = f"SELECT * REPLACE ({', '.join(replacements)}) FROM step{i}"
        ctes.append(f"step{i + 1} AS MATERIALIZED ({step_sql})")
    return f"WITH {', '.join(ctes)} FROM step{len(features)}"


def score_new_windows(ticks_sql: str) -> str:
    """Build a query that scores new windows against the baseline fitted on the recordings."""
    union_sql = (
        f"({CLEAN_LABEL_FEATURES}) UNION ALL BY NAME ({degradation_columns(ticks_sql)})"
    )
    return f"""
    SELECT trial_id, window_start_idx, score FROM ({_with_distance(union_sql, DEGRADATION.features)})
    WHERE label_quality IS NULL"""


BASELINE_COHORTS = f"""
    SELECT *, sum(if(in_baseline, window_count, 0)) OVER () >= 10 AS baseline_sufficient
    FROM (
        SELECT session_phase, {_EXERTION} AS rpe_weak_label, count(*) AS window_count,
            count(DISTINCT subject_id) AS subject_count, {_IS_FRESH} AS in_baseline,
            {_IS_WORKING_PHASE} AS in_evaluation
        FROM ({DEGRADATION_METADATA}) WHERE label_quality = 'clean' GROUP BY ALL)"""

_STANDARDIZED = ", ".join(
    f"""({name} - avg({name}) {_OVER_BASELINE})
        / coalesce(nullif(stddev_pop({name}) {_OVER_BASELINE}, 0), 1) AS {name}"""
    for name in DEGRADATION.features
)
STANDARDIZED_FEATURES = f"""
    SELECT trial_id, window_start_idx, session_phase, {_STANDARDIZED}
    FROM ({CLEAN_LABEL_FEATURES}) WHERE {_IS_WORKING_PHASE}"""

DEGRADATION_SCORES = f"""
    SELECT trial_id, window_start_idx, subject_id, session_phase, rpe, label, motion_phase,
        {_EXERTION} AS rpe_weak_label, score AS movement_degradation_score,
        score AS fatigue_proxy_score, score > 12 AS fatigue_anomaly
    FROM ({_with_distance(CLEAN_LABEL_FEATURES, DEGRADATION.features)}) WHERE {_IS_WORKING_PHASE}"""

_COMPLETE_VIBRATION = f"""
    FROM ({VIBRATION_FEATURES}) WHERE label_quality = 'clean' AND {HAS_ALL_METADATA}
        AND {" + ".join(VIBRATION.features)} IS NOT NULL"""
VIBRATION_SCORES = f"""
    SELECT trial_id, window_start_idx, subject_id, session_phase, rpe, label,
        score AS fatigue_proxy_score, score > 12 AS fatigue_anomaly
    FROM ({_with_distance(_COMPLETE_VIBRATION, VIBRATION.features)})
    WHERE {_IS_WORKING_PHASE} OR session_phase = 'recovery'"""

POSTED_WINDOW_SCORES = f"""
    SELECT window_id, subject_id, len(ticks)::INT AS tick_count,
        score AS movement_degradation_score, score AS fatigue_proxy_score,
        score > 12 AS fatigue_anomaly, 12e0 AS threshold
    FROM ready_windows JOIN ({score_new_windows(REQUEST_TICKS)}) ON window_id = window_start_idx
    WHERE request = 'degradation'"""

_GROUPED_SCORES = f"""
    SELECT grouped_by, group_name, movement_degradation_score AS x
    FROM ({DEGRADATION_SCORES})
        UNPIVOT (group_name FOR grouped_by IN (session_phase, rpe_weak_label))"""

SCORE_DISTRIBUTION = f"""
    SELECT grouped_by, group_name, count(*) AS window_count, avg(x) AS mean_score,
        stddev_samp(x) AS std_score, min(x) AS min_score, quantile_cont(x, 0.25) AS q1,
        median(x) AS median_score, quantile_cont(x, 0.75) AS q3, max(x) AS max_score
    FROM ({_GROUPED_SCORES}) GROUP BY ALL"""

SCORE_BOX_STATS = box_plot_stats_sql(_GROUPED_SCORES, "grouped_by, group_name")

THRESHOLD_SWEEP = f"""
    SELECT threshold, grouped_by, group_name, count(*) AS window_count,
        count(*) FILTER (x > threshold) AS flagged_count,
        flagged_count / window_count AS flagged_share
    FROM (SELECT *, unnest(range(1, 101))::INT AS threshold FROM ({_GROUPED_SCORES}))
    GROUP BY threshold, grouped_by, group_name"""
