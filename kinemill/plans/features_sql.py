"""DuckDB reference queries used to validate the feature extraction jobs."""

from collections.abc import Callable

from kinemill.operators.feature_sets import DEGRADATION
from kinemill.plans.ingest_sql import LEAN_SAMPLES
from kinemill.plans.signals_sql import (
    DEGRADATION_METADATA,
    DEGRADATION_TICKS,
    POSTURE_TICKS,
    POSTURE_WINDOWS,
    finite_or_null_sql,
    norm,
    join_on_window_key_sql,
    window_metadata_sql,
    window_ticks_sql,
)
from kinemill.plans.spectra_sql import spectral_features_sql
from kinemill.schema import ANGLES, CHANNELS, SENSORS, TRIADS

_OVER_WINDOW = "OVER (PARTITION BY trial_id, window_start_idx ORDER BY tick_no)"
_HAS_ORIENTATION = " AND ".join(f"bool_or(isfinite({angle}))" for angle in ANGLES)
DEGRADATION_FEATURE_NAMES = ", ".join(DEGRADATION.features)


def _aggregate_finite(aggregate: str, value: str) -> str:
    return f"coalesce({aggregate}({finite_or_null_sql(value)}), 0)"


def _aggregate_present(aggregate: str, value: str) -> str:
    if aggregate in ("min", "max"):
        return finite_or_null_sql(f"{aggregate}(if(isnan({value}), NULL, {value}))")
    return (
        f"if(bool_or(isinf({value})), NULL, {aggregate}({finite_or_null_sql(value)}))"
    )


def _raw_norm(triad: str) -> str:
    return f"sqrt({triad}_x ** 2 + {triad}_y ** 2 + {triad}_z ** 2)"


def _with_signals(ticks_sql: str, norm_fn: Callable[[str], str]) -> str:
    return f"""
    SELECT *, 50 * abs(acc_up_mag - lag(acc_up_mag) {_OVER_WINDOW}) AS jerk_up,
        50 * abs(acc_low_mag - lag(acc_low_mag) {_OVER_WINDOW}) AS jerk_low,
        abs(gyro_up_z - gyro_low_z) AS twist, abs(pitch_up - pitch_low) AS spine_flexion,
        abs(roll_up - roll_low) AS spine_roll_delta
    FROM (SELECT *, {", ".join(f"{norm_fn(triad)} AS {triad}_mag" for triad in TRIADS)} FROM ({ticks_sql}))"""


def _gyro_correlation(agg_fn: Callable[[str, str], str]) -> str:
    return f"""CASE
        WHEN count(*) < 3 OR {agg_fn("stddev_pop", "gyro_up_mag")} < 1e-9
            OR {agg_fn("stddev_pop", "gyro_low_mag")} < 1e-9 THEN 0
        WHEN count({finite_or_null_sql("gyro_up_mag * gyro_low_mag")}) = count(*)
            THEN corr({finite_or_null_sql("gyro_up_mag")}, {finite_or_null_sql("gyro_low_mag")}) END"""


def posture_maps(ticks_sql: str, lean: bool = False) -> str:
    """Build a query that returns a map of the 72 posture features for each window."""
    agg_fn = _aggregate_present if lean else _aggregate_finite
    aggregates = {"mean": "avg", "std": "stddev_pop", "min": "min", "max": "max"}

    def build_stat_exprs(signal: str, *stats: str) -> dict[str, str]:
        return {f"{signal}_{stat}": agg_fn(aggregates[stat], signal) for stat in stats}

    feature_exprs = {}
    for channel in CHANNELS:
        feature_exprs |= build_stat_exprs(channel, *aggregates)
    for sensor in SENSORS:
        feature_exprs |= build_stat_exprs(f"acc_{sensor}_mag", "mean", "std")
        feature_exprs |= build_stat_exprs(f"jerk_{sensor}", "max", "mean")
        feature_exprs |= build_stat_exprs(f"gyro_{sensor}_mag", "mean", "std")
        feature_exprs[f"gyro_{sensor}_energy"] = agg_fn(
            "avg", f"gyro_{sensor}_mag ** 2"
        )
    feature_exprs["twist_rate_proxy_mean"] = agg_fn("avg", "twist")
    feature_exprs["twist_rate_proxy_max"] = agg_fn("max", "twist")
    feature_exprs["twist_rate_proxy_energy"] = agg_fn("avg", "twist ** 2")
    orientation_exprs = build_stat_exprs("pitch_up", "mean") | build_stat_exprs(
        "pitch_low", "mean"
    )
    orientation_exprs |= build_stat_exprs("spine_flexion", "mean", "max")
    orientation_exprs |= build_stat_exprs("spine_roll_delta", "mean", "max")
    for name, expr in orientation_exprs.items():
        feature_exprs[name] = expr if lean else f"if({_HAS_ORIENTATION}, {expr}, NULL)"
    feature_exprs["upper_lower_gyro_corr"] = _gyro_correlation(agg_fn)
    return f"""
    SELECT trial_id, window_start_idx,
        map({list(feature_exprs)}, [{", ".join(feature_exprs.values())}]) AS features
    FROM ({_with_signals(ticks_sql, _raw_norm if lean else norm)}) GROUP BY trial_id, window_start_idx"""


def degradation_columns(ticks_sql: str) -> str:
    """Build a query that returns the 15 degradation features for each window."""
    agg_fn = _aggregate_finite
    stats_sql = f"""
    SELECT trial_id, window_start_idx,
        {agg_fn("var_pop", "gyro_up_mag")} AS gyro_up_var,
        {agg_fn("var_pop", "gyro_low_mag")} AS gyro_low_var,
        sqrt(avg(gyro_up_mag ** 2)) AS gyro_up_rms, sqrt(avg(gyro_low_mag ** 2)) AS gyro_low_rms,
        {agg_fn("avg", "jerk_up")} AS jerk_up_mean_abs,
        {agg_fn("avg", "jerk_low")} AS jerk_low_mean_abs,
        if({_HAS_ORIENTATION}, {agg_fn("stddev_pop", "spine_flexion")}, 0) AS spine_flexion_std,
        if({_HAS_ORIENTATION}, {agg_fn("max", "spine_flexion")}, 0) AS spine_flexion_max,
        if({_HAS_ORIENTATION}, {agg_fn("stddev_pop", "spine_roll_delta")}, 0) AS roll_delta_std,
        {agg_fn("avg", "twist ** 2")} AS twist_rate_proxy_energy,
        {_gyro_correlation(agg_fn)} AS upper_lower_gyro_corr
    FROM ({_with_signals("FROM ticks", norm)}) GROUP BY trial_id, window_start_idx"""
    return f"""
    WITH ticks AS ({ticks_sql})
    SELECT s.trial_id, s.window_start_idx,
        {", ".join(f"coalesce({name}, 0) AS {name}" for name in DEGRADATION.features)}
    FROM ({stats_sql}) s LEFT JOIN ({spectral_features_sql("FROM ticks")}) f
        ON s.trial_id IS NOT DISTINCT FROM f.trial_id AND s.window_start_idx = f.window_start_idx"""


def _lean_metadata(ticks_sql: str) -> str:
    return f"SELECT * EXCLUDE (motion_phase, motion_phase_purity) FROM ({window_metadata_sql(ticks_sql)})"


POSTURE_FEATURES = join_on_window_key_sql(POSTURE_WINDOWS, posture_maps(POSTURE_TICKS))
DEGRADATION_FEATURES = join_on_window_key_sql(
    DEGRADATION_METADATA, degradation_columns(DEGRADATION_TICKS)
)

_LEAN_TICKS = window_ticks_sql(LEAN_SAMPLES, 75, 37)
LEAN_POSTURE_FEATURES = join_on_window_key_sql(
    _lean_metadata(_LEAN_TICKS), posture_maps(_LEAN_TICKS, True)
)

_VIBRATION_TICKS = window_ticks_sql(LEAN_SAMPLES, 200, 100)
_VIBRATION_STATISTICS = f"""
    SELECT trial_id, window_start_idx, {_aggregate_present("var_pop", "gyro_up_mag")} AS gyro_up_var,
        sqrt({_aggregate_present("avg", "gyro_up_mag ** 2")}) AS gyro_up_rms,
        {_aggregate_present("var_pop", "acc_up_mag")} AS acc_up_var,
        {_aggregate_present("avg", "jerk_up")} AS jerk_up_mean_abs,
        {_gyro_correlation(_aggregate_present)} AS upper_lower_gyro_corr,
        count({finite_or_null_sql("gyro_up_mag")}) = count(*) AS whole
    FROM ({_with_signals(_VIBRATION_TICKS, _raw_norm)}) GROUP BY trial_id, window_start_idx"""
VIBRATION_FEATURES = join_on_window_key_sql(
    _lean_metadata(_VIBRATION_TICKS),
    f"""SELECT trial_id, window_start_idx, gyro_up_var, gyro_up_rms, acc_up_var, jerk_up_mean_abs,
            if(whole, fft_energy_4_8, NULL) AS fft_energy_4_8,
            if(whole, fft_energy_8_12, NULL) AS fft_energy_8_12,
            if(whole, fft_band_ratio_8_12, NULL) AS fft_band_ratio_8_12,
            if(whole, spectral_entropy, 0) AS spectral_entropy, upper_lower_gyro_corr
        FROM ({join_on_window_key_sql(_VIBRATION_STATISTICS, spectral_features_sql(_VIBRATION_TICKS))})""",
)

BENDING_FEATURES = f"""
    FROM ({POSTURE_FEATURES})
    WHERE motion_phase IN ('prepare_descend', 'lift_up', 'place_down')
        AND motion_phase_purity >= 0.8"""

_LIFT_RHYTHM = f"""
    SELECT trial_id, window_start_idx, median({norm("acc_up")}) AS acc_up_mag_median,
        (count(*) FILTER (sign(y) * sign(previous) < 0))::DOUBLE AS gyro_up_y_crossings,
        first(tick_no ORDER BY abs(y) DESC, tick_no) / 50 AS gyro_up_y_peak_s,
        {_aggregate_finite("max", "rpe")} AS highest_rpe
    FROM (
        SELECT *, coalesce({finite_or_null_sql("gyro_up_y")}, 0) AS y, lag(y) {_OVER_WINDOW} AS previous
        FROM ({POSTURE_TICKS}))
    GROUP BY trial_id, window_start_idx"""
LIFT_RHYTHM_FEATURES = f"""
    SELECT * EXCLUDE (highest_rpe) REPLACE (highest_rpe AS rpe)
    FROM ({join_on_window_key_sql(POSTURE_WINDOWS, _LIFT_RHYTHM)})"""

FEATURE_CORRELATION = f"""
    WITH cells AS (FROM ({DEGRADATION_FEATURES}) UNPIVOT (x FOR feature IN ({DEGRADATION_FEATURE_NAMES})))
    SELECT a.feature AS feature_a, b.feature AS feature_b,
        coalesce({finite_or_null_sql("corr(a.x, b.x)")}, 0) AS correlation
    FROM cells a JOIN cells b
        ON a.trial_id IS NOT DISTINCT FROM b.trial_id AND a.window_start_idx = b.window_start_idx
    GROUP BY ALL"""

ALIGNED_FEATURES = f"""
    SELECT model.model_id, trial_id, window_start_idx,
        list_transform(model.feature_cols, lambda name: coalesce(features[name], 0))
            AS feature_vector,
        len(list_filter(model.feature_cols, lambda name: features[name] IS NULL))::INT
            AS filled_count
    FROM (
        SELECT *, unnest((SELECT list(m) FROM model_versions m)) AS model
        FROM ({POSTURE_FEATURES}))"""
