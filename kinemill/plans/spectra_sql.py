"""DuckDB reference queries for validating the spectral jobs, using a direct DFT."""

from kinemill.plans.signals_sql import (
    DEGRADATION_METADATA,
    DEGRADATION_TICKS,
    REQUEST_TICKS,
    norm,
    join_on_window_key_sql,
)


def _frequency_bins_sql(ticks_query: str) -> str:
    return f"""
    SELECT trial_id, window_start_idx, bin_no::INT AS bin_no, 50 * bin_no / n AS freq_hz,
        if(bin_no = 0, 0, sum(x * cos(2 * pi() * (bin_no * tick_no % n) / n)) ** 2
            + sum(x * sin(2 * pi() * (bin_no * tick_no % n) / n)) ** 2) AS power
    FROM (
        SELECT *, unnest(range(n // 2 + 1)) AS bin_no
        FROM (
            SELECT trial_id, window_start_idx, tick_no, count(*) OVER whole AS n,
                {norm("gyro_up")} - avg({norm("gyro_up")}) OVER whole AS x
            FROM ({ticks_query}) WINDOW whole AS (PARTITION BY trial_id, window_start_idx))
        WHERE n >= 4)
    GROUP BY trial_id, window_start_idx, bin_no, n"""


def _band_power_sql(low_hz: float, high_hz: float) -> str:
    return f"sum(if(freq_hz BETWEEN {low_hz} AND {high_hz}, power, 0))"


def spectral_features_sql(ticks_query: str) -> str:
    """Build a query for the four spectral features of each window with at least four ticks."""
    return f"""
    SELECT trial_id, window_start_idx, {_band_power_sql(4, 8)} AS fft_energy_4_8,
        {_band_power_sql(8, 12)} AS fft_energy_8_12,
        fft_energy_8_12 / ({_band_power_sql(0.5, 24)} + 1e-9) AS fft_band_ratio_8_12,
        sum(if(total > 1e-12 AND p > 1e-12, -p * ln(p), 0)) / ln(count(*)) AS spectral_entropy
    FROM (
        SELECT *, sum(power) OVER (PARTITION BY trial_id, window_start_idx) AS total,
            power / total AS p
        FROM ({_frequency_bins_sql(ticks_query)}))
    GROUP BY trial_id, window_start_idx"""


_METADATA = """trial_id, window_start_idx, subject_id, label, session_phase, motion_phase,
    motion_phase_purity, window_start_ms"""

POWER_SPECTRUM = join_on_window_key_sql(
    f"SELECT {_METADATA} FROM ({DEGRADATION_METADATA})",
    f"FROM ({_frequency_bins_sql(DEGRADATION_TICKS)}) WHERE freq_hz <= 15",
)

PHASE_SPECTRUM = f"""
    SELECT session_phase, bin_no, freq_hz, count(*) AS window_count,
        avg(ln(1 + power)) AS mean_log_power
    FROM ({POWER_SPECTRUM}) GROUP BY ALL"""

BAND_PROFILE = f"""
    SELECT {_METADATA}, {_band_power_sql(4, 8)} AS fft_energy_4_8, {_band_power_sql(8, 12)} AS fft_energy_8_12,
        fft_energy_8_12 / ({_band_power_sql(0.5, 15)} + 1e-9) AS fft_ratio_8_12
    FROM ({POWER_SPECTRUM}) GROUP BY {_METADATA}"""


def box_plot_stats_sql(values_query: str, group_keys: str) -> str:
    """Build a query for the box plot statistics of `x` in each group."""
    is_inlier = "x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"
    return f"""
    SELECT {group_keys}, count(*) AS window_count, least(q1, min(x) FILTER ({is_inlier})) AS whisker_low,
        q1, median_value, q3, greatest(q3, max(x) FILTER ({is_inlier})) AS whisker_high,
        count(*) FILTER (NOT {is_inlier}) AS outlier_count
    FROM (
        SELECT *, quantile_cont(x, 0.25) OVER box AS q1,
            quantile_cont(x, 0.5) OVER box AS median_value, quantile_cont(x, 0.75) OVER box AS q3
        FROM ({values_query}) WINDOW box AS (PARTITION BY {group_keys}))
    GROUP BY {group_keys}, q1, median_value, q3"""


BAND_BOX_STATS = box_plot_stats_sql(
    f"""FROM ({BAND_PROFILE})
        UNPIVOT (x FOR measure IN (fft_energy_4_8, fft_energy_8_12, fft_ratio_8_12))""",
    "session_phase, measure",
)

SPECTRAL_MEASURES = f"""
    SELECT window_id, coalesce(len(ticks), 0)::INT AS tick_count,
        coalesce(COLUMNS('^(fft|spectral)_.*'), 0) AS '\\0'
    FROM ready_windows
    LEFT JOIN ({spectral_features_sql(REQUEST_TICKS)}) ON window_id = window_start_idx"""
