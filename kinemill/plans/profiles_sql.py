"""DuckDB reference queries used to validate the data profiling jobs."""

from kinemill.plans.ingest_sql import CLEAN_SAMPLES
from kinemill.plans.signals_sql import (
    POSTURE_TICKS,
    POSTURE_WINDOWS,
    finite_or_null_sql,
    norm,
)
from kinemill.schema import (
    ANGLES,
    CHANNELS,
    LABEL_TO_CLASS,
    LOGGED_COLUMNS,
    NUMERIC_COLUMNS,
)

TRAIN_CLASS = f"MAP {LABEL_TO_CLASS}[label]"

_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
            100 * null_count / count(*) AS null_pct,
            '{"double" if name in NUMERIC_COLUMNS else "string"}' AS data_type FROM samples"""
    for name in (*LOGGED_COLUMNS, "source_file")
)
MISSINGNESS = f"""
    WITH samples AS ({CLEAN_SAMPLES})
    SELECT *, missing_rank <= 30 AND null_count > 0 AS in_top_30
    FROM (
        SELECT *, row_number() OVER (ORDER BY null_count DESC, column_name)::INT AS missing_rank
        FROM ({_NULL_COUNTS_SQL}))"""


def _category_counts_sql(category_cols: str, samples_sql: str = CLEAN_SAMPLES) -> str:
    return f"""
    SELECT column_name, category, count(*) AS row_count
    FROM ({samples_sql}) UNPIVOT INCLUDE NULLS (category FOR column_name IN ({category_cols}))
    GROUP BY ALL"""


_TOTALS = """
    SELECT 'totals' AS section, unnest(['num_rows', 'num_trials', 'num_subjects']) AS item,
        unnest([count(*), count(DISTINCT trial_id), count(DISTINCT subject_id)])::DOUBLE AS amount
    FROM imu_samples"""
RECORDING_PROFILE = f"""{_TOTALS}
    UNION ALL ({_category_counts_sql("label, risk_label, session_phase, motion_phase, label_quality")})
    UNION ALL
    SELECT 'missing_rate', column_name, null_pct / 100
    FROM ({MISSINGNESS}) WHERE missing_rank <= 30"""

_NAN_TO_NULL_COLUMNS = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in NUMERIC_COLUMNS
)
_MINIMALLY_CLEANED_SAMPLES = f"""
    SELECT * REPLACE (coalesce(label_quality, 'unknown') AS label_quality, {_NAN_TO_NULL_COLUMNS})
    FROM imu_samples"""
LEAN_RECORDING_PROFILE = f"""
    WITH samples AS ({_MINIMALLY_CLEANED_SAMPLES}) {_TOTALS}
    UNION ALL ({_category_counts_sql("label, risk_label, session_phase, label_quality", "FROM samples")})
    UNION ALL (
        SELECT 'missing_rate', column_name, null_pct / 100
        FROM ({_NULL_COUNTS_SQL}) ORDER BY null_count DESC, column_name LIMIT 30)"""

TOP_CATEGORIES = f"""
    SELECT *, row_number() OVER (
        PARTITION BY column_name ORDER BY row_count DESC, category)::INT AS category_rank
    FROM ({_category_counts_sql("label, session_phase, motion_phase, label_quality, subject_id")})
    WHERE category IS NOT NULL
    QUALIFY category_rank <= if(column_name = 'subject_id', 40, 30)"""

TOP_COMBINATIONS = f"""
    SELECT label, session_phase, subject_id, count(*) AS row_count, row_number() OVER (
        ORDER BY count(*) DESC, label, session_phase, subject_id)::INT AS combination_rank
    FROM ({CLEAN_SAMPLES}) WHERE subject_id IS NOT NULL
    GROUP BY label, session_phase, subject_id QUALIFY combination_rank <= 20"""

_FINITE_TIMESTAMP = finite_or_null_sql("timestamp_ms")
_DURATION = f"if(count({_FINITE_TIMESTAMP}) > 1, greatest((max({_FINITE_TIMESTAMP}) - min({_FINITE_TIMESTAMP})) / 1000, 1e-9), NULL)"


def _first_by_file_order_sql(*column_names: str) -> str:
    return ", ".join(
        f"first({name} ORDER BY source_file, line_no) AS {name}"
        for name in column_names
    )


TRIAL_STATS = f"""
    SELECT trial_id, {_first_by_file_order_sql("subject_id", "label", "session_phase")},
        first(motion_phase ORDER BY phase_rows DESC, source_file, line_no) AS motion_phase,
        max(phase_rows) / count(*) AS motion_phase_purity, {_first_by_file_order_sql("label_quality")},
        count(*) AS row_count, {_DURATION} AS duration_s,
        (count({_FINITE_TIMESTAMP}) - 1) / duration_s AS approx_hz, min(source_file) AS source_file
    FROM (
        SELECT *, count(*) OVER (PARTITION BY trial_id, motion_phase) AS phase_rows
        FROM ({CLEAN_SAMPLES}))
    GROUP BY trial_id"""

LEAN_TRIAL_STATS = f"""
    SELECT trial_id, {_first_by_file_order_sql("subject_id", "label")}, count(*) AS row_count,
        {_DURATION} AS duration_s, row_count / duration_s AS approx_hz,
        min(source_file) AS source_file
    FROM imu_samples WHERE trial_id IS NOT NULL GROUP BY trial_id"""

TRIAL_DESCRIPTION = f"""
    WITH trials AS (SELECT * REPLACE (row_count::DOUBLE AS row_count) FROM ({TRIAL_STATS}))
    SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
        min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value,
        quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM trials UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (motion_phase_purity, row_count, duration_s, approx_hz))
    GROUP BY column_name
    UNION ALL BY NAME
    SELECT column_name, sum(n)::BIGINT AS value_count, count(x) AS distinct_count,
        first(x ORDER BY n DESC, x) AS top_value, nullif(max(n), 0) AS top_count
    FROM (
        SELECT column_name, x, count(x) AS n
        FROM trials UNPIVOT INCLUDE NULLS (x FOR column_name IN (
            trial_id, subject_id, label, session_phase, motion_phase, label_quality, source_file))
        GROUP BY column_name, x)
    GROUP BY column_name"""


def _histograms_sql(values_sql: str, group_col: str, bins: int, count_col: str) -> str:
    return f"""
    WITH spans AS (
        SELECT {group_col}, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo, max(x) + pad AS hi
        FROM ({values_sql}) WHERE isfinite(x) GROUP BY {group_col}),
    counts AS (
        SELECT {group_col}, least(floor({bins} * (x - lo) / (hi - lo)), {bins - 1}) AS bin, count(*) AS n
        FROM ({values_sql}) JOIN spans USING ({group_col}) WHERE isfinite(x) GROUP BY ALL)
    SELECT {group_col}, bin::INT AS bin_no, lo + bin * (hi - lo) / {bins} AS bin_low,
        lo + (bin + 1) * (hi - lo) / {bins} AS bin_high, coalesce(n, 0) AS {count_col}
    FROM (SELECT *, unnest(range({bins})) AS bin FROM spans) LEFT JOIN counts USING ({group_col}, bin)"""


CHANNEL_VALUES = f"""
    FROM imu_samples UNPIVOT INCLUDE NULLS (x FOR channel IN ({", ".join(CHANNELS)}))"""
CHANNEL_HISTOGRAMS = _histograms_sql(CHANNEL_VALUES, "channel", 40, "sample_count")
TRIAL_HISTOGRAMS = _histograms_sql(
    f"FROM ({TRIAL_STATS}) UNPIVOT (x FOR measure IN (row_count, approx_hz))",
    "measure",
    20,
    "trial_count",
)

TRIAL_CHANNEL_STATS = f"""
    SELECT trial_id, channel, count(v) AS finite_count, coalesce(avg(v), 0) AS mean_value,
        coalesce(stddev_pop(v), 0) AS std_value, coalesce(min(v), 0) AS min_value,
        coalesce(max(v), 0) AS max_value, coalesce(var_pop(v), 0) AS var_value,
        coalesce(sqrt(avg(v * v)), 0) AS rms_value
    FROM (SELECT *, {finite_or_null_sql("x")} AS v FROM ({CHANNEL_VALUES})) GROUP BY trial_id, channel"""

SENSOR_CORRELATION = f"""
    SELECT trial_id, count(*) AS row_count, stddev_pop(up) AS gyro_up_mag_std,
        stddev_pop(low) AS gyro_low_mag_std,
        if(row_count < 3 OR gyro_up_mag_std < 1e-9 OR gyro_low_mag_std < 1e-9, 0, corr(up, low))
            AS upper_lower_gyro_corr
    FROM (SELECT trial_id, {norm("gyro_up")} AS up, {norm("gyro_low")} AS low FROM imu_samples)
    GROUP BY trial_id"""

ORIENTATION_COVERAGE = f"""
    SELECT subject_id, count(*) AS window_count, count(*) FILTER (usable) AS usable_windows,
        usable_windows / window_count AS usable_share
    FROM (
        SELECT first(subject_id ORDER BY tick_no) AS subject_id,
            {" AND ".join(f"bool_or(isfinite({angle}))" for angle in ANGLES)} AS usable
        FROM ({POSTURE_TICKS}) GROUP BY trial_id, window_start_idx)
    GROUP BY subject_id"""

CLASS_BALANCE = f"""
    WITH windows AS ({POSTURE_WINDOWS})
    SELECT *, count(*) AS item_count
    FROM (
        SELECT 'samples_by_class' AS breakdown, coalesce({TRAIN_CLASS}, 'unmapped') AS category
        FROM imu_samples
        UNION ALL SELECT 'windows_by_class', coalesce({TRAIN_CLASS}, 'unmapped') FROM windows
        UNION ALL SELECT 'windows_by_motion_phase', motion_phase FROM windows)
    GROUP BY ALL"""
