"""DuckDB reference queries for validating the sample ordering, windowing and signal jobs."""

from kinemill.plans.ingest_sql import CLEAN_SAMPLES
from kinemill.schema import ANNOTATION_COLUMNS, READINGS, axis_columns

_TIME_ORDER = "timestamp_ms NULLS LAST, source_file, line_no"


def finite_or_null_sql(expr: str) -> str:
    """Build a SQL expression that replaces non-finite values with null."""
    return f"if(isfinite({expr}), {expr}, NULL)"


def norm(triad: str) -> str:
    """Build a SQL expression for a triad's magnitude, treating null and non-finite axes as 0."""
    return f"sqrt({' + '.join(f'coalesce({finite_or_null_sql(axis)}, 0) ** 2' for axis in axis_columns(triad))})"


def sample_index_sql(samples_query: str, order_by: str = _TIME_ORDER) -> str:
    """Build a query that adds each sample's zero-based index within its trial."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY trial_id ORDER BY {order_by}) - 1 AS sample_idx
    FROM ({samples_query})"""


def window_ticks_sql(
    samples_query: str, size: int, stride: int, order_by: str = _TIME_ORDER
) -> str:
    """Build a query that returns one row per sample in each complete sliding window."""
    return f"""
    WITH numbered AS ({sample_index_sql(samples_query, order_by)}),
    starts AS (
        SELECT trial_id, unnest(range(0, count(*) - {size} + 1, {stride})) AS window_start_idx
        FROM numbered GROUP BY trial_id)
    SELECT n.*, window_start_idx, tick_no
    FROM (SELECT *, unnest(range({size})) AS tick_no FROM starts) w
    JOIN numbered n
        ON n.trial_id IS NOT DISTINCT FROM w.trial_id AND sample_idx = window_start_idx + tick_no"""


def join_on_window_key_sql(left: str, right: str) -> str:
    """Build an inner join of two queries on the window key, null-safe on `trial_id`."""
    return f"""
    SELECT l.*, r.* EXCLUDE (trial_id, window_start_idx) FROM ({left}) l JOIN ({right}) r
        ON l.trial_id IS NOT DISTINCT FROM r.trial_id AND l.window_start_idx = r.window_start_idx"""


def window_metadata_sql(ticks_query: str) -> str:
    """Build a query for each window's labels, dominant motion phase and time range."""
    return f"""
    SELECT trial_id, window_start_idx,
        {", ".join(f"first({name} ORDER BY tick_no) AS {name}" for name in ANNOTATION_COLUMNS)},
        first(motion_phase ORDER BY phase_rows DESC, tick_no) AS motion_phase,
        max(phase_rows) / count(*) AS motion_phase_purity,
        first(timestamp_ms ORDER BY tick_no) AS window_start_ms,
        last(timestamp_ms ORDER BY tick_no) AS window_end_ms
    FROM (
        SELECT *,
            count(*) OVER (PARTITION BY trial_id, window_start_idx, motion_phase) AS phase_rows
        FROM ({ticks_query}))
    GROUP BY trial_id, window_start_idx"""


READING_ARRAYS = ", ".join(
    f"list(if(isnan({name}), NULL, {name}) ORDER BY tick_no) AS {name}"
    for name in READINGS
)
POSTURE_TICKS = window_ticks_sql(CLEAN_SAMPLES, 75, 38)
DEGRADATION_TICKS = window_ticks_sql(CLEAN_SAMPLES, 200, 100)

# Request windows in the sliding-window layout, with `window_id` as the start index.
REQUEST_TICKS = """
    SELECT NULL::VARCHAR AS trial_id, window_id AS window_start_idx, tick_no, tick.*
    FROM (
        SELECT window_id, unnest(ticks) AS tick, unnest(range(len(ticks))) AS tick_no
        FROM ready_windows)"""

ORDERED_SAMPLES = f"""
    SELECT source_file, line_no, trial_id, timestamp_ms, sample_idx
    FROM ({sample_index_sql(CLEAN_SAMPLES)})"""

SAMPLE_SIGNALS = f"""
    SELECT source_file, line_no, trial_id,
        {norm("acc_up")} AS acc_up_mag, {norm("acc_low")} AS acc_low_mag,
        {norm("gyro_up")} AS gyro_up_mag, {norm("gyro_low")} AS gyro_low_mag,
        abs({finite_or_null_sql("gyro_up_z")} - {finite_or_null_sql("gyro_low_z")}) AS twist_rate_proxy,
        abs({finite_or_null_sql("pitch_up")} - {finite_or_null_sql("pitch_low")}) AS spine_flexion,
        abs({finite_or_null_sql("roll_up")} - {finite_or_null_sql("roll_low")}) AS spine_roll_delta
    FROM imu_samples"""

POSTURE_WINDOWS = window_metadata_sql(POSTURE_TICKS)
DEGRADATION_METADATA = window_metadata_sql(DEGRADATION_TICKS)
DEGRADATION_WINDOWS = join_on_window_key_sql(
    DEGRADATION_METADATA,
    f"SELECT trial_id, window_start_idx, {READING_ARRAYS} FROM ({DEGRADATION_TICKS}) GROUP BY ALL",
)

WINDOW_JERK = f"""
    SELECT window_start_idx AS window_id, tick_no::INT AS step_no,
        50 * (lead({norm("acc_up")}) OVER in_window - {norm("acc_up")}) AS jerk_up,
        50 * (lead({norm("acc_low")}) OVER in_window - {norm("acc_low")}) AS jerk_low
    FROM ({REQUEST_TICKS})
    WINDOW in_window AS (PARTITION BY window_start_idx ORDER BY tick_no)
    QUALIFY jerk_up IS NOT NULL
    UNION ALL
    SELECT window_id, 0, 0, 0 FROM ready_windows WHERE coalesce(len(ticks), 0) < 2"""
