"""DuckDB reference queries used to validate the final output of the streaming jobs."""

from kinemill.plans.degradation_sql import score_new_windows
from kinemill.plans.signals_sql import (
    READING_ARRAYS,
    join_on_window_key_sql,
    window_ticks_sql,
)
from kinemill.schema import CHANNELS

_IS_LATE = "received_at > event_time + INTERVAL 60 SECONDS"
_WINDOW_COLUMNS = """trial_id, window_start_idx, first(subject_id ORDER BY tick_no) AS subject_id,
    min(event_time) AS window_start, max(event_time) AS window_end"""


def live_ticks(size: int, stride: int, include_late: bool = False) -> str:
    """Build a query that returns one row per live reading in each complete window."""
    readings_sql = (
        f"SELECT DISTINCT * FROM live_samples WHERE {include_late} OR NOT {_IS_LATE}"
    )
    return window_ticks_sql(readings_sql, size, stride, "event_time, reading_id")


LIVE_WINDOWS = f"SELECT {_WINDOW_COLUMNS}, {READING_ARRAYS} FROM ({live_ticks(75, 38)}) GROUP BY ALL"

_LONG_TICKS = live_ticks(200, 100)
_SCORED_WINDOWS = join_on_window_key_sql(
    f"SELECT {_WINDOW_COLUMNS} FROM ({_LONG_TICKS}) GROUP BY ALL",
    score_new_windows(_LONG_TICKS),
)
LIVE_DEGRADATION_SCORES = f"""
    SELECT * EXCLUDE (score), score AS movement_degradation_score, score > 12 AS fatigue_anomaly,
        12e0 AS threshold
    FROM ({_SCORED_WINDOWS})"""

TRIAL_HEALTH = f"""
    SELECT trial_id, count(*) AS reading_count, count(*) FILTER ({_IS_LATE}) AS late_count,
        count(*) - count(*) FILTER ({" AND ".join(f"isfinite({channel})" for channel in CHANNELS)})
            AS incomplete_count,
        min(event_time) AS first_event, max(event_time) AS last_event,
        if(reading_count > 1,
            greatest((epoch_us(last_event) - epoch_us(first_event)) / 1e6, 1e-9),
            NULL) AS duration_s,
        (reading_count - 1) / duration_s AS approx_hz
    FROM (SELECT DISTINCT * FROM live_samples) GROUP BY trial_id"""
