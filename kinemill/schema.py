"""Column names, categorical values and table schemas.

A subject wears two inertial sensors, on the upper (`up`) and lower (`low`) back. Each reports
acceleration in g and angular velocity in degrees per second on three axes, and optionally its
orientation in degrees.
"""

from collections.abc import Iterable

SENSORS = ("up", "low")
TRIADS = ("acc_up", "gyro_up", "acc_low", "gyro_low")


def axis_columns(triad: str) -> tuple[str, ...]:
    """Return the x, y and z column names of an accelerometer, gyroscope or magnetometer."""
    return tuple(f"{triad}_{axis}" for axis in "xyz")


CHANNELS = tuple(channel for triad in TRIADS for channel in axis_columns(triad))
ANGLES = ("pitch_up", "roll_up", "pitch_low", "roll_low")
READINGS = CHANNELS + ANGLES

# The columns of a logger's CSV file.
METADATA = (
    "trial_id",
    "subject_id",
    "timestamp_ms",
    "label",
    "risk_label",
    "session_phase",
    "rpe",
    "load_level",
    "label_quality",
)
ORIENTATION = ("pitch_up", "roll_up", "yaw_up", "pitch_low", "roll_low", "yaw_low")
OPTIONAL_GROUPS = {
    "phase": ("motion_phase",),
    "magnetometer": axis_columns("mag_low"),
    "orientation": ORIENTATION,
}
REQUIRED_COLUMNS = METADATA + CHANNELS
OPTIONAL_COLUMNS = tuple(
    column for group in OPTIONAL_GROUPS.values() for column in group
)
LOGGED_COLUMNS = REQUIRED_COLUMNS + OPTIONAL_COLUMNS
NUMERIC_COLUMNS = (
    "timestamp_ms",
    "rpe",
    *CHANNELS,
    *axis_columns("mag_low"),
    *ORIENTATION,
)
SAMPLE_COLUMNS = (*LOGGED_COLUMNS, "source_file", "line_no")

WINDOW_KEY = ("trial_id", "window_start_idx")
# The columns that a window inherits from its first sample.
ANNOTATION_COLUMNS = tuple(
    column for column in METADATA if column not in ("trial_id", "timestamp_ms")
)
# The columns of a feature table that are not features.
WINDOW_METADATA = (
    *WINDOW_KEY,
    *ANNOTATION_COLUMNS,
    "motion_phase",
    "motion_phase_purity",
    "window_start_ms",
    "window_end_ms",
)

# Strings that loggers and spreadsheets use for missing values.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan")
UNKNOWN = "unknown"

# The phases of a lift, in chronological order.
MOTION_PHASES = (
    "idle",
    "prepare_descend",
    "lift_up",
    "hold_still",
    "carry_walk",
    "place_down",
    "return_stand",
    UNKNOWN,
)

# Maps each activity label to the posture model's target class.
LABEL_TO_CLASS = {
    "safe_lift_motion": "safe_lift",
    "unsafe_flexion_motion": "stoop_risk",
    "unsafe_twist_motion": "twist_risk",
    "bend_no_load": "non_risk_bend",
    "sit_bend": "non_risk_bend",
    "walk": "normal_activity",
    "sit": "normal_activity",
    "transit_noise": "transit_ignore",
}

# The phases of a recording session. The first is the baseline for non-fatigued movement.
BASELINE_PHASE = "fresh_baseline"
WORKING_PHASES = (BASELINE_PHASE, "repeated_task", "fatigue_like")
SESSION_PHASES = (*WORKING_PHASES, "recovery")


def double_columns_ddl(columns: Iterable[str]) -> str:
    """Build a DDL schema string that declares each column as a double."""
    return ", ".join(f"{column} double" for column in columns)


SAMPLE_SCHEMA = ", ".join(
    [
        f"{name} {'double' if name in NUMERIC_COLUMNS else 'string'}"
        for name in LOGGED_COLUMNS
    ]
    + ["source_file string", "line_no bigint"]
)
UPLOAD_SCHEMA = (
    "upload_id bigint, file_path string, modified_at timestamp, content string"
)
LIVE_SCHEMA = (
    "reading_id bigint, trial_id string, subject_id string, "
    f"event_time timestamp, received_at timestamp, {double_columns_ddl(READINGS)}"
)

TABLE_SCHEMAS = {
    "imu_samples": SAMPLE_SCHEMA,
    "recording_files": UPLOAD_SCHEMA,
    "live_samples": LIVE_SCHEMA,
    "ready_windows": (
        "window_id bigint, posted_at timestamp, subject_id string, request string, "
        f"ticks array<struct<{double_columns_ddl(READINGS)}>>"
    ),
    "logged_predictions": (
        "prediction_id bigint, model_id bigint, split_name string, trial_id string, "
        "window_start_ms double, motion_phase string, true_class string, "
        "predicted_class string, probabilities array<double>"
    ),
    "model_versions": (
        "model_id bigint, variant string, n_estimators int, "
        "classes array<string>, feature_cols array<string>"
    ),
}
