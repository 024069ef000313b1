"""Jobs that order samples by time, split them into windows, and derive and filter signals."""

from pyspark.sql import DataFrame, SparkSession

from kinemill.functions.signals import derived_signals
from kinemill.functions.sql import alias_expressions
from kinemill.operators import filtering
from kinemill.operators.features import jerk_steps
from kinemill.operators.windows import (
    cut_windows,
    with_sample_index,
    one_array_per_reading,
    unpack,
)
from kinemill.plans.common import recordings
from kinemill.schema import WINDOW_KEY
from kinemill.settings import DEFAULTS, Settings
from kinemill.sources.tables import read_table

_SAMPLE_KEY = ("source_file", "line_no", "trial_id")


def order_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each trial's samples in time order. Supports trials of any length."""
    return with_sample_index(
        recordings(spark, data_dir).select(*_SAMPLE_KEY, "timestamp_ms")
    )


def sample_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each sample's magnitudes, trunk twist rate, flexion and lateral bend."""
    return recordings(spark, data_dir).selectExpr(
        *_SAMPLE_KEY, *alias_expressions(derived_signals())
    )


def posture_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the posture windows with their labels, dominant motion phase and time range."""
    return cut_windows(
        recordings(spark, data_dir), settings.posture_window()
    ).aggregate()


def degradation_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the degradation windows with their metadata and one array per channel and angle."""
    windows = cut_windows(recordings(spark, data_dir), settings.degradation_window())
    return one_array_per_reading(windows.pack())


def lowpass_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Low-pass filter each posture window independently and return one row per tick."""
    windows = cut_windows(
        recordings(spark, data_dir, ()), settings.posture_window()
    ).pack()
    return unpack(filtering.lowpass(windows, settings), WINDOW_KEY)


def highpass_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """High-pass filter each degradation window independently to remove gravity and drift.

    Returns one row per tick.
    """
    windows = cut_windows(
        recordings(spark, data_dir, ()), settings.degradation_window()
    ).pack()
    return unpack(filtering.highpass(windows, settings), WINDOW_KEY)


def zero_phase_filter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply zero-phase low-pass and high-pass filters to every channel of the request windows."""
    request_windows = read_table(spark, data_dir, "ready_windows")
    return filtering.apply_both_filters(request_windows, "window_id", settings)


def window_jerk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute both sensors' jerk between consecutive ticks of each request window."""
    request_windows = read_table(spark, data_dir, "ready_windows")
    return jerk_steps(request_windows, "window_id", settings.sampling_hz)
