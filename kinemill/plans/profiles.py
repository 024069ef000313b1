"""Data profiling jobs for exploring recordings before training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kinemill.operators import profiling, trials
from kinemill.operators.cleaning import clean_lean, select_lean_samples
from kinemill.operators.distributions import describe, histograms
from kinemill.operators.windows import cut_windows
from kinemill.plans.common import (
    save_as_new_run,
    read_lean_samples,
    recordings,
    save_table,
)
from kinemill.schema import CHANNELS
from kinemill.session import run_concurrently
from kinemill.settings import DEFAULTS, Settings
from kinemill.sources.reports import write_csv, write_overview
from kinemill.sources.storage import materialize, new_run
from kinemill.sources.tables import read_table


def save_overview(
    samples: DataFrame,
    folder: str,
    category_cols: Sequence[str] = profiling.CATEGORY_COLUMNS,
) -> DataFrame:
    """Profile the samples and write the result to the run directory as one JSON document."""
    overview_df = materialize(profiling.overview(samples, category_cols))
    write_overview(overview_df, category_cols, f"{folder}/profile_recordings")
    return overview_df


def save_lean_profile(samples: DataFrame, folder: str) -> list[DataFrame]:
    """Write and return the lean profile and trial statistics for minimally cleaned samples."""
    trial_stats_df = trials.lean_trial_table(select_lean_samples(samples))
    return run_concurrently(
        samples.sparkSession,
        lambda: save_overview(samples, folder, profiling.LEAN_CATEGORY_COLUMNS),
        lambda: save_table(trial_stats_df, folder, "trial_stats_lean"),
    )


def profile_recordings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a profile of dataset size, label frequencies and null rates, plus trial statistics."""
    samples_df = recordings(spark, data_dir)
    with new_run(spark, output_dir) as run_dir:
        overview_df, _ = run_concurrently(
            spark,
            lambda: save_overview(samples_df, run_dir),
            lambda: write_csv(trials.trial_table(samples_df), f"{run_dir}/trial_stats"),
        )
    return overview_df


def profile_recordings_lean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a profile of the recordings that preserves null labels, plus lean trial statistics."""
    samples_df = clean_lean(read_table(spark, data_dir, "imu_samples"))
    with new_run(spark, output_dir) as run_dir:
        overview_df, _ = save_lean_profile(samples_df, run_dir)
    return overview_df


def missingness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank columns by null count."""
    null_counts_df = profiling.missing_values(recordings(spark, data_dir))
    return save_as_new_run(null_counts_df, output_dir, "missingness")


def trial_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each trial's subject, label, duration, sampling rate and dominant motion phase."""
    return save_as_new_run(
        trials.trial_table(recordings(spark, data_dir)), output_dir, "trial_stats"
    )


def trial_stats_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute basic statistics per non-null trial ID, using all rows for the sampling rate."""
    return trials.lean_trial_table(read_lean_samples(spark, data_dir))


def describe_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per trial table column to show typical values and outliers."""
    return describe(materialize(trials.trial_table(recordings(spark, data_dir))))


def trial_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute trial length and sampling rate histograms to find short trials and abnormal rates."""
    measure_cols = ["row_count", "approx_hz"]
    trial_stats_df = materialize(
        trials.trial_table(recordings(spark, data_dir)).select(*measure_cols)
    )
    return histograms(trial_stats_df, measure_cols, bins).withColumnRenamed(
        "value_count", "trial_count"
    )


def channel_histograms(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Compute a histogram per channel to reveal saturation, offsets and dead sensors."""
    return _build_channel_histograms(recordings(spark, data_dir), bins)


def channel_value_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, size: int = 5_000
) -> DataFrame:
    """Draw a reproducible uniform sample of each channel's readings, small enough to plot."""
    return profiling.sample_readings(recordings(spark, data_dir), size, settings.seed)


def sampled_channel_histograms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, bins: int = 40
) -> DataFrame:
    """Compute histograms from `channel_value_sample`, so rare outliers affect the range less."""
    sampled_df = channel_value_sample(spark, data_dir, settings)
    channel_exprs = (
        f"IF(channel = '{name}', reading, NULL) AS {name}" for name in CHANNELS
    )
    return _build_channel_histograms(sampled_df.selectExpr(*channel_exprs), bins)


def _build_channel_histograms(samples: DataFrame, bins: int) -> DataFrame:
    histograms_df = histograms(samples, CHANNELS, bins)
    return histograms_df.withColumnsRenamed(
        {"measure": "channel", "value_count": "sample_count"}
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 30 labels, phases and label qualities and the top 40 subjects by row count."""
    limits = dict.fromkeys(
        ("label", "session_phase", "motion_phase", "label_quality"), 30
    )
    return profiling.most_frequent(
        recordings(spark, data_dir), limits | {"subject_id": 40}
    )


def top_combinations(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """List the combinations of activity, session phase and subject with the most samples."""
    group_cols = ("label", "session_phase", "subject_id")
    return profiling.largest_combinations(
        recordings(spark, data_dir), group_cols, limit
    )


def trial_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics over the finite values of each channel in each trial."""
    return trials.channel_statistics(recordings(spark, data_dir))


def sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the two gyros per trial. High values suggest whole-body or vehicle vibration."""
    return trials.gyro_coupling(recordings(spark, data_dir))


def coverage_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trial and subject counts by activity and session phase."""
    return profiling.estimated_coverage(
        recordings(spark, data_dir), ["label", "session_phase"]
    )


def channel_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of each channel by session phase."""
    return profiling.estimated_quantiles(recordings(spark, data_dir), "session_phase")


def orientation_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each subject's posture windows that have the angles required for spine features."""
    samples_df = recordings(spark, data_dir, ["subject_id"])
    return profiling.orientation_by_subject(
        cut_windows(samples_df, settings.posture_window())
    )


def class_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count samples and posture windows per training class, and windows per motion phase."""
    samples_df = recordings(spark, data_dir, ["label", "motion_phase"])
    windows_df = cut_windows(samples_df, settings.posture_window()).aggregate()
    return profiling.class_counts(samples_df, windows_df)
