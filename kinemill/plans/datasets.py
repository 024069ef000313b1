"""Training sets for the posture model: window selection, splitting and class balancing."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinemill.functions.sql import columns
from kinemill.operators import augmentation, splitting
from kinemill.operators.datasets import (
    drop_incomplete_rows,
    fill_missing_features,
    filter_trainable,
    require_windows,
)
from kinemill.operators.feature_sets import POSTURE, POSTURE_LEAN
from kinemill.operators.features import features_as_map, window_features
from kinemill.operators.windows import Timeline, cut_windows
from kinemill.plans.common import read_lean_samples, recordings
from kinemill.schema import WINDOW_KEY
from kinemill.settings import DEFAULTS, Settings
from kinemill.sources.storage import materialize, new_run, stage
from kinemill.sources.tables import create_small_table

_NULL_SPLIT_NAME = "string(NULL) AS split_name"


def build_training_set(features: DataFrame) -> DataFrame:
    """Filter materialized posture features to trainable windows and fill missing values."""
    return fill_missing_features(filter_trainable(require_windows(features)))


def _build_dataset(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    features = window_features(recordings(spark, data_dir), POSTURE, settings)
    return build_training_set(stage(features))


def _build_dataset_without_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    samples = recordings(spark, data_dir, ["subject_id", "label", "label_quality"])
    windows = cut_windows(samples, settings.posture_window()).aggregate()
    return filter_trainable(require_windows(materialize(windows)))


def get_subject_splits(
    samples: DataFrame, settings: Settings, timeline: Timeline
) -> DataFrame:
    """Return the `subject_id` and `split_name` pairs that `subject_split` assigns."""
    windows = cut_windows(samples, settings.posture_window(), timeline).aggregate()
    subjects = materialize(filter_trainable(windows).select("subject_id").distinct())
    return _apply_split(
        subjects, splitting.split_by_random_subjects(subjects, settings.seed)
    )


def _apply_split(dataset: DataFrame, split: splitting.Split | None) -> DataFrame:
    """Return the rows assigned to a split; empty if there were too few subjects to hold out."""
    assigned = (
        split.assign(dataset) if split else dataset.selectExpr("*", _NULL_SPLIT_NAME)
    )
    return assigned.filter("split_name IS NOT NULL")


def posture_dataset(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return clean-label posture windows with a training class, filling missing features with 0."""
    return features_as_map(_build_dataset(spark, data_dir, settings), POSTURE.features)


def _build_lean_dataset(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    features = window_features(
        read_lean_samples(spark, data_dir), POSTURE_LEAN, settings
    )
    return drop_incomplete_rows(filter_trainable(features))


def posture_dataset_lean(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return clean-label lean windows with a training class and no missing values."""
    return features_as_map(
        _build_lean_dataset(spark, data_dir, settings), POSTURE_LEAN.features
    )


def subject_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Randomly assign subjects to splits and write the windows as Parquet, partitioned by split."""
    dataset = _build_dataset(spark, data_dir, settings)
    assigned = _apply_split(
        dataset, splitting.split_by_random_subjects(dataset, settings.seed)
    )
    with new_run(spark, output_dir) as folder:
        assigned.write.partitionBy("split_name").parquet(f"{folder}/posture_dataset")
    subjects = assigned.groupBy("subject_id", "split_name").agg(
        *columns(window_count="count(*)")
    )
    return subjects.select("subject_id", "window_count", "split_name")


def ordered_subject_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign the lean training set to splits, holding out the last two subjects by name."""
    windows = _build_lean_dataset(spark, data_dir, settings)
    dataset = materialize(windows.select(*WINDOW_KEY, "subject_id", "train_class"))
    return _apply_split(dataset, splitting.split_by_last_subjects(dataset))


def stratified_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split windows 70/15/15, stratified by class. This is the fallback for too few subjects."""
    dataset = _build_dataset_without_features(spark, data_dir, settings)
    split = splitting.split_by_random_windows(dataset, settings.seed)
    return split.assign(dataset).select(
        *WINDOW_KEY,
        "train_class",
        "split_name",
        F.lit(split.stratified).alias("stratified"),
    )


def split_class_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report class coverage per split and warn about classes missing from the training split."""
    dataset = _build_dataset_without_features(spark, data_dir, settings)
    split = splitting.split_by_subjects_or_windows(dataset, settings.seed)
    coverage = materialize(splitting.class_coverage(split.assign(dataset)))
    splitting.warn_of_untrained_classes(coverage)
    return coverage


def augment_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Oversample minority classes in the training set with slightly jittered copies."""
    dataset = _build_dataset(spark, data_dir, settings)
    oversampled = augmentation.oversample(
        dataset, augmentation.class_sizes(dataset), settings
    )
    return features_as_map(oversampled, POSTURE.features)


def balance_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Oversample each class to match the largest, since a fixed target won't balance at scale."""
    dataset = _build_dataset(spark, data_dir, settings)
    sizes = augmentation.class_sizes(dataset)
    balanced_settings = replace(settings, class_target=max(sizes.values(), default=0))
    return features_as_map(
        augmentation.oversample(dataset, sizes, balanced_settings), POSTURE.features
    )


def class_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute balanced class weights from the class sizes after oversampling."""
    sizes = augmentation.class_sizes(
        _build_dataset_without_features(spark, data_dir, settings)
    )
    oversampled_sizes = augmentation.oversampled_class_sizes(
        sizes, settings.class_target
    )
    weights = augmentation.balanced_class_weights(oversampled_sizes)
    return create_small_table(
        spark,
        ((name, sizes[name], oversampled_sizes[name], weights[name]) for name in sizes),
        "train_class string, window_count bigint, augmented_count bigint, class_weight double",
    )
