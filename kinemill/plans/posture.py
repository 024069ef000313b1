"""Training, evaluation and inference jobs for the posture classifier."""

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from kinemill.errors import NotEnoughDataError, warn
from kinemill.functions.labels import HAS_CLEAN_LABEL
from kinemill.models.posture import PostureModel
from kinemill.operators import evaluation, splitting
from kinemill.operators.datasets import (
    drop_incomplete_rows,
    filter_trainable,
    with_train_class,
)
from kinemill.operators.feature_sets import (
    POSTURE,
    POSTURE_FILTERED,
    POSTURE_LEAN,
    FeatureSet,
    Recipe,
)
from kinemill.operators.features import window_features
from kinemill.plans.common import (
    Study,
    recordings,
    read_requests,
    run_fingerprint,
    save_table,
)
from kinemill.plans.datasets import build_training_set
from kinemill.plans.evaluation import write_confusion
from kinemill.schema import UNKNOWN, WINDOW_KEY
from kinemill.session import run_concurrently
from kinemill.settings import DEFAULTS, Settings
from kinemill.sources.reports import write_class_reports, write_csv
from kinemill.sources.steps import Steps
from kinemill.sources.storage import (
    get_latest_run,
    materialize,
    new_run,
    run_once,
    stage,
)
from kinemill.sources.tables import create_small_table

_LABELS = ("subject_id", "label", "label_quality", "motion_phase")
_BY_SPLIT = ("split_name",)
_BY_PHASE = (*_BY_SPLIT, "motion_phase")
_VARIANTS = {"raw": POSTURE, "filtered": POSTURE_FILTERED}
_METRICS_SCHEMA = "split_name string, window_count long, accuracy double, macro_f1 double, log_loss double"


@dataclass(frozen=True)
class Training:
    """A trained model with its dataset split, windows and report output `folder`."""

    model: PostureModel
    split: splitting.Split
    windows: DataFrame
    folder: str

    def into(self, folder: str) -> "Training":
        """Return a copy that writes its reports to `folder`."""
        return replace(self, folder=folder)

    def report(self, absent_classes: bool = True) -> DataFrame:
        """Evaluate the model on the held-out splits, write the reports and return the metrics.

        If `absent_classes` is false, classification reports omit classes absent from a split.
        """
        outcomes_df = self._outcomes
        if not absent_classes:
            outcomes_df = outcomes_df.selectExpr(
                "* EXCEPT (classes)", "array(true_class) AS classes"
            )
        class_scores_df = evaluation.class_scores(outcomes_df, _BY_SPLIT)
        metrics_df, *_ = run_concurrently(
            self.windows.sparkSession,
            self._metrics,
            self.confusion,
            self.phase_metrics,
            lambda: write_class_reports(
                class_scores_df, _BY_SPLIT, f"{self.folder}/class_report"
            ),
        )
        return metrics_df

    def confusion(self) -> DataFrame:
        """Write a confusion matrix for each held-out split and return the cell counts."""
        return write_confusion(self._outcomes, _BY_SPLIT, self.folder)

    def phase_metrics(self) -> DataFrame:
        """Write metrics by motion phase for each held-out split and return the combined table."""
        metrics_df = evaluation.scores_over_all_classes(self._outcomes, _BY_PHASE)
        sorted_df = metrics_df.coalesce(1).sortWithinPartitions(*_BY_PHASE)
        write_csv(sorted_df, f"{self.folder}/metrics_by_phase", _BY_SPLIT)
        return metrics_df

    def curve(self) -> DataFrame:
        """Write and return the validation metrics for each forest size."""
        validation_df = self._labelled(splitting.VALIDATION)
        predictions_df = self.model.with_probabilities_by_size(
            validation_df, ["true_class"]
        )
        group_cols = ["n_estimators"]
        scores_df = evaluation.summary_metrics(
            evaluation.aggregate_predictions(predictions_df, group_cols), group_cols
        )
        curve_df = scores_df.selectExpr(
            *group_cols,
            "support AS validation_windows",
            "macro_f1 AS validation_macro_f1",
            "log_loss AS validation_log_loss",
        )
        curve_df = save_table(
            curve_df.coalesce(1).orderBy(*group_cols), self.folder, "tree_count_curve"
        )
        if curve_df.isEmpty():
            warn(
                "The validation split is empty, so there is no curve over the number of trees"
            )
        return curve_df

    def _labelled(self, *split_names: str) -> DataFrame:
        selected_df = self.windows.filter(self.windows["split_name"].isin(*split_names))
        return selected_df.withColumnRenamed("train_class", "true_class")

    @cached_property
    def _outcomes(self) -> DataFrame:
        held_out_df = self._labelled(*splitting.HELD_OUT_SPLITS)
        if "motion_phase" not in held_out_df.columns:
            held_out_df = held_out_df.selectExpr("*", f"'{UNKNOWN}' AS motion_phase")
        # Splits, phases and classes have fixed, low cardinality, so this is a few hundred rows.
        outcomes_df = evaluation.aggregate_predictions(
            self.model.with_probabilities(held_out_df), _BY_PHASE
        )
        outcomes_df = materialize(outcomes_df).coalesce(1)
        nonempty_splits = {
            row.split_name for row in outcomes_df.select("split_name").collect()
        }
        for name in sorted(set(splitting.HELD_OUT_SPLITS) - nonempty_splits):
            warn(f"The {name} split is empty, so the model can't be judged on it")
        return outcomes_df

    def _metrics(self) -> DataFrame:
        scores_df = evaluation.summary_metrics(self._outcomes, _BY_SPLIT).drop(
            "scored_rows"
        )
        scores_by_split = {row.split_name: row for row in scores_df.collect()}
        metrics_df = create_small_table(
            scores_df.sparkSession,
            (
                scores_by_split.get(name, (name, 0, None, None, None))
                for name in splitting.HELD_OUT_SPLITS
            ),
            _METRICS_SCHEMA,
        ).coalesce(1)
        write_csv(metrics_df, f"{self.folder}/train_posture_classifier")
        return metrics_df


def train(
    dataset_df: DataFrame,
    recipe: Recipe,
    settings: Settings,
    folder: str,
    split: splitting.Split | None = None,
    trial_suffix: str = "",
) -> Training:
    """Split a materialized dataset (randomly by subject by default), then fit and save the model.

    If an interrupted run already saved a model in `folder`, it is loaded instead of refitted.
    """
    if dataset_df.isEmpty():
        raise NotEnoughDataError("No posture window is clean and has a class to learn")
    split = split or splitting.split_by_subjects_or_windows(dataset_df, settings.seed)
    windows_df = split.assign(dataset_df)

    def fit_and_save(staging_dir: str) -> PostureModel:
        splitting.warn_of_untrained_classes(splitting.class_coverage(windows_df))
        train_df = windows_df.filter(f"split_name = '{splitting.TRAIN}'")
        model = PostureModel.fit(train_df, recipe, settings, trial_suffix)
        model.save(dataset_df.sparkSession, staging_dir)
        return model

    model = Steps(dataset_df.sparkSession, folder).kept(
        "posture_model", fit_and_save, PostureModel.load
    )
    return Training(model, split, windows_df, folder)


def train_lean(features: DataFrame, settings: Settings, folder: str) -> Training:
    """Train on lean windows with no missing values, holding out the last two subjects by ID."""
    dataset_df = stage(drop_incomplete_rows(filter_trainable(features)))
    split = splitting.split_by_last_subjects(
        dataset_df
    ) or splitting.split_by_random_windows(dataset_df, settings.seed)
    return train(dataset_df, POSTURE_LEAN, settings, folder, split, "__aug")


def metrics_by_variant(lazy_samples: Study, runner: Steps) -> DataFrame:
    """Train on raw and low-pass filtered windows in separate subdirectories and return the metrics.

    The split depends only on window keys and labels, so both variants hold out the same windows.
    """

    def evaluate_variant(variant: str, feature_set: FeatureSet) -> list[list]:
        variant_runner = runner.within(variant)
        load_features = lazy_samples.saved_table(
            feature_set, variant_runner, "posture_features"
        )

        def train_and_report(staging_dir: str) -> list:
            training = train(
                build_training_set(load_features()),
                feature_set,
                lazy_samples.settings,
                variant_runner.folder,
            )
            return training.into(staging_dir).report().collect()

        return [
            [variant, *row] for row in variant_runner.once("reports", train_and_report)
        ]

    raw_metrics, filtered_metrics = run_concurrently(
        runner.spark, *(partial(evaluate_variant, *item) for item in _VARIANTS.items())
    )
    return create_small_table(
        runner.spark,
        raw_metrics + filtered_metrics,
        f"variant string, {_METRICS_SCHEMA}",
    )


def saved_comparison(metrics: DataFrame, folder: str) -> DataFrame:
    """Pivot the output of `metrics_by_variant` to one row per variant, then save and return it."""
    pivoted_df = evaluation.pivot_split_metrics(
        metrics.withColumnRenamed("window_count", "windows"),
        "variant",
        ["windows", "macro_f1", "log_loss"],
    )
    leading_cols = "variant, validation_windows, test_windows"
    comparison_df = pivoted_df.selectExpr(
        *leading_cols.split(", "), f"* EXCEPT ({leading_cols})"
    )
    return save_table(comparison_df, folder, "posture_comparison")


def _features(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    samples_df = recordings(spark, data_dir, _LABELS)
    return stage(window_features(samples_df, POSTURE, settings, on_slices=True))


def load_or_train_posture_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> PostureModel:
    """Load the latest run's model from `model_dir`, or train and save one if it is not set."""

    def fit_and_save(folder: str) -> None:
        train(
            build_training_set(_features(spark, data_dir, settings)),
            POSTURE,
            settings,
            folder,
        )

    if model_dir:
        return PostureModel.load(spark, get_latest_run(spark, model_dir))
    fingerprint = run_fingerprint(spark, data_dir, POSTURE.name, settings)
    return PostureModel.load(
        spark, run_once(spark, output_dir, fingerprint, fit_and_save)
    )


def train_posture_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save the classifier, then evaluate it on held-out subjects."""
    dataset_df = build_training_set(_features(spark, data_dir, settings))
    with new_run(spark, output_dir) as run_dir:
        return train(dataset_df, POSTURE, settings, run_dir).report()


def held_out_confusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a classifier and compute its confusion matrix for each held-out split."""
    dataset_df = build_training_set(_features(spark, data_dir, settings))
    with new_run(spark, output_dir) as run_dir:
        return train(dataset_df, POSTURE, settings, run_dir).confusion()


def held_out_phase_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a classifier and compute its metrics by motion phase for each held-out split."""
    dataset_df = build_training_set(_features(spark, data_dir, settings))
    with new_run(spark, output_dir) as run_dir:
        return train(dataset_df, POSTURE, settings, run_dir).phase_metrics()


def tree_count_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a classifier and compute its validation metrics by number of trees."""
    dataset_df = build_training_set(_features(spark, data_dir, settings))
    with new_run(spark, output_dir) as run_dir:
        return train(dataset_df, POSTURE, settings, run_dir).curve()


def compare_posture_filtering(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on raw and low-pass filtered windows and compare on the same held-out subjects."""
    with new_run(spark, output_dir) as run_dir:
        lazy_samples = Study(partial(recordings, spark, data_dir), settings)
        return saved_comparison(
            metrics_by_variant(lazy_samples, Steps(spark, run_dir)), run_dir
        )


def classify_recordings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train, save and reload a model, then return each window's prediction, label and split."""
    features_df = _features(spark, data_dir, settings)
    with new_run(spark, output_dir) as run_dir:
        split = train(build_training_set(features_df), POSTURE, settings, run_dir).split
    predictions_df = PostureModel.load(spark, run_dir).classify(
        split.assign(with_train_class(features_df))
    )
    return predictions_df.selectExpr(
        *WINDOW_KEY,
        "subject_id",
        "label_quality",
        "motion_phase",
        "train_class AS true_class",
        f"IF({HAS_CLEAN_LABEL} AND train_class IS NOT NULL, split_name, NULL) AS split_name",
        "posture_class",
        "confidence",
        "class_probabilities",
    )


def predict_posture(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Classify the windows in the prediction requests with a saved model."""
    model = load_or_train_posture_model(spark, data_dir, model_dir, settings)
    return model.classify_windows(read_requests(spark, data_dir, "posture"))
