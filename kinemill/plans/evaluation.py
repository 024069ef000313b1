"""Jobs that evaluate previously trained classifiers from their logged predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kinemill.operators import evaluation
from kinemill.operators.joins import Lookup
from kinemill.plans.common import save_as_new_run
from kinemill.sources.reports import write_class_reports, write_matrices
from kinemill.sources.storage import materialize, new_run
from kinemill.sources.tables import read_table

_BY_SPLIT = ("model_id", "split_name")


def write_confusion(
    prediction_counts: DataFrame, keys: Sequence[str], folder: str
) -> DataFrame:
    """Write each group's confusion matrix to the run directory and return the matrix cells."""
    cells = evaluation.confusion(prediction_counts, keys)
    write_matrices(
        cells,
        "true_class",
        "predicted_class",
        "window_count",
        f"{folder}/confusion_counts",
        keys,
    )
    return cells


def _outcomes(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = _BY_SPLIT
) -> DataFrame:
    models = read_table(spark, data_dir, "model_versions").select("model_id", "classes")
    predictions = read_table(spark, data_dir, "logged_predictions")
    return evaluation.aggregate_predictions(
        Lookup(models, ["model_id"]).join(predictions), keys
    )


def class_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-class and average precision, recall and F1 for each model and split."""
    scores = materialize(evaluation.class_scores(_outcomes(spark, data_dir), _BY_SPLIT))
    with new_run(spark, output_dir) as folder:
        write_class_reports(scores, _BY_SPLIT, f"{folder}/class_report")
    return scores


def confusion_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the full confusion matrix for each model and split."""
    prediction_counts = materialize(_outcomes(spark, data_dir).drop("scored", "loss"))
    with new_run(spark, output_dir) as folder:
        return write_confusion(prediction_counts, _BY_SPLIT, folder)


def metrics_by_phase(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute classification metrics for each model, split and motion phase."""
    keys = (*_BY_SPLIT, "motion_phase")
    scores = evaluation.scores_over_all_classes(_outcomes(spark, data_dir, keys), keys)
    return save_as_new_run(scores, output_dir, "metrics_by_phase")


def split_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute macro F1 and log loss for every model on each held-out split."""
    scores = evaluation.summary_metrics(_outcomes(spark, data_dir), _BY_SPLIT)
    return save_as_new_run(scores.drop("accuracy"), output_dir, "split_metrics")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation and test metrics across all model versions."""
    scores = evaluation.summary_metrics(_outcomes(spark, data_dir), _BY_SPLIT)
    metrics = evaluation.pivot_split_metrics(
        scores, "model_id", ["macro_f1", "log_loss"]
    )
    models = read_table(spark, data_dir, "model_versions")
    return models.select("model_id", "variant", "n_estimators").join(
        metrics, "model_id", "left"
    )
