"""Compute classifier evaluation metrics from predictions.

Predictions are first aggregated into *outcomes*: counts by group, true class and predicted class.
Every report is derived from that small table, whose `classes` column lists the model's classes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kinemill.functions.numbers import finite
from kinemill.functions.sql import columns
from kinemill.operators.splitting import HELD_OUT_SPLITS

# Clip probabilities to this minimum so a confident misclassification has a finite log loss.
MIN_PROBABILITY = 1e-15
_SCORES = ("precision_score", "recall_score", "f1_score")
_ACCURACY = "sum(correct) / sum(support)"


def aggregate_predictions(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the predictions that have a `true_class`, and sum their log loss.

    `probabilities` must be in the same order as `classes`.
    """
    true_class_prob = finite(
        "get(probabilities, int(array_position(classes, true_class)) - 1)"
    )
    return (
        predictions.filter("true_class IS NOT NULL")
        .selectExpr("*", f"{true_class_prob} AS chance")
        .groupBy(*keys, "classes", "true_class", "predicted_class")
        .agg(
            *columns(
                windows="count(*)",
                scored="count(chance)",
                loss=f"""sum(IF(chance IS NULL, 0D,
                                -ln(greatest({MIN_PROBABILITY}, least(chance, 1D)))))""",
            )
        )
    )


def _per_class_scores(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute scores for every class that is defined in the model or observed in the group."""
    class_names = (
        "array_compact(array_union(classes, array(true_class, predicted_class)))"
    )
    is_true = "class_name = true_class"
    is_predicted = "class_name = predicted_class"
    return (
        outcomes.selectExpr("*", f"explode({class_names}) AS class_name")
        .groupBy(*keys, "class_name")
        .agg(
            *columns(
                support=f"sum(IF({is_true}, windows, 0))",
                predicted=f"sum(IF({is_predicted}, windows, 0))",
                correct=f"sum(IF({is_true} AND {is_predicted}, windows, 0))",
                scored=f"sum(IF({is_true}, scored, 0))",
                loss=f"sum(IF({is_true}, loss, 0))",
            )
        )
        .selectExpr(
            "*",
            "correct / greatest(predicted, 1) AS precision_score",
            "correct / greatest(support, 1) AS recall_score",
            "2 * correct / greatest(support + predicted, 1) AS f1_score",
        )
    )


def class_scores(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and weighted averages, and accuracy."""
    per_class_df = _per_class_scores(outcomes, keys)
    # Emit three rows per class: one for its own scores and one for each average.
    stacked_df = per_class_df.selectExpr(
        "* EXCEPT (class_name)",
        f"sum(correct) OVER (PARTITION BY {', '.join(keys)})"
        f" / sum(support) OVER (PARTITION BY {', '.join(keys)}) AS accuracy",
        "class_name AS member",
    ).selectExpr(
        "*",
        """stack(3, 'class', member, 1L, 'macro_avg', NULL, 1L, 'weighted_avg', NULL, support)
           AS (row_kind, class_name, weight)""",
    )
    mean_exprs = {name: f"sum({name} * weight) / sum(weight)" for name in _SCORES}
    return stacked_df.groupBy(*keys, "row_kind", "class_name").agg(
        *columns(mean_exprs, support="sum(support)", accuracy="max(accuracy)")
    )


def confusion(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the full confusion matrix for each group, including zero counts."""
    all_classes = (
        "flatten(collect_set(array_union(classes, array(true_class, predicted_class))))"
    )
    cell_key = "struct(true_class, predicted_class)"
    return (
        outcomes.groupBy(*keys, "classes", "true_class", "predicted_class")
        .agg(*columns(windows="sum(windows)"))
        .groupBy(*keys)
        .agg(
            *columns(
                names=f"array_distinct(array_compact({all_classes}))",
                cells=f"map_from_entries(collect_list(struct({cell_key}, windows)))",
            )
        )
        .selectExpr("*", "explode(names) AS true_class")
        .selectExpr("*", "explode(names) AS predicted_class")
        .selectExpr(
            *keys,
            "true_class",
            "predicted_class",
            f"coalesce(cells[{cell_key}], 0) AS window_count",
        )
    )


def scores_over_all_classes(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute accuracy and F1 per group. Model classes absent from a group get an F1 of 0."""
    metric_cols = columns(
        support="sum(support)",
        accuracy=_ACCURACY,
        macro_f1="avg(f1_score)",
        weighted_f1="sum(f1_score * support) / sum(support)",
    )
    return _per_class_scores(outcomes, keys).groupBy(*keys).agg(*metric_cols)


def summary_metrics(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute accuracy, log loss and macro F1 over the observed classes for each group."""
    metric_cols = columns(
        support="sum(support)",
        scored_rows="sum(scored)",
        accuracy=_ACCURACY,
        macro_f1="avg(IF(support + predicted > 0, f1_score, NULL))",
        log_loss="try_divide(sum(loss), sum(scored))",
    )
    return _per_class_scores(outcomes, keys).groupBy(*keys).agg(*metric_cols)


def pivot_split_metrics(
    metrics: DataFrame, key: str, metric_names: Sequence[str]
) -> DataFrame:
    """Pivot to one row per `key`, with `<split>_<metric>` columns for both held-out splits."""
    pivot_exprs = {
        f"{split}_{metric}": f"max(IF(split_name = '{split}', {metric}, NULL))"
        for split in HELD_OUT_SPLITS
        for metric in metric_names
    }
    return metrics.groupBy(key).agg(*columns(pivot_exprs))
