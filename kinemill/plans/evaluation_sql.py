"""DuckDB reference queries for validating the reports on logged predictions."""

_LABELLED_PREDICTIONS = """
    FROM logged_predictions JOIN model_versions USING (model_id) WHERE true_class IS NOT NULL"""


def _classes(keys: str) -> str:
    return f"""
    SELECT DISTINCT * FROM (
        SELECT {keys}, unnest(classes || [true_class, predicted_class]) AS class_name {_LABELLED_PREDICTIONS})
    WHERE class_name IS NOT NULL"""


def _per_class_scores(keys: str) -> str:
    join_condition = " AND ".join(
        f"c.{key} IS NOT DISTINCT FROM p.{key}" for key in keys.split(", ")
    )
    return f"""
    SELECT *, if(predicted > 0, correct / predicted, 0) AS precision_score,
        if(support > 0, correct / support, 0) AS recall_score,
        if(correct > 0, 2 / (1 / precision_score + 1 / recall_score), 0) AS f1_score
    FROM (
        SELECT c.*, count(*) FILTER (true_class = class_name) AS support,
            count(*) FILTER (predicted_class = class_name) AS predicted,
            count(*) FILTER (true_class = class_name AND predicted_class = class_name) AS correct
        FROM ({_classes(keys)}) c JOIN ({_LABELLED_PREDICTIONS}) p ON {join_condition} GROUP BY ALL)"""


CLASS_REPORT = f"""
    WITH scores AS ({_per_class_scores("model_id, split_name")})
    SELECT * FROM (
        SELECT model_id, split_name, 'class' AS row_kind, class_name, precision_score, recall_score,
            f1_score, support
        FROM scores
        UNION ALL
        SELECT model_id, split_name, 'macro_avg', NULL, avg(precision_score), avg(recall_score),
            avg(f1_score), sum(support)::BIGINT
        FROM scores GROUP BY model_id, split_name
        UNION ALL
        SELECT model_id, split_name, 'weighted_avg', NULL, weighted_avg(precision_score, support),
            weighted_avg(recall_score, support), weighted_avg(f1_score, support),
            sum(support)::BIGINT
        FROM scores GROUP BY model_id, split_name)
    JOIN (
        SELECT model_id, split_name, avg((true_class = predicted_class)::INT) AS accuracy
        {_LABELLED_PREDICTIONS} GROUP BY ALL) USING (model_id, split_name)"""

CONFUSION_COUNTS = f"""
    WITH names AS ({_classes("model_id, split_name")})
    SELECT model_id, split_name, true_class, predicted_class, count(prediction_id) AS window_count
    FROM names t(model_id, split_name, true_class)
    JOIN names p(model_id, split_name, predicted_class) USING (model_id, split_name)
    LEFT JOIN logged_predictions USING (model_id, split_name, true_class, predicted_class)
    GROUP BY ALL"""

METRICS_BY_PHASE = f"""
    SELECT model_id, split_name, motion_phase, sum(support)::BIGINT AS support,
        sum(correct) / sum(support) AS accuracy, avg(f1_score) AS macro_f1,
        weighted_avg(f1_score, support) AS weighted_f1
    FROM ({_per_class_scores("model_id, split_name, motion_phase")}) GROUP BY ALL"""

SPLIT_METRICS = f"""
    SELECT model_id, split_name, support, scored_rows, macro_f1, log_loss
    FROM (
        SELECT model_id, split_name, avg(f1_score) AS macro_f1
        FROM ({_per_class_scores("model_id, split_name")}) WHERE support + predicted > 0 GROUP BY ALL)
    JOIN (
        SELECT model_id, split_name, count(*) AS support,
            count(*) FILTER (isfinite(p)) AS scored_rows,
            avg(-ln(least(greatest(p, 1e-15), 1))) FILTER (isfinite(p)) AS log_loss
        FROM (SELECT *, probabilities[list_position(classes, true_class)] AS p {_LABELLED_PREDICTIONS})
        GROUP BY ALL) USING (model_id, split_name)"""

MODEL_COMPARISON = f"""
    WITH metrics AS ({SPLIT_METRICS})
    SELECT m.model_id, variant, n_estimators,
        v.macro_f1 AS validation_macro_f1, v.log_loss AS validation_log_loss,
        t.macro_f1 AS test_macro_f1, t.log_loss AS test_log_loss
    FROM model_versions m
    LEFT JOIN metrics v ON v.model_id = m.model_id AND v.split_name = 'validation'
    LEFT JOIN metrics t ON t.model_id = m.model_id AND t.split_name = 'test'"""
