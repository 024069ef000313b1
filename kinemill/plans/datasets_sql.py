"""DuckDB reference queries for validating the deterministic training set jobs."""

from kinemill.plans.features_sql import LEAN_POSTURE_FEATURES, POSTURE_FEATURES
from kinemill.plans.profiles_sql import TRAIN_CLASS
from kinemill.plans.signals_sql import POSTURE_WINDOWS

_IS_TRAINABLE = "label_quality = 'clean' AND train_class IS NOT NULL"
HAS_ALL_METADATA = """
    subject_id IS NOT NULL AND label IS NOT NULL AND risk_label IS NOT NULL
    AND session_phase IS NOT NULL AND load_level IS NOT NULL
    AND isfinite(rpe) AND isfinite(window_start_ms) AND isfinite(window_end_ms)"""

POSTURE_DATASET = f"""
    SELECT * EXCLUDE (features), {TRAIN_CLASS} AS train_class,
        map(map_keys(features), list_transform(map_values(features), lambda x: coalesce(x, 0)))
            AS features
    FROM ({POSTURE_FEATURES}) WHERE {_IS_TRAINABLE}"""

LEAN_POSTURE_DATASET = f"""
    SELECT * EXCLUDE (features), {TRAIN_CLASS} AS train_class, features
    FROM ({LEAN_POSTURE_FEATURES})
    WHERE {_IS_TRAINABLE} AND {HAS_ALL_METADATA} AND list_count(map_values(features)) = 72"""

ORDERED_SUBJECT_SPLIT = f"""
    SELECT trial_id, window_start_idx, subject_id, train_class,
        CASE dense_rank() OVER (ORDER BY subject_id DESC)
            WHEN 1 THEN 'test' WHEN 2 THEN 'validation' ELSE 'train' END AS split_name
    FROM ({LEAN_POSTURE_DATASET}) QUALIFY count(DISTINCT subject_id) OVER () >= 3"""

CLASS_WEIGHTS = f"""
    SELECT *, sum(augmented_count) OVER () / (count(*) OVER () * augmented_count) AS class_weight
    FROM (
        SELECT {TRAIN_CLASS} AS train_class, count(*) AS window_count,
            greatest(window_count, 300) AS augmented_count
        FROM ({POSTURE_WINDOWS}) WHERE {_IS_TRAINABLE} GROUP BY train_class)"""
