"""Contract tests for the vocabularies, defaults and worked examples that users rely on.

Expected values are deliberately hard-coded rather than imported.
"""

from math import log

import pytest
from pyspark.ml.classification import RandomForestClassifier

from kinemill.models.posture import PostureModel
from kinemill.operators import scores
from kinemill.operators.cleaning import clean
from kinemill.operators.datasets import with_train_class
from kinemill.operators.feature_sets import POSTURE
from kinemill.plans import evaluation, ingest, signals
from kinemill.sources.tables import read_table, create_small_table
from tests.made_up import BASE_TIME


def test_activity_labels_map_to_training_classes(spark):
    classes = {
        "safe_lift_motion": "safe_lift",
        "unsafe_flexion_motion": "stoop_risk",
        "unsafe_twist_motion": "twist_risk",
        "bend_no_load": "non_risk_bend",
        "sit_bend": "non_risk_bend",
        "walk": "normal_activity",
        "sit": "normal_activity",
        "transit_noise": "transit_ignore",
        "Walk": None,
    }
    labels = create_small_table(spark, zip(classes), "label string")
    assert dict(with_train_class(labels).collect()) == classes


def test_clean_normalizes_motion_phases(spark, tables):
    phases = "idle prepare_descend lift_up hold_still carry_walk place_down return_stand".split()
    raw_phases = [*phases, "jump"]
    rows = [
        {"motion_phase": phase.upper(), "line_no": i}
        for i, phase in enumerate(raw_phases)
    ]
    cleaned = clean(read_table(spark, tables(imu_samples=rows), "imu_samples")).orderBy(
        "line_no"
    )
    assert [row.motion_phase for row in cleaned.collect()] == [*phases, "unknown"]


def test_required_and_optional_columns(spark, tables):
    required = (
        "trial_id,subject_id,timestamp_ms,label,risk_label,session_phase,rpe,load_level,"
        "label_quality,acc_up_x,acc_up_y,acc_up_z,gyro_up_x,gyro_up_y,gyro_up_z,"
        "acc_low_x,acc_low_y,acc_low_z,gyro_low_x,gyro_low_y,gyro_low_z"
    )
    optional = "motion_phase mag_low_x mag_low_y mag_low_z"
    optional += " pitch_up roll_up yaw_up pitch_low roll_low yaw_low"
    uploads = [
        dict(upload_id=i, file_path=f"{i}.csv", modified_at=BASE_TIME, content=content)
        for i, content in enumerate(["", required])
    ]
    folder = tables(recording_files=uploads)
    check_results = sorted(ingest.required_columns_check(spark, folder).collect())
    assert check_results == [("0.csv", 21, required, False), ("1.csv", 0, "", True)]
    missing = {
        row.column_name
        for row in ingest.optional_columns_audit(spark, folder).collect()
    }
    assert missing == set(optional.split())


def test_default_forest_hyperparameters_and_class_weights(spark, monkeypatch):
    rows = [("t", i, "common" if i < 900 else "rare", float(i)) for i in range(910)]
    schema = "trial_id string, window_start_idx long, train_class string, x double"
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda *args: args)
    forest, examples = PostureModel.fit(
        create_small_table(spark, rows, schema), POSTURE
    ).forest
    assert (forest.getNumTrees(), forest.getMaxDepth()) == (200, 12)
    assert (forest.getMinInstancesPerNode(), forest.getSeed()) == (2, 42)
    weight_counts = examples.groupBy(
        forest.getLabelCol(), forest.getWeightCol()
    ).count()
    assert sorted(weight_counts.collect()) == [(0, 600 / 900, 900), (1, 600 / 300, 300)]


def test_jerk_is_change_in_magnitude_per_second(spark, tables):
    ticks = [{"acc_up_x": 1.0}, {"acc_up_y": -2.0, "acc_low_x": 3.0, "acc_low_z": 4.0}]
    windows = [{"window_id": 0, "ticks": [*ticks, {"acc_up_z": 4.0}]}, {"window_id": 1}]
    jerk = signals.window_jerk(spark, tables(ready_windows=windows))
    assert sorted(jerk.collect()) == [(0, 0, 50, 250), (0, 1, 100, -250), (1, 0, 0, 0)]


def test_sweep_flags_scores_strictly_above_each_threshold(spark):
    rows = [("fatigue_like", "fresh", score) for score in (0.5, 2.0, 2.5, 40.0)]
    schema = (
        f"session_phase string, rpe_weak_label string, {scores.SCORE_COLUMN} double"
    )
    scored = create_small_table(spark, rows, schema)
    sweep = scores.flagged_by_threshold(scored, [1, 2, 3]).filter(
        "grouped_by = 'session_phase'"
    )
    assert sorted(sweep.drop("grouped_by", "group_name").collect()) == [
        (1, 4, 3, 0.75),
        (2, 4, 2, 0.5),
        (3, 4, 1, 0.25),
    ]


def test_models_are_compared_by_macro_f1_and_log_loss(spark, tables):
    outcomes = [
        ("a", "a", [0.5, 0.5, 0]),
        ("a", "b", [0.25, 0.75, 0]),
        ("b", "b", [0, 1, 0]),
    ]
    outcomes += [("a", "a", None)]
    predictions = [
        dict(
            model_id=1,
            split_name="test",
            true_class=actual,
            predicted_class=predicted,
            probabilities=probabilities,
        )
        for actual, predicted, probabilities in outcomes
    ]
    model = dict(
        model_id=1, variant="raw", n_estimators=10, classes=["a", "b", "unseen"]
    )
    folder = tables(logged_predictions=predictions, model_versions=[model])
    (row,) = evaluation.model_comparison(spark, folder).collect()
    assert row == pytest.approx(
        (1, "raw", 10, None, None, (4 / 5 + 2 / 3) / 2, log(8) / 3)
    )
