"""Tests for training both models on custom features and scoring posted windows with lean models."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from kinemill.errors import DataWarning
from kinemill.models.baseline import BaselineModel
from kinemill.models.posture import PostureModel
from kinemill.operators.custom import CustomRecipe
from kinemill.plans import both_models, degradation, training
from kinemill.plans.features_sql import posture_maps
from kinemill.plans.signals_sql import REQUEST_TICKS
from kinemill.schema import READINGS
from kinemill.session import run_concurrently
from kinemill.sources.storage import get_latest_run
from tests import made_up
from tests.comparing import query_duckdb, assert_same_rows, to_records
from tests.made_up import BASE_TIME, NAN, SMALL_FOREST, make_ticks, make_trial


def make_window_requests(*windows):
    return [
        dict(
            window_id=2 * i + offset, posted_at=BASE_TIME, request=request, ticks=window
        )
        for i, window in enumerate(windows)
        for offset, request in enumerate(("posture", "degradation"))
    ]


def test_models_train_on_custom_features_only(spark, tables, tmp_path):
    def extract_features(rows, sampling_hz):
        return {"first x": rows["acc_up_x"][0], "rpe": 9.0, "broken": NAN}

    def make_recording(subject, label, phase, level):
        labels = dict(subject_id=subject, label=label, session_phase=phase)
        return make_trial(f"{subject} {level}", 400, acc_up_x=level, **labels)

    # Fresh windows start with 1 or 3 (mean 2, standard deviation 1), so a value of 6 scores 16.
    specs = [("walk", "fresh_baseline", 1.0), ("sit", "fresh_baseline", 3.0)]
    specs += [("safe_lift_motion", "fatigue_like", 6.0)]
    samples = [
        row
        for subject in "abc"
        for spec in specs
        for row in make_recording(subject, *spec)
    ]
    recipe = CustomRecipe(
        "own", extract_features, ["first x", "rpe", "broken", "absent"]
    )
    folder = tables(imu_samples=samples)
    output_dir = str(tmp_path)
    results = both_models.train_models_custom(
        spark, folder, output_dir, SMALL_FOREST, recipe, recipe
    )

    classified = results.filter("model_kind = 'posture'").collect()
    assert len(classified) == 9 * 9
    assert all(
        row.posture_class == row.train_class and row[-1] is None for row in classified
    )
    assert len({(row.subject_id, row.split_name) for row in classified}) == 3
    scored = results.filter(
        "model_kind = 'degradation' AND posture_class IS NULL"
    ).collect()
    outcomes = Counter(
        (row.session_phase, round(row[-2], 9), row[-1]) for row in scored
    )
    assert outcomes == {("fatigue_like", 16, True): 9, ("fresh_baseline", 1, False): 18}

    for model_cls in (PostureModel, BaselineModel):
        model = model_cls.load(spark, get_latest_run(spark, output_dir))
        assert model.features == ["first x", "broken", "absent"]
        with pytest.raises(ValueError, match="user's own"):
            _ = model.recipe


def test_lean_models_score_posted_windows(spark, tables, tmp_path):
    samples = made_up.make_study(3, rows=400, orientation=True)
    recorded_ticks = [{name: row[name] for name in READINGS} for row in samples[:200]]
    windows = make_window_requests(
        recorded_ticks,
        [None] * 200,
        make_ticks(1),
        make_ticks(3) + [None],
        make_ticks(75),
        [],
        None,
    )
    folder = tables(imu_samples=samples, ready_windows=windows)
    model_dir = str(tmp_path)
    predictions, _ = run_concurrently(
        spark,
        lambda: to_records(
            both_models.score_posted_windows_lean(spark, folder, None, SMALL_FOREST)
        ),
        lambda: training.train_models_lean(spark, folder, model_dir, SMALL_FOREST),
    )
    assert_same_rows(
        both_models.score_posted_windows_lean(spark, folder, model_dir),
        predictions,
        1e-6,
    )
    predictions = {row["window_id"]: row for row in predictions}
    assert sorted(predictions) == list(range(10))

    posture_model = PostureModel.load(spark, get_latest_run(spark, model_dir))
    for window in to_records(
        query_duckdb(folder, posture_maps(REQUEST_TICKS, lean=True))
    ):
        vector = Vectors.dense(
            [window["features"][name] or 0.0 for name in posture_model.features]
        )
        probabilities = dict(
            zip(posture_model.classes, posture_model.forest.predictProbability(vector))
        )
        prediction = predictions[window["window_start_idx"]]
        is_posture = prediction["request"] == "posture"
        assert prediction["class_probabilities"] == (
            pytest.approx(probabilities) if is_posture else None
        )
        assert prediction["threshold"] == (None if is_posture else 12)

    first_window_filter = (
        f"trial_id = '{samples[0]['trial_id']}' AND window_start_idx = 0"
    )
    expected = (
        degradation.vibration_scores(spark, folder).filter(first_window_filter).first()
    )
    assert predictions[1]["fatigue_proxy_score"] == pytest.approx(
        expected.fatigue_proxy_score
    )
    baseline = BaselineModel.load(spark, get_latest_run(spark, model_dir))
    whitened_mean = baseline.whitening() @ (np.array(baseline.means) / baseline.scales)
    assert predictions[3]["fatigue_proxy_score"] == pytest.approx(
        whitened_mean @ whitened_mean
    )


@pytest.mark.parametrize(
    ("change", "unanswered"),
    [({"session_phase": "recovery"}, "degradation"), ({"label": "?"}, "posture")],
)
def test_one_model_scores_when_the_other_fails_to_fit(
    spark, tables, change, unanswered
):
    samples = [
        row | change for row in made_up.make_study(3, rows=400, orientation=True)
    ]
    folder = tables(
        imu_samples=samples, ready_windows=make_window_requests(make_ticks(75))
    )
    with pytest.warns(DataWarning, match="could not be fitted"):
        predictions = both_models.score_posted_windows_lean(
            spark, folder, None, SMALL_FOREST
        ).collect()
    null_counts = {row.request: row[-6:].count(None) for row in predictions}
    assert null_counts == {"posture": 3, "degradation": 3} | {unanswered: 6}
