"""Quality thresholds for the default models on the supplied recordings of over 100 subjects."""

import os

import numpy as np
import pytest

from kinemill.plans import both_models, posture
from kinemill.session import run_concurrently

JOBS = (
    posture.train_posture_classifier,
    posture.tree_count_curve,
    posture.compare_posture_filtering,
    posture.classify_recordings,
    both_models.train_models_custom,
)


@pytest.fixture(scope="module")
def results(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    tasks = (lambda job=job: job(spark, data_dir).collect() for job in JOBS)
    return dict(zip(JOBS, run_concurrently(spark, *tasks)))


def test_classifier_meets_accuracy_and_f1_thresholds(results):
    rows = results[posture.train_posture_classifier]
    assert [row.split_name for row in rows] == ["validation", "test"]
    assert all(row.accuracy >= 0.85 and row.macro_f1 >= 0.75 for row in rows)


def test_all_tree_counts_meet_f1_threshold(results):
    rows = sorted(results[posture.tree_count_curve])
    assert [row.n_estimators for row in rows] == [10, 25, 50, 100, 200]
    assert all(row.validation_macro_f1 >= 0.75 for row in rows)


def test_raw_and_filtered_variants_meet_f1_threshold(results):
    rows = results[posture.compare_posture_filtering]
    assert [
        min(row.validation_macro_f1, row.test_macro_f1) >= 0.75 for row in rows
    ] == [True] * 2


@pytest.mark.parametrize(
    ("job", "truth", "accuracy"),
    [
        (posture.classify_recordings, "true_class", 0.85),
        (both_models.train_models_custom, "train_class", 0.6),
    ],
)
def test_saved_models_meet_accuracy_threshold_on_test_split(
    results, job, truth, accuracy
):
    test_rows = [row for row in results[job] if row.split_name == "test"]
    assert np.mean([row.posture_class == row[truth] for row in test_rows]) >= accuracy
