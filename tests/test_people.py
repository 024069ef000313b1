"""Tests for subject-level cross-validation, and a NumPy reference for per-subject baselines."""

import csv
import math
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction
from pathlib import Path
from statistics import mean

import numpy as np
import pytest

from kinemill.errors import NotEnoughDataError
from kinemill.operators.feature_sets import DEGRADATION
from kinemill.operators.splitting import assign_subject_folds
from kinemill.plans import features_sql
from kinemill.schema import BASELINE_PHASE, WORKING_PHASES
from kinemill.sources.storage import get_latest_run
from tests.comparing import query_duckdb, to_records


def read_output_rows(spark, output_dir, name):
    parts = Path(get_latest_run(spark, str(output_dir))).glob(f"{name}/*.csv")
    return [
        row for part in parts for row in csv.DictReader(part.read_text().splitlines())
    ]


def make_distance_fn(windows):
    def to_vector(window):
        return np.array([window[name] for name in DEGRADATION.features])

    matrix = np.array(list(map(to_vector, windows)))
    means, stddevs = matrix.mean(0), matrix.std(0)
    has_variance = stddevs > 1e-12 * np.maximum(1, abs(means))
    scales = np.where(has_variance, stddevs, 1)
    standardized = (matrix - means) / scales * has_variance
    inv_cov = np.linalg.pinv(
        standardized.T @ standardized / len(matrix), 1e-10, hermitian=True
    )
    return lambda window: float(
        (z := (to_vector(window) - means) / scales) @ inv_cov @ z
    )


def reference_comparison(data_dir, settings):
    windows = to_records(query_duckdb(data_dir, features_sql.DEGRADATION_FEATURES))
    windows.sort(
        key=lambda w: (w["trial_id"] is None, w["trial_id"], w["window_start_idx"])
    )
    groups = defaultdict(list)
    train_by_subject = defaultdict(list)
    for window in windows:
        if (
            window["label_quality"] == "clean"
            and window["session_phase"] in WORKING_PHASES
        ):
            groups[window["subject_id"], window["session_phase"]].append(window)
    for (subject, phase), group in groups.items():
        if phase == BASELINE_PHASE:
            train_count = len(group) - math.ceil(
                Fraction(str(settings.held_out_fresh_share)) * len(group)
            )
            train_by_subject[subject], group[:] = (
                group[:train_count],
                group[train_count:],
            )
    pooled_score_fn = make_distance_fn(sum(train_by_subject.values(), []))
    for (subject, phase), group in groups.items():
        train_windows = train_by_subject[subject]
        has_personal = (
            subject is not None and len(train_windows) >= settings.min_personal_windows
        )
        row = dict(
            subject_id=subject, session_phase=phase, fit_windows=len(train_windows)
        )
        row |= dict(has_personal=has_personal, window_count=len(group))
        for name, score_fn in {
            "pooled": pooled_score_fn,
            "personal": has_personal and make_distance_fn(train_windows),
        }.items():
            scores = list(map(score_fn, group)) if score_fn else []
            flagged_count = sum(value > settings.anomaly_threshold for value in scores)
            row[f"{name}_mean_score"] = mean(scores) if scores else None
            row[f"{name}_flagged_count"] = flagged_count if scores else None
        if group:
            yield row


def test_folds_are_balanced_and_depend_only_on_seed_and_subjects(spark):
    def assign_folds(df, seed=42):
        dataset = df.selectExpr("nullif(string(id % 14), '0') AS subject_id")
        windows, fold_count = assign_subject_folds(dataset, 5, seed)
        return dict(windows.distinct().collect()), fold_count

    folds, fold_count = assign_folds(spark.range(14))
    assert fold_count == 5 and Counter(folds.values()) == {1: 3, 2: 3, 3: 3, 4: 2, 5: 2}
    assert (
        assign_folds(spark.range(500, numPartitions=7))[0]
        == folds
        != assign_folds(spark.range(14), 7)[0]
    )
    assert sorted(assign_folds(spark.range(3))[0].values()) == [1, 2]
    with pytest.raises(NotEnoughDataError):
        assign_folds(spark.range(2))
