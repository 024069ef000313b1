"""Tests that window features computed in Python skip packing and match packed-window results."""

import pytest

from kinemill.operators import window_batches
from kinemill.operators.feature_sets import (
    DEGRADATION,
    POSTURE,
    POSTURE_FILTERED,
    POSTURE_LEAN,
    VIBRATION,
)
from kinemill.operators.features import packed_features, window_features
from kinemill.operators.ordering import BLOCK_ROWS_SETTING
from kinemill.operators.windows import cut_windows
from kinemill.plans.common import recordings
from kinemill.settings import DEFAULTS
from tests.comparing import assert_same_rows, to_records
from tests.made_up import make_trial

SHORT = DEFAULTS.posture_window()
LONG = DEFAULTS.degradation_window()


def assert_no_sample_duplication(df, capsys):
    df.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "collect_list" not in plan and "tick_no" not in plan


@pytest.fixture
def small_batches(configure, monkeypatch):
    """Shrink blocks, Arrow batches and processing chunks so their boundaries fall mid-window."""
    configure(BLOCK_ROWS_SETTING, 100)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 61)
    monkeypatch.setattr(window_batches, "_TICKS_AT_ONCE", 450)


@pytest.mark.parametrize(
    "recipe", [POSTURE_FILTERED, DEGRADATION, VIBRATION], ids=lambda r: r.name
)
def test_features_match_packed_window_features(
    spark, awkward, small_batches, capsys, recipe
):
    samples_df = recordings(spark, awkward)
    features_df = window_features(samples_df, recipe)
    assert_no_sample_duplication(features_df, capsys)
    packed_windows = cut_windows(samples_df, recipe.window(DEFAULTS)).pack()
    assert_same_rows(features_df, packed_features(packed_windows, recipe))


def test_constant_signal_has_zero_variance_and_correlation(spark, tables):
    constant_rows = make_trial("t", 200, gyro_up_x=0.1, gyro_up_y=0.7, gyro_up_z=0.3)
    (window,) = to_records(
        window_features(
            recordings(spark, tables(imu_samples=constant_rows)), DEGRADATION
        )
    )
    assert (window["gyro_up_var"], window["upper_lower_gyro_corr"]) == (0, 0)


@pytest.mark.parametrize("recipe", [POSTURE, POSTURE_LEAN], ids=lambda r: r.name)
def test_slice_features_match_sql_aggregates_exactly(
    spark, awkward, small_batches, capsys, recipe
):
    samples_df = recordings(spark, awkward)
    sliced_df, aggregated_df = (
        window_features(samples_df, recipe, on_slices=enabled)
        for enabled in (True, False)
    )
    assert_no_sample_duplication(sliced_df, capsys)
    assert sliced_df.dtypes == aggregated_df.dtypes
    assert_same_rows(sliced_df, aggregated_df, tolerance=0)


@pytest.mark.parametrize("recipe", [POSTURE, POSTURE_LEAN], ids=lambda r: r.name)
def test_posture_features_send_only_raw_readings_to_python(
    spark, awkward, capsys, recipe
):
    window_features(recordings(spark, awkward), recipe, on_slices=True).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "SQRT" not in plan and "acc_up_mag#" not in plan
