"""Tests for data profiling on small samples, checked against hand-computed results."""

from math import sqrt

import pytest

from kinemill.plans import profiles
from kinemill.plans.degradation import baseline_cohorts
from tests.made_up import INF, NAN, make_trial


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def readings(**channels):
    return [dict(zip(channels, values)) for values in zip(*channels.values())]


def test_trial_histograms(spark, tables):
    samples = (
        make_trial("a", 1)
        + make_trial("b", 3)
        + make_trial(None, 4)
        + make_trial("d", 9)
    )
    assert collect_sorted_tuples(
        profiles.trial_histograms(spark, tables(imu_samples=samples), bins=4)
    ) == [
        ("approx_hz", 0, 49.5, 49.75, 0),
        ("approx_hz", 1, 49.75, 50.0, 0),
        ("approx_hz", 2, 50.0, 50.25, 3),
        ("approx_hz", 3, 50.25, 50.5, 0),
        ("row_count", 0, 1.0, 3.0, 1),
        ("row_count", 1, 3.0, 5.0, 2),
        ("row_count", 2, 5.0, 7.0, 0),
        ("row_count", 3, 7.0, 9.0, 1),
    ]


def test_top_categories_and_combinations(spark, tables):
    data_dir = tables(
        imu_samples=make_trial("a", 3, subject_id="ann", label="walk")
        + make_trial("b", 3, subject_id="Bo", label="Walk", motion_phase=" Lift_Up ")
        + make_trial(
            "c",
            2,
            subject_id="ann",
            label=None,
            session_phase=None,
            label_quality="bad",
        )
        + make_trial("d", 5, subject_id=None, label="sit", motion_phase="dancing")
    )
    assert collect_sorted_tuples(profiles.top_categories(spark, data_dir)) == [
        ("label", "Walk", 3, 2),
        ("label", "sit", 5, 1),
        ("label", "unknown", 2, 4),
        ("label", "walk", 3, 3),
        ("label_quality", "bad", 2, 2),
        ("label_quality", "clean", 11, 1),
        ("motion_phase", "idle", 5, 1),
        ("motion_phase", "lift_up", 3, 3),
        ("motion_phase", "unknown", 5, 2),
        ("session_phase", "fresh_baseline", 11, 1),
        ("session_phase", "unknown", 2, 2),
        ("subject_id", "Bo", 3, 2),
        ("subject_id", "ann", 5, 1),
    ]
    assert collect_sorted_tuples(profiles.top_combinations(spark, data_dir)) == [
        ("Walk", "fresh_baseline", "Bo", 3, 1),
        ("unknown", "unknown", "ann", 2, 3),
        ("walk", "fresh_baseline", "ann", 3, 2),
    ]
    assert (
        profiles.top_combinations(spark, data_dir, limit=1).first().subject_id == "Bo"
    )


def test_sensor_correlation(spark, tables):
    samples = (
        make_trial(
            "partly", readings(gyro_up_x=[1.0, -2.0, 3.0], gyro_low_z=[1.0, 3.0, 2.0])
        )
        + make_trial(
            None, readings(gyro_up_x=[INF, 3.0, 6.0], gyro_low_y=[2.0, 1.0, NAN])
        )
        + make_trial("short", readings(gyro_up_x=[1.0, 3.0], gyro_low_x=[2.0, 6.0]))
        + make_trial(
            "stuck", readings(gyro_up_x=[0.0, 3.0, 6.0]), gyro_low_x=3.0, gyro_low_y=4.0
        )
    )
    assert collect_sorted_tuples(
        profiles.sensor_correlation(spark, tables(imu_samples=samples))
    ) == [
        pytest.approx(("partly", 3, sqrt(2 / 3), sqrt(2 / 3), 0.5)),
        pytest.approx(("short", 2, 1, 2, 0)),
        pytest.approx(("stuck", 3, sqrt(6), 0, 0)),
        pytest.approx((None, 3, sqrt(6), sqrt(2 / 3), -1)),
    ]


def test_trial_channel_stats(spark, tables):
    samples = make_trial(
        None, readings(acc_up_x=[1.0, NAN, 7.0, -INF, None], acc_up_y=[NAN] * 5)
    )
    rows = profiles.trial_channel_stats(spark, tables(imu_samples=samples)).collect()
    stats_by_channel = {row.channel: row[2:] for row in rows}
    assert stats_by_channel.pop("acc_up_x") == pytest.approx((2, 4, 3, 1, 7, 9, 5))
    assert list(stats_by_channel.values()) == [(0,) * 7] * 11


@pytest.mark.parametrize(
    ("rows", "windows", "is_enough"), [(799, 6, False), (800, 7, True)]
)
def test_baseline_cohorts(spark, tables, rows, windows, is_enough):
    samples = (
        make_trial("a", rows, subject_id="ann", rpe=3.0)
        + make_trial("b", 200, subject_id="bo", rpe=lambda i: 9.0 if i else 0.0)
        + make_trial("c", 300, subject_id=None, rpe=NAN)
        + make_trial("d", 399, session_phase="fatigue_like", rpe=6.5)
        + make_trial("e", 200, session_phase="recovery", rpe=6.0)
        + make_trial("f", 500, label_quality="uncertain")
        + make_trial("g", 199)
    )
    assert collect_sorted_tuples(
        baseline_cohorts(spark, tables(imu_samples=samples))
    ) == [
        ("fatigue_like", "fatigue_like", 2, 1, False, True, is_enough),
        ("fresh_baseline", "fresh", windows + 1, 2, True, True, is_enough),
        ("fresh_baseline", "unknown", 2, 0, True, True, is_enough),
        ("recovery", "medium_fatigue", 1, 1, False, False, is_enough),
    ]
