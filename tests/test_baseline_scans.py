"""Tests that fitting the stored baseline limits input scans without changing the result."""

from unittest.mock import Mock

import numpy as np
import pytest

from kinemill.errors import NotEnoughDataError
from kinemill.operators import ordering
from kinemill.operators.feature_sets import DEGRADATION
from kinemill.operators.features import window_features
from kinemill.operators.joins import BROADCAST_BYTES_SETTING
from kinemill.operators.windows import RECORDED_TIMELINE
from kinemill.plans import degradation, features_sql
from kinemill.plans.common import recordings
from kinemill.settings import DEFAULTS
from kinemill.sources.storage import materialize
from tests.comparing import query_duckdb, assert_same_rows
from tests.made_up import make_ticks, make_trial
from tests.scanning import with_read_counter

FATIGUE_TRIAL = make_trial("tired", 300, session_phase="fatigue_like")


def make_edge_case_recordings():
    """Build samples with null and changing labels, a null trial ID, bad timestamps and duplicates."""

    def get_session_phase(i):
        return "fresh_baseline" if i >= 250 else None

    return [
        *make_trial(
            None,
            make_ticks(900, 1),
            session_phase=get_session_phase,
            rpe=lambda i: i // 70,
        ),
        *make_trial(
            "no clock",
            make_ticks(700, 2),
            timestamp_ms=lambda i: None if i % 3 else 5.0,
        ),
        *make_trial("twice", make_ticks(200, 3)) * 2,
        *make_trial("doubtful", 200, label_quality=None),
        *make_trial("short", 3),
        *FATIGUE_TRIAL,
    ]


@pytest.mark.parametrize(
    ("block_rows", "broadcast_bytes", "scans", "left_out"),
    [(16_384, 1_000, 2, {"tired", "doubtful"}), (64, 0, 3, set())],
    ids=["short trials", "long trials, too many to broadcast"],
)
def test_baseline_fit_limits_input_scans(
    spark, tables, configure, monkeypatch, block_rows, broadcast_bytes, scans, left_out
):
    folder = tables(imu_samples=(rows := make_edge_case_recordings()))
    all_features = window_features(recordings(spark, folder), DEGRADATION)
    expected = degradation._fit_baseline(all_features, DEGRADATION, DEFAULTS)

    configure(ordering.BLOCK_ROWS_SETTING, block_rows)
    configure(BROADCAST_BYTES_SETTING, broadcast_bytes)
    samples, rows_read = with_read_counter(recordings(spark, folder))
    monkeypatch.setattr(degradation, "recordings", Mock(return_value=samples))
    monkeypatch.setattr(
        degradation, "window_features", features_spy := Mock(wraps=window_features)
    )
    model = degradation.load_or_fit_baseline(spark, folder, None)

    assert model.window_count == expected.window_count
    for name in ("means", "scales", "covariance"):
        assert np.allclose(
            getattr(model, name), getattr(expected, name), rtol=1e-10, atol=1e-10
        )
    assert rows_read.value == scans * len(rows)
    processed_trials = {
        row.trial_id
        for row in features_spy.call_args.args[0].select("trial_id").collect()
    }
    assert {row["trial_id"] for row in rows} - processed_trials == left_out


@pytest.mark.parametrize("rows", [[], FATIGUE_TRIAL], ids=["empty", "nothing fresh"])
def test_baseline_fit_raises_without_fresh_windows(spark, tables, rows):
    with pytest.raises(NotEnoughDataError, match="but has 0"):
        degradation.load_or_fit_baseline(spark, tables(imu_samples=rows), None)


def test_precomputed_counts_support_any_cell_size(
    spark, tables, configure, monkeypatch
):
    configure(ordering.BLOCK_ROWS_SETTING, 64)
    monkeypatch.setattr(ordering, "_MAX_CELLS", 100)
    samples = recordings(
        spark, folder := tables(imu_samples=make_edge_case_recordings())
    )
    row_counts = materialize(RECORDED_TIMELINE.tally(samples))
    timeline = RECORDED_TIMELINE.tallied(
        samples, DEGRADATION.window(DEFAULTS), row_counts
    )
    features = window_features(samples, DEGRADATION, DEFAULTS, timeline)
    assert_same_rows(features, query_duckdb(folder, features_sql.DEGRADATION_FEATURES))
    assert 50 < timeline.division._routes.count() < 200
