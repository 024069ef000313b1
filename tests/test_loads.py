"""Tests for incremental loads of recordings and how much data each load scans."""

from unittest.mock import Mock

import pytest

from kinemill.operators.feature_sets import DEGRADATION
from kinemill.operators.ordering import BLOCK_ROWS_SETTING
from kinemill.plans import features_sql
from kinemill.plans.common import recordings
from kinemill.streaming import refresh
from kinemill.streaming.refresh import FeatureStore
from tests.comparing import query_duckdb, assert_same_rows
from tests.made_up import make_ticks, make_trial
from tests.scanning import with_read_counter


def test_windowing_does_not_rescan_previous_loads(spark, tables, tmp_path, monkeypatch):
    def track_input_files(samples, *args, original_fn=refresh.window_features):
        scanned_files.append(samples.inputFiles())
        return original_fn(samples, *args)

    scanned_files = []
    monkeypatch.setattr(refresh, "window_features", track_input_files)
    first_load = make_trial("a", 250) + make_trial("b", 200)
    second_load = make_trial("a", make_ticks(99, 1), source_file="z.csv")
    store = FeatureStore(spark, str(tmp_path), DEGRADATION)
    for rows in (first_load, second_load):
        store.load(recordings(spark, tables(imu_samples=rows)))
    assert scanned_files[1] and not set(scanned_files[0]) & set(scanned_files[1])
    combined_folder = tables(imu_samples=first_load + second_load)
    assert_same_rows(
        store.results(),
        query_duckdb(combined_folder, features_sql.DEGRADATION_FEATURES),
    )


@pytest.mark.parametrize(
    ("block_rows", "scans"), [(16_384, 1), (64, 2)], ids=["short", "long"]
)
def test_stored_load_is_not_rescanned_for_trial_and_label_counts(
    spark, tables, tmp_path, configure, monkeypatch, block_rows, scans
):
    def read_batch_with_counter(*batches):
        df, rows_read = with_read_counter(read_batch(*batches))
        counters.append(rows_read)
        return df

    configure(BLOCK_ROWS_SETTING, block_rows)
    unchanged_rows = make_trial(
        None, 250, source_file=None, rpe=lambda i: i // 70 or None
    ) + make_trial("same", 200)
    stale_rows = make_trial("typo", 200, source_file="revised.csv")
    new_rows = [
        *make_trial("fixed", 200, source_file="revised.csv", label=None),
        *make_trial(
            None, make_ticks(170, 1), load_level=None, timestamp_ms=lambda i: i - 99.0
        ),
        *make_trial("twice", make_ticks(110, 2), timestamp_ms=None) * 2,
    ]
    store = FeatureStore(spark, str(tmp_path), DEGRADATION)
    store.load(recordings(spark, tables(imu_samples=unchanged_rows + stale_rows)))

    counters, read_batch = [], store._samples.of_batch
    monkeypatch.setattr(store._samples, "of_batch", read_batch_with_counter)
    monkeypatch.setattr(
        store, "_stored_parts", lookup_spy := Mock(wraps=store._stored_parts)
    )
    store.load(
        all_samples := recordings(spark, tables(imu_samples=unchanged_rows + new_rows))
    )
    lookup_count = lookup_spy.call_count
    store.load(recordings(spark, tables()))

    assert_same_rows(store.results(), refresh.window_features(all_samples, DEGRADATION))
    assert (sum(counter.value for counter in counters), lookup_count) == (
        scans * len(new_rows),
        1,
    )


def test_load_with_narrower_types_preserves_labels(spark, tables, tmp_path):
    folder = tables(imu_samples=make_trial("a", 500, rpe=lambda i: i // 100))
    samples = recordings(spark, folder)
    int_columns = {name: samples[name].cast("int") for name in ("rpe", "line_no")}
    store = FeatureStore(spark, str(tmp_path), DEGRADATION)
    store.load(samples.withColumns(int_columns))
    assert_same_rows(
        store.results(), query_duckdb(folder, features_sql.DEGRADATION_FEATURES)
    )
