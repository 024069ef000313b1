"""Tests for temporary disk usage during a training run."""

import time
from functools import partial
from unittest.mock import Mock

from kinemill.operators.feature_sets import DEGRADATION, POSTURE
from kinemill.plans import common, training
from kinemill.session import run_concurrently
from kinemill.settings import DEFAULTS
from kinemill.sources.storage import exists
from tests.made_up import make_trial


def test_restored_files_are_deleted_before_training(spark, tables, monkeypatch):
    write_spy = Mock(wraps=training.write_recording_folder)

    def count_samples(source, settings, steps):
        samples_df = source().load(strict=True)
        assert not exists(spark, write_spy.call_args.args[1])
        return samples_df.groupBy().count()

    monkeypatch.setattr(training, "write_recording_folder", write_spy)
    monkeypatch.setattr(training, "_compare_filters", count_samples)
    assert training.filter_experiment(
        spark, tables(imu_samples=make_trial("t", 5))
    ).collect() == [(5,)]


def test_shuffle_is_released_before_next_feature_table_is_staged(
    spark, tables, monkeypatch
):
    events = []

    def fake_stage(df):
        events.append("shuffle")
        time.sleep(1)
        return df

    monkeypatch.setattr(common, "stage", fake_stage)
    monkeypatch.setattr(common, "release_shuffles", lambda _: events.append("release"))
    load_samples = partial(
        common.recordings, spark, tables(imu_samples=make_trial("t", 200))
    )
    lazy_samples = common.Study(load_samples, DEFAULTS)
    run_concurrently(
        spark,
        *(
            partial(lazy_samples.features, feature_set)
            for feature_set in (POSTURE, DEGRADATION)
        )
    )
    assert events == ["shuffle", "release"] * 2
