"""Tests for the CLI and the end-to-end jobs that train models from logger files."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest

from kinemill import cli
from kinemill.errors import DataWarning, MissingColumnsError
from kinemill.models.baseline import BaselineModel
from kinemill.models.posture import PostureModel
from kinemill.operators import windows
from kinemill.plans import posture, training
from kinemill.schema import WORKING_PHASES
from kinemill.session import run_concurrently
from kinemill.sources.storage import get_latest_run
from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import HEADER, SMALL_FOREST, make_csv_line
from tests.stopping import get_file_mtimes, kill_and_rerun_twice


def test_run_interrupted_after_fit_resumes_without_refitting_or_rereading(
    spark, awkward, tmp_path, monkeypatch
):
    job = partial(training.train_models_full, spark, awkward, settings=SMALL_FOREST)
    original_into = posture.Training.into

    def fail_before_reports(training_run, output_dir):
        if str(tmp_path) in training_run.folder:
            raise OSError("stopped by the test")
        return original_into(training_run, output_dir)

    with monkeypatch.context() as patch:
        patch.setattr(posture.Training, "into", fail_before_reports)
        expected_df, _ = run_concurrently(
            spark, job, partial(pytest.raises, OSError, job, str(tmp_path))
        )
    with pytest.raises(FileNotFoundError):
        get_latest_run(spark, str(tmp_path))
    mtimes_after_failure = get_file_mtimes(tmp_path)

    monkeypatch.setattr(PostureModel, "fit", Mock(side_effect=AssertionError))
    monkeypatch.setattr(
        training, "write_recording_folder", Mock(side_effect=AssertionError)
    )
    assert_same_rows(job(str(tmp_path)), expected_df)
    assert mtimes_after_failure.items() <= get_file_mtimes(tmp_path).items()


def test_lean_training_omits_orientation_when_absent_from_all_files(spark, tmp_path):
    columns = HEADER.split(",")
    lines = [
        ",".join(str(row[column]) for column in columns)
        for row in made_up.make_study(3, rows=400)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "all.csv").write_text("\n".join([HEADER, *lines]))
    training.train_lean_from_folder(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", SMALL_FOREST
    )
    assert (
        len(PostureModel.load(spark, get_latest_run(spark, f"{tmp_path}/out")).features)
        == 66
    )


def test_invalid_file_fails_full_training_before_writing_output(spark, tmp_path):
    (tmp_path / "bad.csv").write_text(
        f"{HEADER.replace('rpe', 'RPE')}\n{make_csv_line()}"
    )
    with pytest.raises(MissingColumnsError, match="bad.csv lacks rpe"):
        training.train_from_folder(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_filter_experiment_end_to_end(spark, study, tmp_path, monkeypatch):
    monkeypatch.setattr(windows, "Division", Mock(wraps=windows.Division))
    job = partial(training.filter_experiment, spark, study, str(tmp_path), SMALL_FOREST)
    rows = kill_and_rerun_twice(job, tmp_path)
    # Trials are partitioned once by the killed run, and once for all four tables of the rerun.
    assert windows.Division.call_count == 2
    cohorts = [("posture", "validation", 112), ("posture", "test", 112)]
    cohorts += [("degradation", phase, 50) for phase in WORKING_PHASES]
    assert sorted(row[:4] for row in rows) == sorted(
        (kind, variant, *cohort)
        for kind, *cohort in cohorts
        for variant in ("raw", "filtered")
    )
    baseline_scores = [row.mean_score for row in rows if row.cohort == "fresh_baseline"]
    assert baseline_scores == pytest.approx([12, 12])
    run_dir = get_latest_run(spark, str(tmp_path))
    assert (
        PostureModel.load(spark, f"{run_dir}/posture/filtered").feature_set
        == "posture_filtered"
    )
    assert (
        BaselineModel.load(spark, f"{run_dir}/degradation/raw").feature_set
        == "degradation"
    )


def test_resumed_experiment_reuses_completed_variants(
    spark, tables, tmp_path, monkeypatch
):
    data_dir = tables(imu_samples=made_up.make_study(3, rows=400))
    fit_calls = []

    def patch_fit(model_cls):
        def flaky_fit(windows_df, feature_set, *args, original_fit=model_cls.fit):
            fit_calls.append(feature_set.name)
            if (
                feature_set.name.endswith("filtered")
                and fit_calls.count(feature_set.name) == 1
            ):
                raise OSError("stopped by the test")
            return original_fit(windows_df, feature_set, *args)

        monkeypatch.setattr(model_cls, "fit", flaky_fit)

    patch_fit(PostureModel)
    patch_fit(BaselineModel)
    job = partial(
        training.filter_experiment, spark, data_dir, str(tmp_path), SMALL_FOREST
    )
    with pytest.raises(OSError, match="stopped by the test"):
        job()
    mtimes_after_failure = get_file_mtimes(tmp_path)
    monkeypatch.setattr(
        training, "write_recording_folder", Mock(side_effect=AssertionError)
    )
    assert job().count() == 2 * (2 + 3)
    assert sorted(fit_calls[4:]) == ["degradation_filtered", "posture_filtered"]
    assert mtimes_after_failure.items() <= get_file_mtimes(tmp_path).items()


def test_experiment_skips_degradation_without_baseline_data(spark, tables):
    fatigue_rows = [
        row | {"session_phase": "fatigue_like"}
        for row in made_up.make_study(3, rows=200)
    ]
    with pytest.warns(DataWarning, match="Leaving out the degradation"):
        result_df = training.filter_experiment(
            spark, tables(imu_samples=fatigue_rows), None, SMALL_FOREST
        )
    assert [row.model_kind for row in result_df.collect()] == ["posture"] * 4


def test_cli_runs_job_with_setting_overrides(spark, study, tmp_path):
    result_path = str(tmp_path / "windows")
    cli.main(
        [
            "posture_windows",
            study,
            "--set",
            "posture_overlap=0",
            "--result",
            result_path,
        ]
    )
    assert spark.read.parquet(result_path).count() == 40 * 8


@pytest.mark.parametrize(
    "arguments",
    ["no_such_job x", "trial_stats x --set a=1", "trial_stats x --model-dir y"],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
