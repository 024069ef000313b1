"""From a folder of logger files to both trained models and their reports.

A run is named after its input and settings, and made output by output. After a stop, running it
again makes only the outputs that are lacking, and doesn't even read the files if those follow from
the stored ones. Once it is complete, running it again just returns its summary.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from kinemill.errors import NotEnoughDataError, warn
from kinemill.models.baseline import BaselineModel
from kinemill.operators import profiling, splitting, trials
from kinemill.operators.cleaning import select_lean_samples
from kinemill.operators.feature_sets import (
    DEGRADATION,
    ORIENTATION_FEATURES,
    POSTURE,
    POSTURE_LEAN,
    VIBRATION,
)
from kinemill.operators.scores import SCORE_COLUMN
from kinemill.operators.spectra import tremor_bands
from kinemill.plans import degradation, posture
from kinemill.plans.common import Study, run_fingerprint, save_table
from kinemill.plans.datasets import build_training_set
from kinemill.plans.features import saved_correlations
from kinemill.plans.profiles import save_lean_profile, save_overview
from kinemill.plans.spectra import saved_phase_spectrum
from kinemill.schema import NULL_VALUES, ORIENTATION
from kinemill.session import run_concurrently, apply_sql_defaults
from kinemill.settings import DEFAULTS, Settings
from kinemill.sources.recordings import RecordingFolder, write_recording_folder
from kinemill.sources.reports import write_csv
from kinemill.sources.steps import Steps, compute_once
from kinemill.sources.storage import (
    drafting,
    compute_run_id,
    release_shuffles,
    resume_run,
    create_scratch_dir,
)
from kinemill.sources.tables import read_table, create_small_table

Source = Callable[[], RecordingFolder]
# Makes those outputs of a run that it doesn't have yet, and returns a summary of all.
TrainingPipeline = Callable[[Source, Settings, Steps], DataFrame]

_FULL_SCHEMA = (
    "artifact string, row_count bigint, mean_score double, test_macro_f1 double"
)
_LEAN_SCHEMA = "artifact string, row_count bigint, macro_f1 double"
_EXPERIMENT_SCHEMA = """
    model_kind string, variant string, cohort string, window_count bigint, macro_f1 double,
    log_loss double, mean_score double, median_score double, std_score double"""
# The outputs that have a mean score or a test macro F1 beside their row count.
_SUMMARY_METRICS = {
    "degradation_scores": (f"avg({SCORE_COLUMN})", "NULL"),
    "train_posture_classifier": (
        "NULL",
        "max(macro_f1) FILTER (WHERE split_name = 'test')",
    ),
}


def train_from_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    null_texts: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Profile a folder of recordings, build both feature tables, and train both models.

    Returns the row count of each output, with the mean score and the test macro F1.
    """
    return _run_on_folder(
        spark, _train_fully, input_dir, output_dir, settings, null_texts
    )


def train_lean_from_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    null_texts: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Train both models on the complete windows of a folder whose headers aren't validated.

    The last two subjects are held out. Returns the row counts of the tables and of the splits,
    with the macro F1 of those held out.
    """
    return _run_on_folder(
        spark, _train_lean, input_dir, output_dir, settings, null_texts
    )


def compare_filters_from_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    null_texts: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Train both models on raw and on filtered windows, and report them side by side.

    A baseline that is too small only costs the degradation half, with a warning.
    """
    return _run_on_folder(
        spark, _compare_filters, input_dir, output_dir, settings, null_texts
    )


def train_models_full(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Restore the logger files from the sample table, and run `train_from_folder` on them."""
    return _run_on_table(spark, _train_fully, data_dir, output_dir, settings)


def train_models_lean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Restore the logger files from the sample table, and run `train_lean_from_folder` on them."""
    return _run_on_table(spark, _train_lean, data_dir, output_dir, settings)


def filter_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Restore the logger files from the sample table, and run `compare_filters_from_folder`."""
    return _run_on_table(spark, _compare_filters, data_dir, output_dir, settings)


def _run_on_folder(
    spark: SparkSession,
    work: TrainingPipeline,
    input_dir: str,
    output_dir: str | None,
    settings: Settings,
    null_texts: Sequence[str],
) -> DataFrame:
    source = RecordingFolder(spark, input_dir, null_texts)
    identity = compute_run_id(source.fingerprint(), work.__name__, settings)
    return _run_and_read_summary(
        spark, output_dir, identity, partial(work, lambda: source, settings)
    )


def _run_on_table(
    spark: SparkSession,
    work: TrainingPipeline,
    data_dir: str,
    output_dir: str | None,
    settings: Settings,
) -> DataFrame:
    def restore() -> RecordingFolder:
        # As text, samples take ten times the space, so the files go as soon as they are parsed.
        with drafting(spark, create_scratch_dir(spark)) as restored:
            write_recording_folder(read_table(spark, data_dir, "imu_samples"), restored)
            release_shuffles(spark)
            source = RecordingFolder(spark, restored)
            source.scan()
        return source

    identity = run_fingerprint(spark, data_dir, work.__name__, settings)
    return _run_and_read_summary(
        spark, output_dir, identity, partial(work, compute_once(restore), settings)
    )


def _run_and_read_summary(
    spark: SparkSession,
    output_dir: str | None,
    identity: str,
    run: Callable[[Steps], DataFrame],
) -> DataFrame:
    def complete(folder: str) -> None:
        summary = run(steps := Steps(spark, folder)).coalesce(1)
        steps.once("summary", lambda draft: summary.write.parquet(f"{draft}/summary"))

    return spark.read.parquet(
        f"{resume_run(apply_sql_defaults(spark), output_dir, identity, complete)}/summary"
    )


def _build_validated_study(source: Source, settings: Settings) -> Study:
    return Study(lambda: source().load(strict=True).drop("extra_columns"), settings)


def _train_fully(source: Source, settings: Settings, steps: Steps) -> DataFrame:
    study = _build_validated_study(source, settings)
    branches = (_profiles, _classifier, _baseline)
    rows = run_concurrently(
        steps.spark, *(partial(branch, study, steps) for branch in branches)
    )
    return create_small_table(steps.spark, chain(*rows), _FULL_SCHEMA)


def _outputs(steps: Steps, **outputs: Callable[[str], DataFrame]) -> list[list]:
    """Make some outputs side by side, each as a step, and return their rows of the summary."""

    def row(name: str, make: Callable[[str], DataFrame]) -> list:
        figures = ("count(*)", *_SUMMARY_METRICS.get(name, ("NULL", "NULL")))
        found = steps.once(
            f"{name}.summary", lambda at: make(at).selectExpr(*figures).first()
        )
        return [name, *found]

    return run_concurrently(
        steps.spark, *(partial(row, *output) for output in outputs.items())
    )


def _profiles(study: Study, steps: Steps) -> list[list]:
    return _outputs(
        steps,
        profile_recordings=lambda at: save_overview(study.samples(), at),
        trial_stats=lambda at: save_table(
            trials.trial_table(study.samples()), at, "trial_stats"
        ),
        missingness=lambda at: save_table(
            profiling.missing_values(study.samples()), at, "missingness"
        ),
    )


def _classifier(study: Study, steps: Steps) -> list[list]:
    def balance(folder: str) -> DataFrame:
        return save_table(
            profiling.class_counts(study.samples(), features()), folder, "class_balance"
        )

    def train() -> posture.Training:
        return posture.train(
            build_training_set(features()), POSTURE, study.settings, steps.folder
        )

    features = study.saved_table(POSTURE, steps, "posture_features")
    training = compute_once(train)
    return _outputs(
        steps,
        posture_features=lambda _: features(),
        class_balance=balance,
        tree_count_curve=lambda at: training().into(at).curve(),
        train_posture_classifier=lambda at: training().into(at).report(),
    )


def _baseline(study: Study, steps: Steps) -> list[list]:
    spark, settings = steps.spark, study.settings
    spectra = compute_once(lambda: study.features(DEGRADATION, keep_spectrum=True))

    def without_spectra(folder: str) -> DataFrame:
        write_csv(
            table := spectra().drop("power", "tick_count"),
            f"{folder}/degradation_features",
        )
        return table

    def fit_and_score(folder: str) -> DataFrame:
        return degradation.fit_and_score(features(), DEGRADATION, settings, folder)

    def bands(folder: str) -> DataFrame:
        return save_table(
            tremor_bands(spectra(), settings.sampling_hz), folder, "band_profile"
        )

    def parameters(folder: str) -> DataFrame:
        table = BaselineModel.load(spark, steps.folder).as_table(spark)
        return save_table(table.coalesce(1), folder, "baseline_gaussian")

    def distribution(folder: str) -> DataFrame:
        return save_table(
            degradation.summarize_scores(scores()), folder, "score_distribution"
        )

    features = steps.table("degradation_features", without_spectra)
    scores = steps.table("degradation_scores", fit_and_score)
    return _outputs(
        steps,
        phase_spectrum=lambda at: saved_phase_spectrum(spectra(), settings, at),
        band_profile=bands,
        degradation_features=lambda _: features(),
        feature_correlation=lambda at: saved_correlations(features(), at),
        baseline_gaussian=parameters,
        degradation_scores=lambda _: scores(),
        score_distribution=distribution,
    )


def _train_lean(source: Source, settings: Settings, steps: Steps) -> DataFrame:
    loaded = compute_once(lambda: source().load_leniently().drop("extra_columns"))
    study = Study(lambda: select_lean_samples(loaded()), settings)

    def counts(**outputs: Callable[[str], DataFrame]) -> list[list]:
        return [row[:3] for row in _outputs(steps, **outputs)]

    def profile() -> list[list]:
        return counts(trial_stats_lean=lambda at: save_lean_profile(loaded(), at)[1])

    def baseline() -> list[list]:
        def fit_and_score(folder: str) -> DataFrame:
            return degradation.fit_and_score_vibration(features(), settings, folder)

        features = study.saved_table(VIBRATION, steps, "vibration_features")
        return counts(
            vibration_features=lambda _: features(), vibration_scores=fit_and_score
        )

    def posture_features(folder: str) -> DataFrame:
        features = study.features(POSTURE_LEAN)
        # If no logger records orientation, lacking it must not disqualify every window.
        if not source().logged_columns().issuperset(ORIENTATION):
            features = features.drop(*ORIENTATION_FEATURES)
        write_csv(features, f"{folder}/posture_features_lean")
        return features

    def classifier() -> list[list]:
        def report(folder: str) -> list:
            training = posture.train_lean(features(), settings, steps.folder).into(
                folder
            )
            fitted = training.windows.filter(
                f"split_name = '{splitting.TRAIN}'"
            ).count()
            metrics = training.report(absent_classes=False)
            held_out = metrics.select(
                "split_name", "window_count", "macro_f1"
            ).collect()
            return [(splitting.TRAIN, fitted, None), *held_out]

        features = steps.table("posture_features_lean", posture_features)
        return counts(posture_features_lean=lambda _: features()) + steps.once(
            "reports", report
        )

    rows = run_concurrently(steps.spark, profile, baseline, classifier)
    return create_small_table(steps.spark, chain(*rows), _LEAN_SCHEMA)


def _compare_filters(source: Source, settings: Settings, steps: Steps) -> DataFrame:
    study = _build_validated_study(source, settings)
    no_rows = create_small_table(steps.spark, [], _EXPERIMENT_SCHEMA)

    def posture_half() -> DataFrame:
        metrics = posture.metrics_by_variant(study, own := steps.within("posture"))
        own.table("posture_comparison", partial(posture.saved_comparison, metrics))
        return metrics.selectExpr(
            "'posture' AS model_kind",
            "split_name AS cohort",
            "* EXCEPT (split_name, accuracy)",
        )

    def degradation_half() -> DataFrame:
        try:
            summary = degradation.save_variant_comparison(
                study, steps.within("degradation")
            )
        except NotEnoughDataError as shortage:
            warn(f"Leaving out the degradation comparison. {shortage}")
            return no_rows
        return summary.selectExpr(
            "'degradation' AS model_kind",
            "session_phase AS cohort",
            "* EXCEPT (session_phase)",
        )

    halves = run_concurrently(steps.spark, posture_half, degradation_half)
    return reduce(lambda rows, half: rows.unionByName(half, True), halves, no_rows)
