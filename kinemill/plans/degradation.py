"""Jobs that score movement deviation from a fresh baseline. A proxy, not a medical diagnosis."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinemill.errors import warn
from kinemill.functions.labels import exertion_band
from kinemill.functions.sql import columns, literal
from kinemill.models.baseline import MIN_BASELINE_WINDOWS, BaselineModel
from kinemill.operators import scores
from kinemill.operators.datasets import (
    drop_incomplete_rows,
    fill_missing_features,
    require_windows,
    filter_clean_labels,
)
from kinemill.operators.distributions import box_plots, summarize
from kinemill.operators.feature_sets import (
    DEGRADATION,
    DEGRADATION_FILTERED,
    VIBRATION,
    FeatureSet,
    Recipe,
)
from kinemill.operators.features import window_features
from kinemill.operators.joins import Lookup
from kinemill.operators.scores import SCORE_COLUMN
from kinemill.operators.splitting import TRAIN, VALIDATION
from kinemill.operators.windows import RECORDED_TIMELINE, cut_windows
from kinemill.plans.common import (
    Study,
    read_lean_samples,
    recordings,
    read_requests,
    run_fingerprint,
    save_table,
    build_shared_timeline,
)
from kinemill.plans.datasets import get_subject_splits
from kinemill.schema import BASELINE_PHASE, SESSION_PHASES, WINDOW_KEY, WORKING_PHASES
from kinemill.session import run_concurrently
from kinemill.settings import DEFAULTS, Settings
from kinemill.sources.reports import write_csv
from kinemill.sources.steps import Steps
from kinemill.sources.storage import (
    get_latest_run,
    materialize,
    new_run,
    run_once,
    stage,
)

_COHORT_LABELS = ("session_phase", "label_quality")
_SCORE_LABELS = ("subject_id", "session_phase", "rpe", "label")
_VARIANTS = {"raw": DEGRADATION, "filtered": DEGRADATION_FILTERED}


def _filter_session_phases(features: DataFrame, *phases: str) -> DataFrame:
    return filter_clean_labels(features).filter(F.col("session_phase").isin(*phases))


def _fit_baseline(
    features: DataFrame, recipe: Recipe, settings: Settings
) -> BaselineModel:
    return BaselineModel.fit(
        _filter_session_phases(features, BASELINE_PHASE), recipe, settings
    )


def _scored(features: DataFrame, model: BaselineModel) -> DataFrame:
    scored = model.score(_filter_session_phases(features, *WORKING_PHASES))
    return scored.selectExpr("*", f"{exertion_band('rpe')} AS rpe_weak_label")


def fit_and_score(
    features: DataFrame, recipe: Recipe, settings: Settings, folder: str
) -> DataFrame:
    """Fit the baseline on materialized features, save it, and write the saved model's scores."""
    _fit_baseline(features, recipe, settings).save(features.sparkSession, folder)
    scored = _scored(
        features, BaselineModel.load(features.sparkSession, folder)
    ).select(
        *WINDOW_KEY,
        *_SCORE_LABELS,
        "motion_phase",
        "rpe_weak_label",
        SCORE_COLUMN,
        "fatigue_proxy_score",
        "fatigue_anomaly",
    )
    return save_table(scored, folder, "degradation_scores")


def fit_and_score_vibration(
    features: DataFrame, settings: Settings, folder: str
) -> DataFrame:
    """Like `fit_and_score`, but use complete vibration rows and also score the recovery phase."""
    complete_rows = drop_incomplete_rows(features)
    model = _fit_baseline(complete_rows, VIBRATION, settings)
    model.save(features.sparkSession, folder)
    scored = model.score(_filter_session_phases(complete_rows, *SESSION_PHASES)).select(
        *WINDOW_KEY, *_SCORE_LABELS, "fatigue_proxy_score", "fatigue_anomaly"
    )
    return save_table(scored, folder, "vibration_scores")


def summarize_scores(scored: DataFrame) -> DataFrame:
    """Summarize materialized scores by session phase and by reported exertion."""
    renames = {
        f"{stat}_value": f"{stat}_score"
        for stat in ("mean", "std", "min", "median", "max")
    }
    summary = summarize(
        scores.explode_by_phase_and_exertion(scored), scores.GROUP_COLUMNS
    )
    return summary.withColumnsRenamed(renames | {"value_count": "window_count"})


def save_variant_comparison(lazy_samples: Study, steps: Steps) -> DataFrame:
    """Fit and score raw and high-pass filtered windows, each in a subfolder, and summarize both."""

    def score_variant(variant: str, recipe: FeatureSet) -> Callable[[], DataFrame]:
        variant_steps = steps.within(variant)
        features = lazy_samples.saved_table(
            recipe, variant_steps, "degradation_features"
        )
        scored = variant_steps.table(
            "degradation_scores",
            lambda folder: fit_and_score(
                features(), recipe, lazy_samples.settings, folder
            ),
        )
        return lambda: scored().withColumn("variant", F.lit(variant))

    def save_comparison(folder: str) -> DataFrame:
        summary = scores.summary_by_variant(raw().union(filtered()))
        return save_table(summary, folder, "degradation_comparison")

    raw, filtered = run_concurrently(
        steps.spark, *(partial(score_variant, *item) for item in _VARIANTS.items())
    )
    return steps.table("degradation_comparison", save_comparison)()


def _stage_working_phase_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    recipe: FeatureSet = DEGRADATION,
) -> DataFrame:
    samples = recordings(spark, data_dir, (*_COHORT_LABELS, "rpe"))
    return stage(
        _filter_session_phases(
            window_features(samples, recipe, settings), *WORKING_PHASES
        )
    )


def _scores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    recipe: FeatureSet = DEGRADATION,
) -> DataFrame:
    features = _stage_working_phase_features(spark, data_dir, settings, recipe)
    scored = _scored(features, _fit_baseline(features, recipe, settings))
    return scored.select("session_phase", "rpe_weak_label", SCORE_COLUMN)


def _baseline_candidate_features(samples: DataFrame, settings: Settings) -> DataFrame:
    """Compute features for at least the trials that may contain a clean baseline window."""
    sample_counts = materialize(RECORDED_TIMELINE.tally(samples))
    timeline = RECORDED_TIMELINE.tallied(
        samples, DEGRADATION.window(settings), sample_counts
    )
    baseline_labels = _filter_session_phases(
        sample_counts.select("trial_id", "_labels.*"), BASELINE_PHASE
    )
    baseline_trials = Lookup(
        baseline_labels.select("trial_id").distinct(), ["trial_id"]
    )
    # Dropping only whole trials preserves window boundaries. A shuffle join would save no work.
    if baseline_trials.is_small:
        samples = baseline_trials.join(samples, "left_semi")
    return window_features(samples, DEGRADATION, settings, timeline)


def _fit_or_reuse_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: Settings
) -> BaselineModel:
    def fit(folder: str) -> None:
        samples = recordings(spark, data_dir, _COHORT_LABELS)
        features = _baseline_candidate_features(samples, settings)
        _fit_baseline(features, DEGRADATION, settings).save(spark, folder)

    fingerprint = run_fingerprint(spark, data_dir, DEGRADATION.name, settings)
    return BaselineModel.load(spark, run_once(spark, output_dir, fingerprint, fit))


def load_or_fit_baseline(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> BaselineModel:
    """Load the baseline from the latest run in `model_dir`, or fit and save one if it is unset."""
    if model_dir:
        return BaselineModel.load(spark, get_latest_run(spark, model_dir))
    return _fit_or_reuse_baseline(spark, data_dir, output_dir, settings)


def degradation_dataset(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return clean-label degradation windows of any activity, filling missing features with 0."""
    features = stage(
        window_features(recordings(spark, data_dir), DEGRADATION, settings)
    )
    return fill_missing_features(filter_clean_labels(require_windows(features)))


def baseline_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the clean baseline and evaluation cohorts and check for enough baseline windows."""
    samples = recordings(spark, data_dir, (*_COHORT_LABELS, "subject_id", "rpe"))
    windows = cut_windows(samples, settings.degradation_window()).aggregate()
    cohorts = materialize(scores.summarize_cohorts(filter_clean_labels(windows)))
    (baseline_count,) = cohorts.selectExpr(
        "sum(window_count) FILTER (WHERE in_baseline)"
    ).first()
    return cohorts.withColumn(
        "baseline_sufficient", F.lit((baseline_count or 0) >= MIN_BASELINE_WINDOWS)
    )


def baseline_gaussian(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save the Gaussian baseline, and return the saved model's parameters."""
    return _fit_or_reuse_baseline(spark, data_dir, output_dir, settings).as_table(spark)


def standardize_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert features to z-scores against the baseline to show what drives a window's score."""
    features = _stage_working_phase_features(spark, data_dir, settings)
    standardized = _fit_baseline(features, DEGRADATION, settings).standardize(features)
    return standardized.select(*WINDOW_KEY, "session_phase", *DEGRADATION.features)


def degradation_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a Gaussian to the baseline phase and score each clean working-phase window against it."""
    samples = recordings(
        spark, data_dir, (*_COHORT_LABELS, *_SCORE_LABELS, "motion_phase")
    )
    features = stage(
        filter_clean_labels(window_features(samples, DEGRADATION, settings))
    )
    with new_run(spark, output_dir) as folder:
        return fit_and_score(features, DEGRADATION, settings, folder)


def vibration_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a Gaussian to nine vibration features, and score all four session phases."""
    features = window_features(read_lean_samples(spark, data_dir), VIBRATION, settings)
    with new_run(spark, output_dir) as folder:
        return fit_and_score_vibration(
            stage(filter_clean_labels(features)), settings, folder
        )


def score_ready_windows(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score degradation requests against a saved baseline and flag those above its threshold."""
    model = load_or_fit_baseline(spark, data_dir, model_dir, settings)
    return model.score_windows(read_requests(spark, data_dir, "degradation"))


def score_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize scores to show whether they rise with session phase and reported exertion."""
    return summarize_scores(materialize(_scores(spark, data_dir, settings)))


def score_box_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute box plot statistics of the scores by session phase and by reported exertion."""
    values = scores.explode_by_phase_and_exertion(
        materialize(_scores(spark, data_dir, settings))
    )
    return box_plots(values, scores.GROUP_COLUMNS).withColumnRenamed(
        "value_count", "window_count"
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    highest: int = 100,
) -> DataFrame:
    """Compute the fraction of fresh and fatigued windows flagged at each integer threshold."""
    return scores.flagged_by_threshold(
        _scores(spark, data_dir, settings), range(1, highest + 1)
    )


def calibrate_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune and save the anomaly threshold for a low false positive rate on validation subjects.

    The baseline is fitted on training subjects only, so the test split estimates performance on
    unseen subjects. Returns, per subject and session phase, the number of windows flagged by the
    tuned threshold and by the threshold in `settings`.
    """
    samples = recordings(spark, data_dir, (*_COHORT_LABELS, *_SCORE_LABELS))
    timeline = build_shared_timeline(samples, settings)
    splits = Lookup(get_subject_splits(samples, settings, timeline), ["subject_id"])
    features = window_features(samples, DEGRADATION, settings, timeline)
    features = stage(
        splits.join(_filter_session_phases(features, *WORKING_PHASES), "left")
    )
    model = _fit_baseline(
        features.filter(f"split_name = '{TRAIN}'"), DEGRADATION, settings
    )
    group_keys = ("subject_id", "session_phase", "split_name")
    scored = stage(
        _scored(features, model).select(
            *WINDOW_KEY, *group_keys, "rpe_weak_label", SCORE_COLUMN
        )
    )

    validation_baseline = scored.filter(
        f"split_name = '{VALIDATION}' AND session_phase = '{BASELINE_PHASE}'"
    )
    default_threshold = settings.anomaly_threshold
    tuned_threshold = scores.lowest_threshold(
        validation_baseline, settings.false_alarm_share
    )
    if tuned_threshold is None:
        warn(
            f"The validation people have no fresh window, so the threshold stays at {default_threshold:g}"
        )
        tuned_threshold = default_threshold
    with new_run(spark, output_dir) as folder:
        replace(
            model, settings=replace(settings, anomaly_threshold=tuned_threshold)
        ).save(spark, folder)
        write_csv(
            scores.flagged_by_split(scored, tuned_threshold), f"{folder}/flagged_shares"
        )
    aggregations = columns(
        window_count="count(*)",
        mean_score=f"avg({SCORE_COLUMN})",
        threshold=literal(float(tuned_threshold)),
        flagged_count=f"count_if({SCORE_COLUMN} > {literal(tuned_threshold)})",
        default_flagged_count=f"count_if({SCORE_COLUMN} > {literal(default_threshold)})",
    )
    return scored.groupBy(*group_keys).agg(*aggregations)


def compare_degradation_filtering(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit baselines on raw and high-pass filtered windows and compare scores by session phase."""
    with new_run(spark, output_dir) as folder:
        lazy_samples = Study(partial(recordings, spark, data_dir), settings)
        return save_variant_comparison(lazy_samples, Steps(spark, folder))


def phase_scores_by_variant(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the mean score per session phase with and without filtering."""

    def score_variant(variant: str, recipe: FeatureSet) -> DataFrame:
        return _scores(spark, data_dir, settings, recipe).withColumn(
            "variant", F.lit(variant)
        )

    jobs = (partial(score_variant, *item) for item in _VARIANTS.items())
    mean_exprs = {
        f"{variant}_mean": f"avg({SCORE_COLUMN}) FILTER (WHERE variant = '{variant}')"
        for variant in _VARIANTS
    }
    by_phase = DataFrame.union(*run_concurrently(spark, *jobs)).groupBy("session_phase")
    return by_phase.agg(
        *columns(window_count="count_if(variant = 'raw')"), *columns(mean_exprs)
    )
