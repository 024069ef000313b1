"""Jobs that train and apply both models, using either custom or lean feature sets."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kinemill.errors import NotEnoughDataError, warn
from kinemill.models.baseline import BaselineModel
from kinemill.models.custom import CustomModels
from kinemill.models.posture import PostureModel
from kinemill.operators.custom import CustomRecipe, stage_feature_tables
from kinemill.operators.feature_sets import POSTURE_LEAN, VIBRATION, FeatureSet
from kinemill.operators.features import window_features
from kinemill.operators.scores import SCORE_COLUMN
from kinemill.plans import degradation, posture
from kinemill.plans.common import (
    read_lean_samples,
    recordings,
    read_requests,
    run_fingerprint,
    save_table,
    build_shared_timeline,
)
from kinemill.plans.datasets import build_training_set
from kinemill.plans.features import LIFT_RHYTHM
from kinemill.schema import WINDOW_KEY
from kinemill.session import run_concurrently
from kinemill.settings import DEFAULTS, Settings
from kinemill.sources.storage import get_latest_run, new_run, run_once, stage
from kinemill.sources.tables import create_small_table

_WINDOW_COLUMNS = (*WINDOW_KEY, "subject_id", "session_phase")
_RESPONSE_SCHEMA = """
    window_id bigint, subject_id string, request string, tick_count int,
    posture_class string, confidence double, class_probabilities map<string, double>,
    fatigue_proxy_score double, fatigue_anomaly boolean, threshold double"""


def train_models_custom(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    posture_recipe: CustomRecipe = LIFT_RHYTHM,
    degradation_recipe: CustomRecipe = LIFT_RHYTHM,
) -> DataFrame:
    """Train and save both models on custom features, then apply the saved models.

    Returns a predicted class for each trainable window and a score for each working-phase window.
    """
    recipes = posture_recipe, degradation_recipe
    with new_run(spark, output_dir) as folder:
        training, scores = _fit_custom(spark, data_dir, settings, *recipes, folder)
        _, saved_model = run_concurrently(
            spark, training.report, lambda: PostureModel.load(spark, folder)
        )
    predictions = saved_model.classify(training.windows).selectExpr(
        "'posture' AS model_kind",
        *_WINDOW_COLUMNS,
        *("train_class", "split_name", "posture_class", "confidence"),
    )
    scores = scores.selectExpr(
        "'degradation' AS model_kind", *_WINDOW_COLUMNS, SCORE_COLUMN, "fatigue_anomaly"
    )
    return predictions.unionByName(scores, allowMissingColumns=True)


def _fit_custom(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    posture_recipe: CustomRecipe,
    degradation_recipe: CustomRecipe,
    folder: str,
) -> tuple[posture.Training, DataFrame]:
    """Save both feature tables and models to `folder`. Return the training result and scores."""
    table_specs = (
        (posture_recipe, settings.posture_window()),
        (degradation_recipe, settings.degradation_window()),
    )
    posture_df, degradation_df = stage_feature_tables(
        recordings(spark, data_dir), table_specs, settings.sampling_hz
    )

    def train_classifier() -> posture.Training:
        dataset = build_training_set(save_table(posture_df, folder, "posture_features"))
        return posture.train(dataset, posture_recipe, settings, folder)

    def fit_and_score_baseline() -> DataFrame:
        features = save_table(degradation_df, folder, "degradation_features")
        return degradation.fit_and_score(features, degradation_recipe, settings, folder)

    return tuple(run_concurrently(spark, train_classifier, fit_and_score_baseline))


def load_or_train_custom_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    settings: Settings,
    recipes: tuple[CustomRecipe, CustomRecipe],
    output_dir: str | None = None,
) -> CustomModels:
    """Load the custom models from the latest run in `model_dir`, or train them if it is unset.

    Recipes are identified by name and outputs, so rename a recipe when its logic changes.
    """
    if model_dir:
        return CustomModels.load(spark, get_latest_run(spark, model_dir), *recipes)
    fingerprint = run_fingerprint(
        spark, data_dir, [recipe.identity for recipe in recipes], settings
    )
    fit = partial(_fit_custom, spark, data_dir, settings, *recipes)
    return CustomModels.load(
        spark, run_once(spark, output_dir, fingerprint, fit), *recipes
    )


def score_posted_windows_custom(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
    posture_recipe: CustomRecipe = LIFT_RHYTHM,
    degradation_recipe: CustomRecipe = LIFT_RHYTHM,
) -> DataFrame:
    """Score posture and degradation requests with saved models trained on custom features.

    `model_dir` is the output directory of `train_models_custom`. If unset, train the models first.
    """
    recipes = posture_recipe, degradation_recipe
    models = load_or_train_custom_models(spark, data_dir, model_dir, settings, recipes)

    def load_requests(kind: str) -> DataFrame:
        select_exprs = (
            "window_id",
            "subject_id",
            f"'{kind}' AS request",
            "tick_count",
            "ticks",
        )
        return read_requests(spark, data_dir, kind).selectExpr(*select_exprs)

    scores = models.score_windows(load_requests("degradation")).drop(
        "fatigue_proxy_score"
    )
    return models.classify_windows(load_requests("posture")).unionByName(
        scores, allowMissingColumns=True
    )


def score_posted_windows_lean(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score posture and degradation requests with the two saved lean models.

    If `model_dir` is unset, train the models first. Requests for a missing model get null results.
    """
    folder = (
        get_latest_run(spark, model_dir)
        if model_dir
        else _train_lean_models(spark, data_dir, settings)
    )
    scorers = {
        "posture": lambda requests: PostureModel.load(spark, folder).classify_windows(
            requests
        ),
        "degradation": lambda requests: BaselineModel.load(spark, folder).score_windows(
            requests
        ),
    }
    responses = create_small_table(spark, [], _RESPONSE_SCHEMA)
    for kind, scorer in scorers.items():
        requests = read_requests(spark, data_dir, kind).selectExpr(
            "*", f"'{kind}' AS request"
        )
        try:
            requests = scorer(requests)
        except FileNotFoundError:
            warn(f"There is no {kind} model, so those requests go unanswered")
        responses = responses.unionByName(
            requests.drop("ticks", SCORE_COLUMN), allowMissingColumns=True
        )
    return responses


def _train_lean_models(spark: SparkSession, data_dir: str, settings: Settings) -> str:
    """Train each lean model that has enough data and return the new run directory."""
    samples = read_lean_samples(spark, data_dir)
    timeline = build_shared_timeline(samples, settings)

    def try_fit(
        recipe: FeatureSet, fit: Callable[[DataFrame, Settings, str], object]
    ) -> None:
        features = window_features(samples, recipe, settings, timeline, on_slices=True)
        try:
            fit(stage(features), settings, folder)
        except NotEnoughDataError as exc:
            warn(f"The {recipe.name} model could not be fitted. {exc}")

    with new_run(spark, None) as folder:
        run_concurrently(
            spark,
            lambda: try_fit(POSTURE_LEAN, posture.train_lean),
            lambda: try_fit(VIBRATION, degradation.fit_and_score_vibration),
        )
    return folder
