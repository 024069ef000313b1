"""A Gaussian baseline of unfatigued movement. Distance is a fatigue proxy, not a diagnosis."""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kinemill.errors import NotEnoughDataError
from kinemill.functions.sql import array_literal, literal, with_expressions
from kinemill.operators.covariance import pairwise_moments
from kinemill.operators.datasets import feature_array
from kinemill.operators.feature_sets import FeatureSet, Recipe, get_feature_set
from kinemill.operators.features import packed_features
from kinemill.operators.scores import SCORE_COLUMN
from kinemill.settings import DEFAULTS, Settings, WindowShape
from kinemill.sources.storage import read_json, write_json
from kinemill.sources.tables import create_small_table

MIN_BASELINE_WINDOWS = 10
_MODEL_FILE = "baseline_model.json"


def whitening(covariance: np.ndarray, tolerance: float) -> np.ndarray:
    """Return the whitening matrix W, with one row per eigenvalue above `tolerance` times the max.

    W'W is the pseudo-inverse of the covariance. A singular covariance is expected: without
    orientation data, three features are constant.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    above_tolerance = eigenvalues > tolerance * eigenvalues.max()
    return (eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])).T


def squared_norm_expr(matrix: str, vector: str) -> str:
    """Build a SQL array expression for the squared norm of a matrix-vector product."""
    dot = f"aggregate(zip_with(direction, {vector}, (w, z) -> w * z), 0D, (sum, x) -> sum + x)"
    return f"aggregate({matrix}, 0D, (sum, direction) -> sum + pow({dot}, 2))"


@dataclass(frozen=True)
class BaselineModel:
    """Feature standardization parameters and the covariance of the standardized features."""

    feature_set: str
    features: list[str]
    window_count: int
    means: list[float]
    scales: list[float]
    covariance: list[list[float]]
    settings: Settings
    # See `whitening`. Defaults to the level of floating-point rounding error.
    rank_tolerance: float | None = None

    @classmethod
    def fit(
        cls,
        baseline_df: DataFrame,
        recipe: Recipe,
        settings: Settings = DEFAULTS,
        rank_tolerance: float | None = None,
    ) -> BaselineModel:
        """Fit to a feature table, collecting only one row per feature pair to the driver."""
        moments = pairwise_moments(baseline_df, recipe.features).collect()
        count = moments[0].row_count if moments else 0
        if count < MIN_BASELINE_WINDOWS:
            raise NotEnoughDataError(
                f"The movement baseline needs {MIN_BASELINE_WINDOWS} windows, but has {count}"
            )
        covariance = np.zeros((len(recipe.features),) * 2)
        for pair in moments:
            if pair.std_a and pair.std_b:
                correlation = pair.covariance / pair.std_a / pair.std_b
                covariance[pair.a, pair.b] = covariance[pair.b, pair.a] = correlation
        diagonal = sorted(pair for pair in moments if pair.a == pair.b)
        return cls(
            feature_set=recipe.name,
            features=list(recipe.features),
            window_count=count,
            means=[feature.mean_a for feature in diagonal],
            scales=[feature.std_a or 1.0 for feature in diagonal],
            covariance=covariance.tolist(),
            settings=settings,
            rank_tolerance=rank_tolerance,
        )

    def save(self, spark: SparkSession, run_dir: str) -> None:
        """Save the model to a run directory."""
        write_json(spark, f"{run_dir}/{_MODEL_FILE}", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, run_dir: str) -> BaselineModel:
        """Load the model from a run directory."""
        params = read_json(spark, f"{run_dir}/{_MODEL_FILE}")
        return cls(**params | {"settings": Settings(**params["settings"])})

    @property
    def recipe(self) -> FeatureSet:
        """The feature set that computes the model's inputs."""
        return get_feature_set(self.feature_set)

    @property
    def window(self) -> WindowShape:
        """The window shape used to fit the model."""
        return self.recipe.window(self.settings)

    def whitening(self) -> np.ndarray:
        """Return the whitening matrix for the model's covariance."""
        tolerance = self.rank_tolerance or len(self.features) * np.finfo(float).eps
        return whitening(np.array(self.covariance), tolerance)

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its z-score relative to the baseline."""
        z_scores = {name: f"_z[{i}]" for i, name in enumerate(self.features)}
        return with_expressions(self._with_z(df), z_scores).drop("_z")

    def score(self, df: DataFrame) -> DataFrame:
        """Add the squared Mahalanobis distance, its alias, an anomaly flag and the threshold."""
        components = ", ".join(array_literal(row) for row in self.whitening().tolist())
        distance = squared_norm_expr(f"array({components})", "_z")
        threshold = literal(float(self.settings.anomaly_threshold))
        return (
            self._with_z(df)
            .selectExpr(
                "* EXCEPT (_z)", f"{distance if components else '0D'} AS {SCORE_COLUMN}"
            )
            .selectExpr(
                "*",
                f"{SCORE_COLUMN} AS fatigue_proxy_score",
                f"{SCORE_COLUMN} > {threshold} AS fatigue_anomaly",
                f"{threshold} AS threshold",
            )
        )

    def score_windows(self, windows: DataFrame) -> DataFrame:
        """Score packed windows using the same filtering and feature extraction as the baseline."""
        features_df = packed_features(windows, self.recipe, self.settings)
        return self.score(features_df).drop(*self.recipe.features)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters, with one row per ordered feature pair."""
        whitening_matrix = self.whitening()
        inverse = whitening_matrix.T @ whitening_matrix
        rows = (
            (
                name_a,
                name_b,
                self.window_count,
                mean,
                scale,
                self.covariance[a][b],
                inverse[a, b],
            )
            for a, (name_a, mean, scale) in enumerate(
                zip(self.features, self.means, self.scales)
            )
            for b, name_b in enumerate(self.features)
        )
        return create_small_table(
            spark,
            rows,
            "feature_a string, feature_b string, baseline_windows bigint, mean_a double, "
            "scale_a double, covariance double, inverse_covariance double",
        )

    def _with_z(self, df: DataFrame) -> DataFrame:
        z_score = f"(value - {array_literal(self.means)}[place]) / {array_literal(self.scales)}[place]"
        values = feature_array(df, self.features)
        return df.selectExpr(
            "*", f"transform({values}, (value, place) -> {z_score}) AS _z"
        )
