"""Per-subject Gaussian baselines of unfatigued movement, fitted and applied on the executors."""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinemill.functions.sql import columns
from kinemill.models.baseline import squared_norm_expr, whitening
from kinemill.operators.covariance import moments_by_feature
from kinemill.operators.datasets import feature_array
from kinemill.operators.feature_sets import Recipe
from kinemill.operators.joins import Lookup
from kinemill.settings import DEFAULTS, Settings
from kinemill.sources.storage import read_json, write_json

# A subject with fewer windows than features has a rank-deficient covariance. Eigenvalues up to
# this fraction of the largest are treated as rounding noise and ignored.
RANK_TOLERANCE = 1e-10
_MODEL_DIR = "personal_baselines"


@dataclass(frozen=True)
class PersonalBaselines:
    """Per-subject baselines. `table` has one row of `BaselineModel` parameters per `subject_id`."""

    table: DataFrame
    feature_set: str
    features: list[str]
    settings: Settings

    @classmethod
    def fit(
        cls, baseline_df: DataFrame, recipe: Recipe, settings: Settings = DEFAULTS
    ) -> PersonalBaselines:
        """Fit a baseline for each non-null `subject_id` with enough windows in a feature table.

        Moments are partially aggregated before the shuffle, so no task gathers a subject's windows.
        """

        @F.arrow_udf("array<array<double>>")
        def compute_whitening(covariances: pa.Array) -> pa.Array:
            matrices = (
                whitening(np.array(cov), RANK_TOLERANCE)
                for cov in covariances.to_pylist()
            )
            return pa.array(
                [w.tolist() for w in matrices], pa.list_(pa.list_(pa.float64()))
            )

        identified_df = baseline_df.filter("subject_id IS NOT NULL")
        sorted_moments = (
            "sort_array(collect_list(struct(a, mean_a, std_a, covariances)))"
        )
        correlation = "coalesce(try_divide(try_divide(cell, own.std_a), std_b), 0D)"
        matrix_row = (
            f"zip_with(own.covariances, moments.std_a, (cell, std_b) -> {correlation})"
        )
        params_df = (
            moments_by_feature(identified_df, recipe.features, ["subject_id"])
            .filter(f"row_count >= {settings.min_personal_windows}")
            .groupBy("subject_id")
            .agg(*columns(window_count="max(row_count)", moments=sorted_moments))
            .selectExpr(
                *("subject_id", "window_count", "moments.mean_a AS means"),
                "transform(moments.std_a, std -> IF(std > 0, std, 1D)) AS scales",
                f"transform(moments, own -> {matrix_row}) AS covariance",
            )
            .withColumn("whitening", compute_whitening("covariance"))
        )
        return cls(params_df, recipe.name, list(recipe.features), settings)

    def save(self, run_dir: str) -> None:
        """Save the baselines to a run directory."""
        self.table.write.parquet(f"{run_dir}/{_MODEL_DIR}/people")
        metadata = {
            "feature_set": self.feature_set,
            "features": self.features,
            "settings": asdict(self.settings),
        }
        write_json(
            self.table.sparkSession,
            f"{run_dir}/{_MODEL_DIR}/description.json",
            metadata,
        )

    @classmethod
    def load(cls, spark: SparkSession, run_dir: str) -> PersonalBaselines:
        """Load the baselines from a run directory."""
        metadata = read_json(spark, f"{run_dir}/{_MODEL_DIR}/description.json")
        params_df = spark.read.parquet(f"{run_dir}/{_MODEL_DIR}/people")
        return cls(
            params_df, **metadata | {"settings": Settings(**metadata["settings"])}
        )

    def score(self, df: DataFrame, alias: str) -> DataFrame:
        """Add the squared Mahalanobis distance from the subject's baseline; null without one."""
        params_df = self.table.selectExpr(
            "subject_id", "struct(means, scales, whitening) AS _own"
        )
        z_score = "(value, place) -> (value - _own.means[place]) / _own.scales[place]"
        return (
            Lookup(params_df, ["subject_id"])
            .join(df, "left")
            .selectExpr(
                "*", f"transform({feature_array(df, self.features)}, {z_score}) _z"
            )
            .selectExpr(
                "* EXCEPT (_own, _z)",
                f"{squared_norm_expr('_own.whitening', '_z')} {alias}",
            )
        )
