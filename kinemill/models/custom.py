"""Saved models trained on custom features, paired with the recipes that compute those features."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kinemill.errors import warn
from kinemill.models.baseline import BaselineModel
from kinemill.models.posture import PostureModel
from kinemill.operators.custom import CustomRecipe


@dataclass(frozen=True)
class CustomModels:
    """The posture and baseline models. Recipe code isn't saved, so callers supply it on load."""

    classifier: PostureModel
    baseline: BaselineModel
    posture_recipe: CustomRecipe
    degradation_recipe: CustomRecipe

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        run_dir: str,
        posture: CustomRecipe,
        degradation: CustomRecipe,
    ) -> CustomModels:
        """Load the models from a run directory, warning about features missing from a recipe."""
        models = PostureModel.load(spark, run_dir), BaselineModel.load(spark, run_dir)
        for model, recipe in zip(models, (posture, degradation), strict=True):
            if missing := [
                name for name in model.features if name not in recipe.outputs
            ]:
                warn(
                    f"{recipe.name} doesn't return {', '.join(missing)}, which will count as 0"
                )
        return cls(*models, posture, degradation)

    def classify_windows(self, windows: DataFrame) -> DataFrame:
        """Classify packed windows, replacing `ticks` with the `PostureModel.classify` columns."""
        return _apply_model(
            self.classifier, self.classifier.classify, self.posture_recipe, windows
        )

    def score_windows(self, windows: DataFrame) -> DataFrame:
        """Score packed windows, replacing `ticks` with the `BaselineModel.score` columns."""
        return _apply_model(
            self.baseline, self.baseline.score, self.degradation_recipe, windows
        )


def _apply_model(
    model: PostureModel | BaselineModel,
    predict: Callable[[DataFrame], DataFrame],
    recipe: CustomRecipe,
    windows: DataFrame,
) -> DataFrame:
    # Nest the window columns in a struct to avoid name collisions with user-defined features.
    packed_df = windows.selectExpr("struct(* EXCEPT (ticks)) AS _window", "ticks")
    features_df = recipe.of_packed(packed_df, model.settings.sampling_hz)
    features_df = features_df.drop(
        *(name for name in recipe.outputs if name not in model.features)
    )
    return (
        predict(features_df)
        .drop(*model.features)
        .selectExpr("_window.*", "* EXCEPT (_window)")
    )
