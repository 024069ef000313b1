"""A random forest that classifies postures as safe or risky."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise
from math import ceil, isqrt

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinemill.errors import NotEnoughDataError
from kinemill.functions.sql import array_literal
from kinemill.operators.augmentation import (
    balanced_class_weights,
    class_sizes,
    oversample,
    oversampled_class_sizes,
)
from kinemill.operators.datasets import feature_array, feature_names
from kinemill.operators.feature_sets import FeatureSet, Recipe, get_feature_set
from kinemill.operators.features import packed_features
from kinemill.operators.splitting import downsample_classes
from kinemill.settings import DEFAULTS, Settings, WindowShape
from kinemill.sources.storage import materialize, read_json, write_json

_MODEL_DIR = "posture_model"
# Every partition sends a histogram for every active tree node, so small partitions cost more in
# network traffic than they gain in parallelism.
_ROWS_PER_PARTITION = 250_000
_MIN_ROWS_PER_PARTITION = 1_500
_MIN_PARTITIONS = 8
# Query planning time is quadratic in the number of chained model transforms.
_TREES_PER_PLAN = 25


@dataclass(frozen=True)
class PostureModel:
    """A fitted random forest with its feature metadata, class labels and settings."""

    forest: RandomForestClassificationModel
    feature_set: str
    features: list[str]
    classes: list[str]
    settings: Settings

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        recipe: Recipe,
        settings: Settings = DEFAULTS,
        trial_suffix: str = "",
    ) -> PostureModel:
        """Oversample minority classes and fit the forest with balanced class weights."""
        sizes = class_sizes(train_df)
        if not sizes:
            raise NotEnoughDataError(
                "The posture model has no windows to be trained on"
            )
        if (max_rows := settings.max_class_rows) and max(sizes.values()) > max_rows:
            train_df = materialize(
                downsample_classes(train_df, sizes, max_rows, settings.seed)
            )
            sizes = class_sizes(train_df)
        features = feature_names(train_df)
        classes = list(sizes)
        final_sizes = oversampled_class_sizes(sizes, settings.class_target)
        weights = array_literal(balanced_class_weights(final_sizes).values())
        target = f"int(array_position({array_literal(classes)}, train_class)) - 1"
        # MLlib requires at least two classes, even if one never occurs.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}
        }
        examples_df = (
            oversample(train_df, sizes, settings, trial_suffix)
            .selectExpr(
                f"{feature_array(train_df, features)} AS values", f"{target} AS target"
            )
            # Bootstrap sampling depends on row position. Partition and sort by content so that the
            # forest is independent of the input layout and of task retries.
            .repartition(_num_partitions(sum(final_sizes.values())), "values")
            .sortWithinPartitions("values", "target")
            .select(
                array_to_vector("values").alias("_vector"),
                F.col("target")
                .cast("double")
                .alias("_target", metadata=label_metadata),
                F.expr(f"{weights}[target]").alias("_weight"),
            )
        )
        forest = RandomForestClassifier(
            featuresCol="_vector",
            labelCol="_target",
            weightCol="_weight",
            probabilityCol="_probability",
            rawPredictionCol="_votes",
            predictionCol="_prediction",
            numTrees=max(settings.tree_counts),
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            featureSubsetStrategy=str(isqrt(len(features))),
            seed=settings.seed,
            # Cache each row's node ids to avoid sending the partial trees with every task.
            cacheNodeIds=True,
        ).fit(materialize(examples_df))
        return cls(forest, recipe.name, features, classes, settings)

    def save(self, spark: SparkSession, run_dir: str) -> None:
        """Save the model to a run directory."""
        self.forest.write().save(f"{run_dir}/{_MODEL_DIR}/forest")
        metadata = {
            "feature_set": self.feature_set,
            "features": self.features,
            "classes": self.classes,
            "settings": asdict(self.settings),
        }
        write_json(spark, f"{run_dir}/{_MODEL_DIR}/description.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, run_dir: str) -> PostureModel:
        """Load the model from a run directory."""
        metadata = read_json(spark, f"{run_dir}/{_MODEL_DIR}/description.json")
        forest = RandomForestClassificationModel.load(f"{run_dir}/{_MODEL_DIR}/forest")
        return cls(forest, **metadata | {"settings": Settings(**metadata["settings"])})

    @property
    def recipe(self) -> FeatureSet:
        """The feature set that computes the model's inputs."""
        return get_feature_set(self.feature_set)

    @property
    def window(self) -> WindowShape:
        """The window shape used to fit the model."""
        return self.recipe.window(self.settings)

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add `classes`, their `probabilities` and the `predicted_class` to a feature table."""
        scored_df = self.forest.transform(self._with_vector(df))
        probs_df = scored_df.withColumn(
            "probabilities", vector_to_array("_probability")
        )
        return self._decided(
            probs_df.drop("_vector", "_votes", "_probability", "_prediction")
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Add `posture_class`, `confidence` and `class_probabilities` to a feature table."""
        return self.with_probabilities(df).selectExpr(
            "* EXCEPT (classes, probabilities, predicted_class)",
            "predicted_class AS posture_class",
            "array_max(probabilities) AS confidence",
            "map_from_arrays(classes, probabilities) AS class_probabilities",
        )

    def classify_windows(self, windows: DataFrame) -> DataFrame:
        """Classify packed windows using the same filtering and feature extraction as training."""
        features_df = packed_features(windows, self.recipe, self.settings)
        return self.classify(features_df).drop(*self.recipe.features)

    def with_probabilities_by_size(
        self, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Like `with_probabilities`, with one row per forest size (`n_estimators`).

        Trees are trained independently, so the first k form a forest of size k and no refitting is
        needed. Each tree is applied as a separate model, and the votes are summed per row without
        a shuffle. Of the input columns, only `keys` are kept.
        """
        sizes = self.settings.tree_counts
        trees = self.forest.trees
        votes = self._with_vector(df).select(
            F.struct(*keys).alias("_keys"),
            "_vector",
            F.lit([0.0] * self.forest.numClasses).alias("_votes"),
            F.expr("array() AS _forests"),
        )
        for start, end in pairwise(
            sorted({*sizes, *range(0, len(trees), _TREES_PER_PLAN)})
        ):
            if start and start % _TREES_PER_PLAN == 0:
                votes = materialize(votes)
            votes = _add_tree_votes(trees[start:end], votes)
            if end in sizes:
                fields = f"{end} n_estimators, transform(_votes, v -> v / {end}) AS probabilities"
                votes = votes.withColumn(
                    "_forests", F.expr(f"_forests || array(struct({fields}))")
                )
        return self._decided(votes.selectExpr("_keys.*", "inline_outer(_forests)"))

    def _with_vector(self, df: DataFrame) -> DataFrame:
        values = F.expr(feature_array(df, self.features))
        return df.withColumn("_vector", array_to_vector(values))

    def _decided(self, df: DataFrame) -> DataFrame:
        """Predict the most probable class, breaking ties by ascending class name."""
        class_names = array_literal(self.classes)
        argmax = "int(array_position(probabilities, array_max(probabilities)))"
        return df.selectExpr(
            "* EXCEPT (probabilities)",
            f"{class_names} AS classes",
            f"slice(probabilities, 1, {len(self.classes)}) AS probabilities",
            f"element_at({class_names}, {argmax}) AS predicted_class",
        )


def max_concurrent_fits(spark: SparkSession, num_rows: int) -> int:
    """Return how many forests can be fitted concurrently on `num_rows` training rows each.

    A fit caches about 3 KB per row and scans it all on every pass. Concurrent fits are therefore
    limited to one full partition per core; more would be evicted and repeatedly read from disk.
    """
    return max(
        spark.sparkContext.defaultParallelism * _ROWS_PER_PARTITION // max(num_rows, 1),
        1,
    )


def _add_tree_votes(
    trees: Sequence[DecisionTreeClassificationModel], df: DataFrame
) -> DataFrame:
    """Add each tree's predicted class probabilities to `_votes`."""
    prob_cols = [f"_tree_{i}" for i in range(len(trees))]
    for tree, prob_col in zip(trees, prob_cols, strict=True):
        tree.setFeaturesCol("_vector").setPredictionCol("").setRawPredictionCol("")
        df = tree.setProbabilityCol(prob_col).transform(df)
    sum_expr = "aggregate(_shares, _votes, (sums, tree) -> zip_with(sums, tree, (a, b) -> a + b))"
    df = df.withColumn("_shares", F.array(*map(vector_to_array, prob_cols)))
    return df.withColumn("_votes", F.expr(sum_expr)).drop("_shares", *prob_cols)


def _num_partitions(num_rows: int) -> int:
    lower_bound = min(ceil(num_rows / _MIN_ROWS_PER_PARTITION), _MIN_PARTITIONS)
    return max(lower_bound, ceil(num_rows / _ROWS_PER_PARTITION))
