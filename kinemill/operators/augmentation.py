"""Balance training classes using jittered oversampling and class weights."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinemill.functions.chance import random_normal, shuffle_key
from kinemill.functions.numbers import finite
from kinemill.functions.sql import array_literal, identifier, literal, with_expressions
from kinemill.operators.datasets import feature_names
from kinemill.operators.ordering import number_rows
from kinemill.schema import WINDOW_KEY
from kinemill.settings import DEFAULTS, Settings


def class_sizes(df: DataFrame) -> dict[str, int]:
    """Count windows per `train_class`, sorted by name. The label mapping bounds the result size."""
    return dict(sorted(df.groupBy("train_class").count().collect()))


def oversampled_class_sizes(
    sizes: Mapping[str, int], target_size: int
) -> dict[str, int]:
    """Return the class sizes after `oversample`."""
    return {name: max(size, target_size) for name, size in sizes.items()}


def balanced_class_weights(sizes: Mapping[str, int]) -> dict[str, float]:
    """Return inverse-frequency class weights, normalized to a mean of 1 across rows."""
    mean_size = sum(sizes.values()) / max(len(sizes), 1)
    return {name: mean_size / size for name, size in sizes.items()}


def oversample(
    df: DataFrame,
    sizes: Mapping[str, int],
    settings: Settings = DEFAULTS,
    trial_suffix: str = "",
) -> DataFrame:
    """Oversample minority classes to `settings.class_target` rows by adding jittered copies.

    `sizes` is the result of `class_sizes(df)`. Copies have `is_augmented` set and `trial_suffix`
    appended to their `trial_id`.
    """
    original_df = df.selectExpr("*", "false AS is_augmented")
    minority_sizes = {
        name: size for name, size in sizes.items() if size < settings.class_target
    }
    if not minority_sizes:
        return original_df

    draws_df = reduce(
        DataFrame.union,
        (
            df.sparkSession.range(settings.class_target - size)
            .select(F.lit(name).alias("train_class"), "id")
            .selectExpr(
                "train_class",
                f"{shuffle_key(settings.seed, 'train_class', 'id')} AS _draw",
            )
            .selectExpr("*", f"pmod(_draw, {size}) AS _source")
            for name, size in minority_sizes.items()
        ),
    )
    minority_df = df.filter(F.col("train_class").isin(list(minority_sizes)))
    source_df = number_rows(minority_df, ["train_class"], WINDOW_KEY, "_source")

    features = feature_names(df)
    sigmas = array_literal(
        settings.noise_scale * std for std in _feature_stddevs(df, features)
    )
    noise = f"{sigmas}[place] * {random_normal(settings.seed, '_draw', 'place')}"
    values = f"array({', '.join(map(identifier, features))})"
    augmented_df = source_df.join(draws_df, ["train_class", "_source"]).selectExpr(
        "*", f"transform({values}, (value, place) -> value + {noise}) AS _jittered"
    )
    updates = {name: f"_jittered[{i}]" for i, name in enumerate(features)}
    updates |= {
        "trial_id": f"trial_id || {literal(trial_suffix)}",
        "is_augmented": "true",
    }
    return original_df.unionByName(
        with_expressions(augmented_df, updates).drop("_source", "_draw", "_jittered")
    )


def _feature_stddevs(df: DataFrame, features: Sequence[str]) -> list[float]:
    """Return each feature's sample standard deviation, or 1 if it is zero or undefined.

    The last digits depend on summation order, so values are rounded to keep the noise reproducible.
    """
    stddevs_df = (
        df.selectExpr(f"posexplode(array({', '.join(map(identifier, features))}))")
        .groupBy("pos")
        .agg(F.expr(finite("stddev_samp(col)")))
    )
    return [float(f"{std or 1.0:.9g}") for _, std in sorted(stddevs_df.collect())]
