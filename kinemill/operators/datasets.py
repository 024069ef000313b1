"""Prepare feature tables for model training and inference."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from kinemill.errors import NotEnoughDataError
from kinemill.functions.labels import HAS_CLEAN_LABEL, train_class
from kinemill.functions.numbers import finite, is_finite, zero_filled
from kinemill.functions.sql import array_literal, identifier, with_expressions
from kinemill.schema import WINDOW_KEY, WINDOW_METADATA
from kinemill.sources.storage import stage


def feature_names(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, omitting keys, metadata and `exclude`."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in (*WINDOW_METADATA, *exclude)
    ]


def require_windows(windows: DataFrame) -> DataFrame:
    """Return the already materialized `windows`, or raise `NotEnoughDataError` if it is empty."""
    if windows.isEmpty():
        raise NotEnoughDataError("No trial is long enough for a window")
    return windows


def filter_clean_labels(windows: DataFrame) -> DataFrame:
    """Keep the windows whose labels are marked as clean."""
    return windows.filter(HAS_CLEAN_LABEL)


def with_train_class(windows: DataFrame) -> DataFrame:
    """Add a `train_class` column, which is null for activities without a training class."""
    return windows.selectExpr("*", f"{train_class('label')} AS train_class")


def filter_trainable(windows: DataFrame) -> DataFrame:
    """Add `train_class` and keep the windows with a clean label and a non-null class."""
    return with_train_class(filter_clean_labels(windows)).filter(
        "train_class IS NOT NULL"
    )


def fill_missing_features(df: DataFrame) -> DataFrame:
    """Replace null and non-finite feature values with 0, leaving metadata unchanged."""
    fill_exprs = {name: zero_filled(identifier(name)) for name in feature_names(df)}
    return with_expressions(df, fill_exprs)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null or a non-finite double in any column, including metadata."""
    checks = (
        (
            is_finite(identifier(name))
            if dtype == "double"
            else f"{identifier(name)} IS NOT NULL"
        )
        for name, dtype in df.dtypes
    )
    return df.filter(f"forall(array({', '.join(checks)}), passed -> passed)")


def feature_array(df: DataFrame, features: Sequence[str]) -> str:
    """Build a SQL array of `features` in model order, using 0 for missing or non-finite values."""
    existing_cols = set(df.columns)
    values = ", ".join(
        identifier(name) if name in existing_cols else "0D" for name in features
    )
    return f"transform(array({values}), value -> {zero_filled('value')})"


def align_features_to_models(
    df: DataFrame,
    features: Sequence[str],
    models: DataFrame,
    entries_per_batch: int = 1_000_000,
) -> DataFrame:
    """Order each window's features by each model's `feature_cols`, filling missing values with 0.

    Every task receives the models' feature indices and replicates its windows locally, avoiding a
    shuffle. The index entries are counted first and split into batches if there are too many.
    """
    indices_expr = f"transform(feature_cols, name -> int(array_position({array_literal(features)}, name)) - 1)"
    (num_entries,) = models.selectExpr("sum(size(feature_cols) + 1)").first()
    num_batches = (num_entries or 0) // entries_per_batch + 1
    values_expr = (
        f"transform(array({', '.join(features)}), value -> {finite('value')}) AS known"
    )
    windows = df.selectExpr(*WINDOW_KEY, values_expr)
    windows = stage(windows) if num_batches > 1 else windows

    def attach_model_indices(batch_id: int) -> DataFrame:
        batch_models = models.filter(
            f"pmod(xxhash64(model_id), {num_batches}) = {batch_id}"
        )
        layouts = batch_models.selectExpr(
            f"collect_list(struct(model_id, {indices_expr} AS places))"
        ).scalar()
        return windows.withColumn("layouts", layouts).selectExpr("*", "inline(layouts)")

    return (
        reduce(DataFrame.union, map(attach_model_indices, range(num_batches)))
        .selectExpr("*", "transform(places, place -> get(known, place)) AS picked")
        .selectExpr(
            "model_id",
            *WINDOW_KEY,
            "transform(picked, value -> coalesce(value, 0D)) AS feature_vector",
            "size(picked) - size(array_compact(picked)) AS filled_count",
        )
    )
