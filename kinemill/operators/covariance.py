"""Compute the second moments of a feature table in one numerically stable pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kinemill.functions.sql import array_literal, columns
from kinemill.operators.datasets import feature_array

# A standard deviation below this, relative to the feature's magnitude, is only rounding error.
_ROUNDING_TOLERANCE = 1e-12


def moments_by_feature(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute population moments, grouped by `keys` and feature index `a`.

    Returns `row_count`, `mean_a`, `std_a` and the `covariances` with every feature. The standard
    deviation of a constant feature is exactly 0. Empty input produces no rows.
    """

    def stddev_expr(column: str) -> str:
        tolerance = f"{_ROUNDING_TOLERANCE} * greatest(1D, abs(avg({column})))"
        return f"IF(stddev_pop({column}) > {tolerance}, stddev_pop({column}), 0D)"

    covariance_exprs = ", ".join(
        f"covar_pop(x, vector[{b}])" for b in range(len(features))
    )
    moments = columns(
        row_count="count(*)",
        mean_a="avg(x)",
        std_a=stddev_expr("x"),
        covariances=f"array({covariance_exprs})",
    )
    return (
        df.selectExpr(*keys, f"{feature_array(df, features)} AS vector")
        # The outer explode keeps Spark from inferring a filter that would recompute every feature.
        .selectExpr("*", "posexplode_outer(vector) AS (a, x)")
        # Grouping by matrix row keeps the aggregate narrow enough for whole-stage codegen.
        .groupBy(*keys, "a").agg(*moments)
    )


def pairwise_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode `moments_by_feature` to one row per pair `a <= b`, with `covariance` and `std_b`."""
    return (
        moments_by_feature(df, features)
        .selectExpr(
            "* EXCEPT (covariances)", "posexplode_outer(covariances) AS (b, covariance)"
        )
        .selectExpr("*", "max(IF(a = b, std_a, NULL)) OVER (PARTITION BY b) AS std_b")
        .filter("a <= b")
    )


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered feature pair, or 0 if either is constant."""
    names = array_literal(features)
    pearson = "coalesce(try_divide(covariance, std_a * std_b), 0D)"
    return (
        pairwise_moments(df, features)
        .selectExpr(
            "*", "explode(array_distinct(array(array(a, b), array(b, a)))) AS cell"
        )
        .selectExpr(
            f"{names}[cell[0]] AS feature_a",
            f"{names}[cell[1]] AS feature_b",
            f"IF(a = b, sign(std_a), greatest(-1D, least(1D, {pearson}))) AS correlation",
        )
    )
