"""SQL expressions and aggregates that handle missing and non-finite values."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# A signal with a standard deviation below this is treated as constant, with zero correlation.
MIN_STD = 1e-9
MIN_CORRELATION_ROWS = 3

# Variance and standard deviation are population statistics, not sample statistics.
_STATISTICS = {
    "mean": "avg({0})",
    "std": "stddev_pop({0})",
    "min": "min({0})",
    "max": "max({0})",
    "var": "var_pop({0})",
    "rms": "sqrt(avg({0} * {0}))",
    "energy": "avg({0} * {0})",
}


def is_finite(value: str) -> str:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity.

    Null input yields null.
    """
    return f"abs({value}) < double('inf')"


def finite(value: str) -> str:
    """Replace non-finite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def zero_filled(value: str) -> str:
    """Replace null and non-finite values with 0."""
    return f"IF({is_finite(value)}, {value}, 0D)"


def nan_as_null(value: str) -> str:
    """Replace NaN with null, preserving infinities."""
    return f"nanvl({value}, NULL)"


@dataclass(frozen=True)
class MissingValuePolicy:
    """Rules for handling missing and infinite values during feature extraction."""

    # Applied to readings and their differences. Statistics skip values that this maps to null.
    value: Callable[[str], str]
    # Applied to each axis when computing a magnitude.
    axis: Callable[[str], str]
    # Applied to the final feature value.
    result: Callable[[str], str]
    # NumPy counterpart of `value`: returns a mask of the elements to keep.
    keeps: Callable[[np.ndarray], np.ndarray]
    # NumPy counterpart of `axis`: the fill value for the other elements. NaN represents null.
    missing_axis: float

    def statistic(self, name: str, column: str) -> str:
        """Build a column aggregate: mean, std, min, max, var, rms or energy (mean square)."""
        if name not in _STATISTICS:
            raise ValueError(
                f"Unknown statistic {name!r}; choose from {', '.join(_STATISTICS)}"
            )
        return self.result(_STATISTICS[name].format(column))


# Statistics skip non-finite values, magnitudes treat them as 0, and features are never null.
FILL_MISSING = MissingValuePolicy(
    value=finite,
    axis=zero_filled,
    result=zero_filled,
    keeps=np.isfinite,
    missing_axis=0.0,
)
# Statistics skip only missing values. Results invalidated by missing data or overflow are null.
PROPAGATE_MISSING = MissingValuePolicy(
    value=nan_as_null,
    axis=nan_as_null,
    result=finite,
    keeps=lambda values: ~np.isnan(values),
    missing_axis=np.nan,
)


def correlation(left: str, right: str) -> str:
    """Build a Pearson correlation aggregate.

    It yields 0 for too few rows or a constant signal, and otherwise null if any value isn't finite.
    Spark's `corr` can't be used, as it fails on a constant column in ANSI mode.
    """
    left_std = f"stddev_pop({left})"
    right_std = f"stddev_pop({right})"
    return f"""CASE
        WHEN count(*) < {MIN_CORRELATION_ROWS} OR least({left_std}, {right_std}) < {MIN_STD}
            THEN 0D
        WHEN count_if({is_finite(f"{left} + {right}")}) = count(*)
            THEN greatest(-1D, least(1D, covar_pop({left}, {right}) / {left_std} / {right_std}))
    END"""
