"""Clean and normalize typed samples for downstream operators."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from kinemill.errors import MissingColumnsError
from kinemill.functions import labels
from kinemill.functions.numbers import nan_as_null
from kinemill.functions.sql import with_expressions
from kinemill.schema import NUMERIC_COLUMNS, UNKNOWN


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise `MissingColumnsError` listing any required columns missing from `df`."""
    present = set(df.columns)
    if missing := [column for column in required if column not in present]:
        raise MissingColumnsError(
            f"The table lacks required columns: {', '.join(missing)}"
        )


def normalize_missing_values(
    samples: DataFrame, unknown_if_null: Iterable[str] = ()
) -> DataFrame:
    """Replace numeric NaNs with null, and fill nulls in the given label columns with `unknown`."""
    numeric_exprs = {
        name: nan_as_null(name) for name in samples.columns if name in NUMERIC_COLUMNS
    }
    label_exprs = {name: f"coalesce({name}, '{UNKNOWN}')" for name in unknown_if_null}
    return with_expressions(samples, numeric_exprs | label_exprs)


def clean(samples: DataFrame) -> DataFrame:
    """Replace NaNs with null, fill null labels with `unknown` and map motion phases to a fixed set.

    Rows are never dropped, since that would shift every later window in the trial.
    """
    has_phase = "motion_phase" in samples.columns
    phase_expr = labels.motion_phase("motion_phase") if has_phase else f"'{UNKNOWN}'"
    filled_df = normalize_missing_values(
        samples, ("label", "session_phase", "label_quality")
    )
    return with_expressions(filled_df, {"motion_phase": phase_expr})


def clean_lean(samples: DataFrame) -> DataFrame:
    """Clean samples for the lean jobs, leaving missing labels null so their windows are dropped."""
    return normalize_missing_values(samples, ("label_quality",))


def select_lean_samples(samples: DataFrame) -> DataFrame:
    """Select samples with a non-null `trial_id` and drop `motion_phase` for the lean jobs."""
    return samples.filter("trial_id IS NOT NULL").drop("motion_phase")
