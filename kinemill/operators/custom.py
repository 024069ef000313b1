"""Build feature tables from user-defined Python calculations.

For features expressible as SQL aggregates, `cut_windows(...).aggregate(...)` is faster.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinemill.functions.ragged import list_lengths, lengths_to_offsets
from kinemill.functions.sql import with_expressions
from kinemill.operators.window_batches import Measure, measure_shapes, measure_windows
from kinemill.operators.windows import RECORDED_TIMELINE, Timeline
from kinemill.schema import READINGS, SAMPLE_COLUMNS, WINDOW_METADATA
from kinemill.settings import WindowShape
from kinemill.sources.storage import stage

Calculation = Callable[[pd.DataFrame, float], Mapping[str, float]]

_RESULT_SCHEMA = "ticks array<double>"


@dataclass(frozen=True)
class CustomRecipe:
    """A user-defined calculation with its output names and optional input columns."""

    name: str
    calculate: Calculation
    outputs: Sequence[str]
    inputs: Sequence[str] | None = None

    @property
    def features(self) -> tuple[str, ...]:
        """The outputs used as model features, excluding any that overwrite metadata columns."""
        return tuple(name for name in self.outputs if name not in WINDOW_METADATA)

    @property
    def identity(self) -> tuple:
        """A key that identifies this recipe and is stable across processes."""
        return self.name, tuple(self.outputs), tuple(self.inputs or ())

    @property
    def readings(self) -> tuple[str, ...]:
        """The channel and angle columns passed to the calculation."""
        return tuple(name for name in READINGS if name in (self.inputs or READINGS))

    def table(
        self,
        samples: DataFrame,
        shape: WindowShape,
        sampling_hz: float,
        timeline: Timeline = RECORDED_TIMELINE,
    ) -> DataFrame:
        """Compute the feature table for `samples`."""
        return custom_features(
            samples,
            self.calculate,
            self.outputs,
            shape,
            sampling_hz,
            self.inputs,
            timeline,
        )

    def of_packed(self, windows: DataFrame, sampling_hz: float) -> DataFrame:
        """Replace `ticks` in packed windows with the outputs. Missing inputs are filled with NaN."""
        inputs = self.inputs or SAMPLE_COLUMNS
        return _apply_calculation(
            windows, self.calculate, self.outputs, sampling_hz, inputs
        )


def custom_features(
    samples: DataFrame,
    calculate: Calculation,
    outputs: Sequence[str],
    shape: WindowShape,
    sampling_hz: float,
    inputs: Sequence[str] | None = None,
    timeline: Timeline = RECORDED_TIMELINE,
) -> DataFrame:
    """Return one row per window with metadata and the `outputs` of `calculate(rows, sampling_hz)`.

    `rows` holds the window's samples in time order. Specify `inputs` to prune other columns before
    the shuffle. An output overwrites any metadata column of the same name, and is null when the
    calculation omits it.
    """
    inputs = _resolve_inputs(samples, inputs)
    measure = _make_slice_measure(
        _make_batch_calculation(calculate, outputs, sampling_hz, inputs), shape
    )
    return _expand_results(
        measure_windows(samples, shape, timeline, inputs, measure, _RESULT_SCHEMA),
        outputs,
    )


def stage_feature_tables(
    samples: DataFrame,
    table_specs: Sequence[tuple[CustomRecipe, WindowShape]],
    sampling_hz: float,
    timeline: Timeline = RECORDED_TIMELINE,
) -> list[DataFrame]:
    """Compute and stage the feature tables for several recipes, shuffling the samples only once."""
    fields, measures = [], []
    for recipe, shape in table_specs:
        fields += (inputs := _resolve_inputs(samples, recipe.inputs))
        calculate_batch = _make_batch_calculation(
            recipe.calculate, recipe.outputs, sampling_hz, inputs
        )
        measures.append((shape, _make_slice_measure(calculate_batch, shape)))
    windows = stage(measure_shapes(samples, measures, timeline, fields, _RESULT_SCHEMA))
    return [
        _expand_results(windows.where(f"_shape = {i}").drop("_shape"), recipe.outputs)
        for i, (recipe, _) in enumerate(table_specs)
    ]


def _resolve_inputs(samples: DataFrame, inputs: Sequence[str] | None) -> list[str]:
    return list(inputs or (name for name in samples.columns if name in SAMPLE_COLUMNS))


def _make_slice_measure(
    calculate_batch: Callable[..., pa.Array], shape: WindowShape
) -> Measure:
    def measure(ticks: pa.RecordBatch, starts: np.ndarray) -> list[pa.Array]:
        return [calculate_batch(ticks, zip(starts, starts + shape.size))]

    return measure


def _apply_calculation(
    windows: DataFrame,
    calculate: Calculation,
    outputs: Sequence[str],
    sampling_hz: float,
    inputs: Sequence[str],
) -> DataFrame:
    calculate_batch = _make_batch_calculation(calculate, outputs, sampling_hz, inputs)

    @F.arrow_udf("array<double>")
    def calculate_udf(windows: pa.Array) -> pa.Array:
        flat_ticks = windows.flatten()
        fields = {
            field.name: pc.struct_field(flat_ticks, field.name)
            for field in flat_ticks.type
        }
        return calculate_batch(
            pa.table(fields), pairwise(lengths_to_offsets(list_lengths(windows)))
        )

    return _expand_results(windows.withColumn("ticks", calculate_udf("ticks")), outputs)


def _make_batch_calculation(
    calculate: Calculation,
    outputs: Sequence[str],
    sampling_hz: float,
    inputs: Sequence[str],
) -> Callable[..., pa.Array]:
    """Build a function that applies `calculate` to each window's row range in an Arrow batch."""

    def calculate_batch(
        batch: pa.Table | pa.RecordBatch, bounds: Iterable[tuple[int, int]]
    ) -> pa.Array:
        ticks_pdf = batch.to_pandas().reindex(columns=inputs)
        results = (
            calculate(ticks_pdf.iloc[start:end].reset_index(drop=True), sampling_hz)
            for start, end in bounds
        )
        values = [[result.get(name) for name in outputs] for result in results]
        return pa.array(values, pa.list_(pa.float64()))

    return calculate_batch


def _expand_results(windows: DataFrame, outputs: Sequence[str]) -> DataFrame:
    """Expand the result array stored in `ticks` into one column per output."""
    output_exprs = {name: f"ticks[{i}]" for i, name in enumerate(outputs)}
    return with_expressions(windows, output_exprs).drop("ticks")
