"""Compute feature tables with one row per window and one column per feature."""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinemill.functions.butterworth import filter_channels
from kinemill.functions.numbers import MissingValuePolicy, nan_as_null
from kinemill.functions.ragged import group_by_length, list_lengths, lengths_to_offsets
from kinemill.functions.signals import derived_signals, jerk, magnitude
from kinemill.functions.spectrum import power_of
from kinemill.functions.sql import (
    alias_expressions,
    array_literal,
    columns,
    identifier,
    with_expressions,
)
from kinemill.functions.window_statistics import (
    compute_features,
    compute_window_statistics,
    compute_tick_signals,
)
from kinemill.operators.cleaning import require_columns
from kinemill.operators.feature_sets import FeatureSet
from kinemill.operators.spectra import with_spectral_features, with_spectrum
from kinemill.operators.window_batches import measure_windows, pack_ticks
from kinemill.operators.windows import (
    RECORDED_TIMELINE,
    TICK_COUNT,
    Timeline,
    cut_windows,
)
from kinemill.schema import ANGLES, READINGS, SENSORS, axis_columns, double_columns_ddl
from kinemill.settings import DEFAULTS, Settings

_MEASURED_SCHEMA = "values array<double>, ticks array<struct<gyro_up_mag: double>>"


def window_features(
    samples: DataFrame,
    recipe: FeatureSet,
    settings: Settings = DEFAULTS,
    timeline: Timeline = RECORDED_TIMELINE,
    keep_spectrum: bool = False,
    on_slices: bool = False,
) -> DataFrame:
    """Split samples into windows and compute their metadata and features with a single shuffle.

    With `keep_spectrum`, an unfiltered spectral recipe also returns its spectrum columns.
    With `on_slices`, a recipe that could run in SQL is computed in Python instead. The results are
    numerically identical, and this is faster than SQL aggregates when there are many features.
    """
    samples = _add_missing_readings(samples, recipe)
    shape = recipe.window(settings)
    missing_policy = recipe.gaps
    if recipe.prefilter:
        filter_and_measure = _make_filter_and_measure(recipe, settings)

        def measure_filtered(
            ticks: pa.RecordBatch, starts: np.ndarray
        ) -> list[pa.Array]:
            return [filter_and_measure(pack_ticks(ticks, starts, shape.size))]

        schema = f"_measured struct<{_MEASURED_SCHEMA}>"
        df = measure_windows(
            samples, shape, timeline, READINGS, measure_filtered, schema
        )
        return _extract_filtered_features(df, recipe, settings)

    if not (recipe.is_spectral or on_slices):
        # These recipes use every raw channel too, so the signals are derived after the shuffle.
        lag_exprs = {
            f"_previous_{sensor}": magnitude(f"acc_{sensor}", missing_policy)
            for sensor in SENSORS
        }
        windows = cut_windows(samples, shape, timeline, lag_exprs).derive(
            _signal_exprs(missing_policy)
        )
        return windows.derive(_jerk_exprs(missing_policy, settings)).aggregate(
            recipe.aggregates
        )

    df = _compute_slice_statistics(samples, recipe, settings, timeline)
    if not recipe.is_spectral:
        return df
    df = with_spectral_features(df, settings.sampling_hz, missing_policy)
    return _move_features_last(
        df if keep_spectrum else df.drop("power", "tick_count"), recipe
    )


def _compute_slice_statistics(
    samples: DataFrame, recipe: FeatureSet, settings: Settings, timeline: Timeline
) -> DataFrame:
    """Compute each window's statistics, and its spectrum if needed, in one Python round trip."""
    shape = recipe.window(settings)
    missing_policy = recipe.gaps
    features = recipe.statistics
    signal_names = [
        name
        for spec in features.values()
        for name in (spec.signal, spec.partner)
        if name
    ]
    jerk_sources = {f"jerk_{sensor}": f"acc_{sensor}_mag" for sensor in SENSORS}
    sources = {name: jerk_sources.get(name, name) for name in signal_names}
    sampling_hz = float(settings.sampling_hz)
    all_angles_mask = 2 ** len(ANGLES) - 1
    is_spectral = recipe.is_spectral

    def extract_signals(ticks: pa.RecordBatch) -> dict[str, np.ndarray]:
        arrays = {name: np.asarray(ticks[name]) for name in ticks.column_names}
        if is_spectral:
            return arrays
        # In SQL, codegen would fuse these with the sort into a method too large for the JVM's JIT.
        arrays = compute_tick_signals(arrays, missing_policy)
        angle_bits = (~np.isnan(arrays[name]) * 2**i for i, name in enumerate(ANGLES))
        return arrays | {"_angles": sum(angle_bits)}

    def measure_raw(
        ticks: pa.RecordBatch, starts: np.ndarray
    ) -> list[pa.Array | np.ndarray]:
        with np.errstate(all="ignore"):
            arrays = extract_signals(ticks)
            signals = {name: arrays[source] for name, source in sources.items()}
            for name in jerk_sources.keys() & signals.keys():
                abs_jerk = abs(np.diff(signals[name], prepend=np.nan) * sampling_hz)
                signals[name] = np.where(
                    missing_policy.keeps(abs_jerk), abs_jerk, np.nan
                )
            values = compute_window_statistics(
                signals, starts, shape.size, list(features.values())
            )
        angle_masks = arrays["_angles"][starts[:, None] + np.arange(shape.size)]
        values.append(np.bitwise_or.reduce(angle_masks, axis=1) == all_angles_mask)
        if not is_spectral:
            return values
        gyro_mag = pack_ticks(ticks.select(["gyro_up_mag"]), starts, shape.size)
        gyro_mag = pa.ListArray.from_arrays(gyro_mag.offsets, gyro_mag.values.field(0))
        return [*values, power_of(gyro_mag)]

    fields = READINGS
    schema = f"{double_columns_ddl(features)}, _is_oriented boolean"
    spectrum_exprs = ()
    if is_spectral:
        # These recipes use few signals, so shuffle only those and a bitmask of the non-null angles.
        mask_expr = " + ".join(
            f"IF({name} IS NULL, 0, {2**i})" for i, name in enumerate(ANGLES)
        )
        samples = reduce(
            with_expressions,
            (_signal_exprs(missing_policy), {"_angles": mask_expr}),
            samples,
        )
        fields = [*sources.values(), "gyro_up_mag", "_angles"]
        schema = f"{schema}, power array<double>"
        spectrum_exprs = (f"{shape.size} tick_count", "power")
    df = measure_windows(samples, shape, timeline, fields, measure_raw, schema)
    final_exprs = {
        name: spec.finished(name, "_is_oriented", missing_policy)
        for name, spec in features.items()
    }
    df = with_expressions(df, final_exprs)
    passthrough_cols = (
        name for name in df.columns if name not in ("_is_oriented", "power")
    )
    return df.selectExpr(*map(identifier, passthrough_cols), *spectrum_exprs)


def packed_features(
    windows: DataFrame, recipe: FeatureSet, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replace `ticks` with feature columns for packed windows of any length.

    The remaining columns must uniquely identify each window. Windows without ticks are dropped.
    """
    if recipe.prefilter:
        measure_udf = F.arrow_udf(
            _make_filter_and_measure(recipe, settings), _MEASURED_SCHEMA
        )
        df = windows.filter(f"{TICK_COUNT} > 0").withColumn(
            "_measured", measure_udf("ticks")
        )
        return _extract_filtered_features(df, recipe, settings)
    passthrough_cols = [name for name in windows.columns if name != "ticks"]
    if recipe.is_spectral:
        spectra = with_spectrum(windows, recipe.gaps)
        windows = with_spectral_features(spectra, settings.sampling_hz, recipe.gaps)
        passthrough_cols += [
            name for name in recipe.features if name not in recipe.aggregates
        ]

    keys = list(map(identifier, passthrough_cols))
    lag_exprs = {
        f"_previous_{sensor}": magnitude(f"_earlier.acc_{sensor}", recipe.gaps)
        for sensor in SENSORS
    }
    ticks = _explode_with_previous_tick(windows, keys).selectExpr(
        *keys,
        "tick_no",
        *(f"_tick.{name}" for name in READINGS),
        *alias_expressions(lag_exprs),
    )
    signals = with_expressions(ticks, _signal_exprs(recipe.gaps))
    signals = with_expressions(signals, _jerk_exprs(recipe.gaps, settings))
    return _move_features_last(
        signals.groupBy(*keys).agg(*columns(recipe.aggregates)), recipe
    )


def _make_filter_and_measure(
    recipe: FeatureSet, settings: Settings
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that filters packed windows and computes their statistics.

    Doing both in one step avoids sending the filtered channels back to the JVM.
    """
    filters = recipe.prefilter(settings)
    features = recipe.statistics
    sampling_hz = settings.sampling_hz
    is_spectral = recipe.is_spectral

    def filter_and_measure(windows: pa.Array) -> pa.Array:
        lengths = list_lengths(windows)
        flat_ticks = windows.flatten()
        readings = {
            name: np.asarray(pc.struct_field(flat_ticks, name)) for name in ANGLES
        }
        readings |= filter_channels(windows, filters)
        values = np.empty((len(windows), len(features)))
        for window_indices, tick_indices in group_by_length(lengths, shortest=1):
            group_readings = {
                name: reading[tick_indices] for name, reading in readings.items()
            }
            values[window_indices] = compute_features(
                group_readings, list(features.values()), sampling_hz
            )
        gyro_mag = np.linalg.norm(
            [readings[axis] for axis in axis_columns("gyro_up")], axis=0
        )
        if not is_spectral:
            lengths = np.zeros_like(lengths)
            gyro_mag = gyro_mag[:0]
        gyro_mag = pa.StructArray.from_arrays([gyro_mag], ["gyro_up_mag"])
        ticks = pa.ListArray.from_arrays(lengths_to_offsets(lengths), gyro_mag)
        return pa.StructArray.from_arrays([list(values), ticks], ["values", "ticks"])

    return filter_and_measure


def _extract_filtered_features(
    windows: DataFrame, recipe: FeatureSet, settings: Settings
) -> DataFrame:
    """Extract feature columns from the `_measured` struct (see `_make_filter_and_measure`)."""
    indexed_names = enumerate(recipe.statistics)
    feature_exprs = {
        name: nan_as_null(f"_measured.values[{i}]") for i, name in indexed_names
    }
    df = with_expressions(windows, feature_exprs | {"ticks": "_measured.ticks"})
    if recipe.is_spectral:
        df = with_spectral_features(
            with_spectrum(df), settings.sampling_hz, recipe.gaps
        )
    passthrough_cols = (
        name for name in windows.columns if name not in ("ticks", "_measured")
    )
    return df.select(*passthrough_cols, *recipe.features)


def jerk_steps(windows: DataFrame, key: str, sampling_hz: float) -> DataFrame:
    """Compute the signed jerk of both sensors between consecutive ticks of packed windows.

    A window with fewer than two ticks yields a single row with zero jerk.
    """

    def build_jerk_expr(sensor: str) -> str:
        current, previous = (
            magnitude(f"{tick}.acc_{sensor}") for tick in ("_tick", "_earlier")
        )
        return f"IF(moves, {jerk(current, previous, sampling_hz)}, 0D) AS jerk_{sensor}"

    flagged_df = windows.selectExpr(key, "ticks", f"{TICK_COUNT} >= 2 AS moves")
    return (
        _explode_with_previous_tick(flagged_df, [key, "moves"], "posexplode_outer")
        .filter("tick_no > 0 OR NOT moves")
        .selectExpr(
            key, "IF(moves, tick_no - 1, 0) AS step_no", *map(build_jerk_expr, SENSORS)
        )
    )


def features_as_map(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the feature columns with a single `features` map from name to value."""
    columns_sql = ", ".join(map(identifier, features))
    return df.selectExpr(
        f"* EXCEPT ({columns_sql})",
        f"map_from_arrays({array_literal(features)}, array({columns_sql})) AS features",
    )


def _add_missing_readings(samples: DataFrame, recipe: FeatureSet) -> DataFrame:
    require_columns(
        samples, (name for name in READINGS if name not in recipe.optional_readings)
    )
    existing_cols = set(samples.columns)
    default_exprs = {
        name: sql
        for name, sql in recipe.optional_readings.items()
        if name not in existing_cols
    }
    return with_expressions(samples, default_exprs) if default_exprs else samples


def _signal_exprs(missing_policy: MissingValuePolicy) -> dict[str, str]:
    return {name: missing_policy.value(name) for name in READINGS} | derived_signals(
        missing_policy
    )


def _jerk_exprs(
    missing_policy: MissingValuePolicy, settings: Settings
) -> dict[str, str]:
    signed_jerks = {
        sensor: jerk(f"acc_{sensor}_mag", f"_previous_{sensor}", settings.sampling_hz)
        for sensor in SENSORS
    }
    return {
        f"jerk_{sensor}": missing_policy.value(f"abs({expr})")
        for sensor, expr in signed_jerks.items()
    }


def _explode_with_previous_tick(
    windows: DataFrame, keys: Sequence[str], generator: str = "posexplode"
) -> DataFrame:
    """Explode to one row per tick with `tick_no`, `_tick` and the previous tick as `_earlier`.

    For the first tick of a window, `_earlier` is the tick itself.
    """
    lag_expr = "slice(array_prepend(ticks, get(ticks, 0)), 1, size(ticks))"
    return (
        windows.selectExpr(*keys, "ticks", f"{lag_expr} AS earlier")
        .selectExpr(
            *keys, f"{generator}(arrays_zip(ticks, earlier)) AS (tick_no, pair)"
        )
        .selectExpr(*keys, "tick_no", "pair.ticks AS _tick", "pair.earlier AS _earlier")
    )


def _move_features_last(df: DataFrame, recipe: FeatureSet) -> DataFrame:
    columns_sql = ", ".join(recipe.features)
    return df.selectExpr(f"* EXCEPT ({columns_sql})", *recipe.features)
