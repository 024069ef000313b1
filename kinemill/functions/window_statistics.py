"""Statistical features over a window's signals, with SQL and NumPy implementations.

SQL is the default. NumPy is used for windows already in a Python worker for filtering or an FFT:
Spark loses partitioning information there, so aggregating in SQL would require another shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from kinemill.functions.numbers import (
    MIN_STD,
    MIN_CORRELATION_ROWS,
    MissingValuePolicy,
    correlation,
    nan_as_null,
)
from kinemill.functions.signals import DIFFERENCE_SIGNALS
from kinemill.functions.sql import literal
from kinemill.schema import ANGLES, SENSORS, TRIADS, axis_columns

# Aggregate that is true if every angle has at least one non-null value in the window.
HAS_ORIENTATION = " AND ".join(f"count({angle}) > 0" for angle in ANGLES)

_STATISTICS = {
    "mean": lambda signal: signal.mean(axis=1),
    "std": lambda signal: signal.std(axis=1),
    "min": lambda signal: signal.min(axis=1),
    "max": lambda signal: signal.max(axis=1),
    "var": lambda signal: signal.var(axis=1),
    "rms": lambda signal: (signal * signal).mean(axis=1) ** 0.5,
    "energy": lambda signal: (signal * signal).mean(axis=1),
}


@dataclass(frozen=True)
class Feature:
    """A statistic of one signal, or its correlation with `partner` if that is set."""

    signal: str
    statistic: str | None = None
    partner: str | None = None
    # If true, the feature falls back to `stand_in` when any angle is missing for the whole window.
    needs_orientation: bool = False
    stand_in: float | None = None

    def aggregate(self, policy: MissingValuePolicy) -> str:
        """Build the SQL aggregate that computes this feature over a window's ticks."""
        # Exclude jerk at the first tick, since it depends on a reading outside the window.
        is_jerk = self.signal.startswith("jerk_")
        signal = f"IF(tick_no > 0, {self.signal}, NULL)" if is_jerk else self.signal
        if self.partner:
            return correlation(signal, self.partner)
        return self._if_oriented(
            HAS_ORIENTATION, policy.statistic(self.statistic, signal)
        )

    def finished(
        self, value: str, has_orientation: str, policy: MissingValuePolicy
    ) -> str:
        """Build the SQL that finalizes this feature's value from `compute_window_statistics`."""
        if self.partner:
            return nan_as_null(value)
        return self._if_oriented(has_orientation, policy.result(value))

    def _if_oriented(self, has_orientation: str, value: str) -> str:
        fallback = "NULL" if self.stand_in is None else literal(self.stand_in)
        return (
            f"IF({has_orientation}, {value}, {fallback})"
            if self.needs_orientation
            else value
        )


def compute_tick_signals(
    readings: Mapping[str, np.ndarray], policy: MissingValuePolicy
) -> dict[str, np.ndarray]:
    """Return the readings and their `derived_signals`, matching SQL exactly. NaN represents null."""

    def fill_invalid(values: np.ndarray, fill_value: float = np.nan) -> np.ndarray:
        return np.where(policy.keeps(values), values, fill_value)

    signals = {name: fill_invalid(values) for name, values in readings.items()}
    for triad in TRIADS:
        x, y, z = (
            fill_invalid(readings[axis], policy.missing_axis)
            for axis in axis_columns(triad)
        )
        signals[f"{triad}_mag"] = np.sqrt(x * x + y * y + z * z)
    for name, (upper, lower) in DIFFERENCE_SIGNALS.items():
        signals[name] = fill_invalid(abs(readings[upper] - readings[lower]))
    return signals


def compute_window_statistics(
    signals: Mapping[str, np.ndarray],
    starts: np.ndarray,
    window_size: int,
    features: Sequence[Feature],
) -> list[np.ndarray]:
    """Compute each feature over `window_size` values from each start, skipping NaN (null).

    Uses Welford's algorithm like the SQL aggregates, vectorized across windows one tick at a time.
    Both implementations therefore give identical results, with exactly 0 variance for a constant
    signal.
    """
    names = list(signals)
    matrix = np.stack(list(signals.values()), axis=1)
    pairs = [
        (names.index(feature.signal), names.index(feature.partner))
        for feature in features
        if feature.partner
    ]
    left, right = np.array(pairs, int).reshape(-1, 2).T
    count, total, sum_squares, mean, m2 = np.zeros((5, len(starts), len(names)))
    minimum, maximum = np.full((2, *count.shape), np.nan)
    comoment, finite_pairs = np.zeros((2, len(starts), len(pairs)))
    for tick in range(window_size):
        values = matrix[starts + tick]
        if tick == 0:
            values[:, [name.startswith("jerk_") for name in names]] = np.nan
        is_present = ~np.isnan(values)
        filled = np.where(is_present, values, 0)
        delta = np.where(is_present, values - mean, 0)
        count += is_present
        total += filled
        sum_squares += filled * filled
        mean += (mean_update := delta / np.maximum(count, 1))
        m2 += delta * (delta - mean_update)
        minimum = np.fmin(minimum, values)
        maximum = np.fmax(maximum, values)
        comoment += delta[:, left] * (values[:, right] - mean[:, right])
        finite_pairs += np.isfinite(values[:, left] + values[:, right])

    stats = {"mean": total / count, "var": m2 / count, "energy": sum_squares / count}
    stats |= {"std": np.sqrt(stats["var"]), "rms": np.sqrt(stats["energy"])}
    stats |= {"min": minimum, "max": maximum}
    stds = stats["std"][:, left], stats["std"][:, right]
    pearson = np.fmax(-1, np.fmin(1, comoment / window_size / stds[0] / stds[1]))
    is_degenerate = (np.fmin(*stds) < MIN_STD) | (window_size < MIN_CORRELATION_ROWS)
    correlations = iter(
        np.where(
            is_degenerate, 0, np.where(finite_pairs == window_size, pearson, np.nan)
        ).T
    )
    return [
        (
            next(correlations)
            if feature.partner
            else stats[feature.statistic][:, names.index(feature.signal)]
        )
        for feature in features
    ]


def compute_features(
    readings: Mapping[str, np.ndarray], features: Sequence[Feature], sampling_hz: float
) -> np.ndarray:
    """Compute a (windows, features) matrix from readings of shape (windows, ticks).

    NaN represents null in the output. Only angle readings may have missing values.
    """
    has_orientation = np.all(
        [np.isfinite(readings[angle]).any(axis=1) for angle in ANGLES], axis=0
    )
    feature_matrix = np.empty((len(has_orientation), len(features)))
    with np.errstate(all="ignore"):
        signals = _prepare_signals(readings, sampling_hz)
        for column, feature in zip(feature_matrix.T, features, strict=True):
            if feature.partner:
                raw_values = _correlation(
                    signals[feature.signal], signals[feature.partner]
                )
            else:
                raw_values = _STATISTICS[feature.statistic](signals[feature.signal])
            column[:] = np.nan_to_num(np.ma.filled(raw_values, 0), posinf=0, neginf=0)
            if feature.needs_orientation:
                column[~has_orientation] = feature.stand_in
    return feature_matrix


def _prepare_signals(
    readings: Mapping[str, np.ndarray], sampling_hz: float
) -> dict[str, np.ndarray]:
    signals = dict(readings)
    for triad in TRIADS:
        signals[f"{triad}_mag"] = np.sqrt(
            sum(readings[axis] ** 2 for axis in axis_columns(triad))
        )
    for sensor in SENSORS:
        deltas = np.diff(signals[f"acc_{sensor}_mag"], prepend=np.nan)
        signals[f"jerk_{sensor}"] = abs(deltas) * sampling_hz
    for name, (upper, lower) in DIFFERENCE_SIGNALS.items():
        signals[name] = abs(readings[upper] - readings[lower])
    return {name: _mask_invalid(signal) for name, signal in signals.items()}


def _mask_invalid(signal: np.ndarray) -> np.ndarray:
    return signal if np.isfinite(signal).all() else np.ma.masked_invalid(signal)


def _correlation(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    centred = [signal - signal.mean(axis=1, keepdims=True) for signal in (left, right)]
    stds = left.std(axis=1), right.std(axis=1)
    pearson = (centred[0] * centred[1]).mean(axis=1) / stds[0] / stds[1]
    is_defined = (np.minimum(*stds) >= MIN_STD) & (
        left.shape[1] >= MIN_CORRELATION_ROWS
    )
    return np.where(is_defined, pearson.clip(-1, 1), 0)
