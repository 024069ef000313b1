"""Zero-phase Butterworth filtering of packed windows, a recurrence that SQL can't express."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kinemill.functions.ragged import group_by_length, list_lengths, lengths_to_offsets
from kinemill.schema import double_columns_ddl


@dataclass(frozen=True)
class ButterworthFilter:
    """A digital filter. A cutoff outside (0, half the sampling rate) switches it off."""

    cutoff_hz: float
    sampling_hz: float
    order: int
    highpass: bool = False

    def coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        """Numerator and denominator, by the pre-warped bilinear transform."""
        angles = np.pi * (2 * np.arange(self.order) + self.order + 1) / (2 * self.order)
        poles = np.tan(np.pi * self.cutoff_hz / self.sampling_hz) * np.exp(1j * angles)
        denominator = np.poly((1 + poles) / (1 - poles)).real
        passed = -1.0 if self.highpass else 1.0
        numerator = np.poly(np.full(self.order, -passed))
        gain = np.polyval(numerator, passed) / np.polyval(denominator, passed)
        return numerator / gain, denominator

    def both_ways(self, signals: np.ndarray) -> np.ndarray:
        """Filter each row forwards, then backwards, which cancels the delay.

        Both ends are extended by their odd reflection first. Rows too short for that pass
        through unchanged.
        """
        margin = 3 * (self.order + 1)
        if signals.shape[1] <= margin or not 0 < self.cutoff_hz < self.sampling_hz / 2:
            return signals
        extended = np.pad(
            signals.T, ((margin, margin), (0, 0)), "reflect", reflect_type="odd"
        )
        forwards = self._sweep(np.ascontiguousarray(extended))
        return self._sweep(forwards[::-1])[::-1][margin:-margin].T

    def _sweep(self, ticks: np.ndarray) -> np.ndarray:
        """Filter each column as if its first value had always been the input.

        The filter is linear, so that is the response from rest to the departure from the first
        value, plus the settled response to that value.
        """
        numerator, denominator = self.coefficients()
        departure = ticks - ticks[0]
        output = np.zeros((len(ticks) + self.order, ticks.shape[1]))
        for delay, weight in enumerate(numerator):
            output[delay : delay + len(ticks)] += weight * departure
        feedback = denominator[1:, None]
        for tick in range(len(ticks)):
            output[tick + 1 : tick + 1 + self.order] -= feedback * output[tick]
        return output[: len(ticks)] + (0.0 if self.highpass else ticks[0])


def apply_tick_filters(
    ticks: str,
    filters: Mapping[str, ButterworthFilter],
    untouched: tuple[str, ...] = (),
) -> Column:
    """An array of tick structs with each channel in `filters` filtered, its gaps as zeros.

    The fields named in `untouched` are copied; all others are dropped.
    """
    fields = [*filters, *untouched]

    @F.arrow_udf(f"array<struct<{double_columns_ddl(fields)}>>")
    def zero_phase(windows: pa.Array) -> pa.Array:
        flat = windows.flatten()
        arrays = dict(zip(flat.type.names, flat.flatten())) | filter_channels(
            windows, filters
        )
        structs = pa.StructArray.from_arrays([arrays[name] for name in fields], fields)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list_lengths(windows)), structs
        )

    return zero_phase(ticks)


def filter_channels(
    windows: pa.Array, filters: Mapping[str, ButterworthFilter]
) -> dict[str, np.ndarray]:
    """Each channel in `filters`, filtered window by window, over the flattened ticks of a batch."""
    lengths = list_lengths(windows)
    flat = windows.flatten()
    arrays = dict(zip(flat.type.names, flat.flatten()))
    filtered = {}
    for design in set(filters.values()):
        channels = [channel for channel in filters if filters[channel] == design]
        values = np.stack(
            [arrays[name].to_numpy(zero_copy_only=False) for name in channels]
        )
        values[~np.isfinite(values)] = 0.0
        for _, cells in group_by_length(lengths, shortest=1):
            signals = values[:, cells].reshape(-1, cells.shape[1])
            values[:, cells] = design.both_ways(signals).reshape(-1, *cells.shape)
        filtered.update(zip(channels, values))
    return filtered
