"""Power spectra. Only the FFT runs in Python; spectral features are computed in Spark SQL."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from kinemill.functions.numbers import zero_filled
from kinemill.functions.ragged import group_by_length, list_lengths, lengths_to_offsets

MIN_TICKS = 4
# The tremor bands, and the frequency below which power counts as drift, in Hz.
LOWER_BAND = (4.0, 8.0)
UPPER_BAND = (8.0, 12.0)
DRIFT_CUTOFF_HZ = 0.5
# Raw or normalized power up to POWER_EPSILON counts as 0. RATIO_EPSILON avoids division by zero.
POWER_EPSILON = 1e-12
RATIO_EPSILON = 1e-9


def power_of(signals: pa.Array) -> pa.Array:
    """Compute the squared magnitude of each demeaned signal's unscaled DFT, for bins 0 to N // 2.

    Signals shorter than four ticks have no bins. Signals with missing values have NaN power.
    """
    lengths = list_lengths(signals)
    values = signals.flatten().to_numpy(zero_copy_only=False)
    offsets = lengths_to_offsets(np.where(lengths >= MIN_TICKS, lengths // 2 + 1, 0))
    power = np.zeros(offsets[-1])
    with np.errstate(invalid="ignore", over="ignore"):
        for signal_indices, value_indices in group_by_length(lengths, MIN_TICKS):
            matrix = values[value_indices]
            bins = np.fft.rfft(matrix - matrix.mean(axis=1, keepdims=True))[:, 1:]
            output_indices = (
                offsets[signal_indices, None] + 1 + np.arange(bins.shape[1])
            )
            power[output_indices] = bins.real**2 + bins.imag**2
    return pa.ListArray.from_arrays(offsets, power)


one_sided_power = F.arrow_udf(power_of, ArrayType(DoubleType()))


def total(power: str) -> str:
    """Sum an array of power values."""
    return f"aggregate({power}, 0D, (so_far, bin) -> so_far + bin)"


def band_energy(
    power: str, n_ticks: str, band: tuple[float, float], sampling_hz: float
) -> str:
    """Sum the power in a frequency band (bounds inclusive) for a signal of length `n_ticks`."""
    low, high = (f"{float(hz)}D * {n_ticks} / {float(sampling_hz)}D" for hz in band)
    first_bin = f"int(ceil({low}))"
    last_bin = f"int(floor({high}))"
    return total(
        f"slice({power}, {first_bin} + 1, greatest({last_bin} - {first_bin} + 1, 0))"
    )


def upper_band_ratio(
    power: str, n_ticks: str, max_hz: float, sampling_hz: float
) -> str:
    """Compute the upper tremor band's share of the power between the drift cutoff and `max_hz`."""
    band_power = band_energy(power, n_ticks, UPPER_BAND, sampling_hz)
    total_power = band_energy(power, n_ticks, (DRIFT_CUTOFF_HZ, max_hz), sampling_hz)
    return f"{band_power} / ({total_power} + {RATIO_EPSILON})"


def spectral_entropy(power: str, total_power: str) -> str:
    """Compute normalized spectral entropy, from 0 (pure tone or no signal) to 1 (flat spectrum)."""
    probs = f"transform({power}, bin -> bin / {total_power})"
    entropy = (
        f"aggregate({probs}, 0D, (h, p) -> IF(p > {POWER_EPSILON}, h - p * ln(p), h))"
    )
    return f"IF({zero_filled(total_power)} > {POWER_EPSILON}, {entropy} / ln(size({power})), 0D)"
