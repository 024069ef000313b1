"""Slow, simple reference implementations of calculations that SQL can't express."""

from itertools import groupby

import numpy as np
import pyarrow as pa

from kinemill.schema import ANGLES, CHANNELS
from tests.comparing import query_duckdb, to_records

# Fourth-order Butterworth filters at 50 Hz: gain, unscaled numerator, and denominator.
LOWPASS_12_HZ = (
    0.0826726205,
    (1, 4, 6, 4, 1),
    (1, -0.1562105841, 0.4937426526, -0.0329072181, 0.0181370770),
)
LOWPASS_15_HZ = (
    0.1671792686,
    (1, 4, 6, 4, 1),
    (1, 0.7820951980, 0.6799785269, 0.1826756978, 0.0301188750),
)
HIGHPASS_HALF_HZ = (
    0.9211709935,
    (1, -4, 6, -4, 1),
    (1, -3.8358255406, 5.5208191366, -3.5335352195, 0.8485559993),
)


def reference_filtfilt(
    values: list[float | None], cutoff_hz: float, highpass: bool
) -> list[float]:
    """Apply a fourth-order zero-phase filter at 50 Hz, sample by sample, as two biquad sections."""
    x = [value if value is not None and np.isfinite(value) else 0.0 for value in values]
    if len(x) <= 15:
        return x
    left_pad = [2 * x[0] - x[j] for j in range(15, 0, -1)]
    right_pad = [2 * x[-1] - x[-1 - j] for j in range(1, 16)]
    x = left_pad + x + right_pad
    k = float(np.tan(np.pi * cutoff_hz / 50))
    b = (1, -2, 1) if highpass else (k * k, 2 * k * k, k * k)
    for _direction in range(2):
        for damping in (2 * np.cos(np.pi * np.array([1, 3]) / 8)).tolist():
            a = (1 + damping * k + k * k, 2 * k * k - 2, 1 - damping * k + k * k)
            x1 = x2 = x[0]
            y = [x[0] * sum(b) / sum(a)] * 2
            for x0 in x:
                y.append(
                    (b[0] * x0 + b[1] * x1 + b[2] * x2 - a[1] * y[-1] - a[2] * y[-2])
                    / a[0]
                )
                x1, x2 = x0, x1
            x = y[2:]
        x.reverse()
    return x[15:-15]


def reference_filtered_ticks(data_dir: str, ticks_sql: str, highpass: bool) -> pa.Table:
    """Return the window ticks, with each channel filtered separately per window."""
    keys = ("trial_id", "window_start_idx", "tick_no")
    sql = f"SELECT {', '.join(keys + CHANNELS + ANGLES)} FROM ({ticks_sql}) ORDER BY 1, 2, 3"
    table = query_duckdb(data_dir, sql)
    rows = to_records(table)
    for _, group in groupby(
        rows, key=lambda row: (row["trial_id"], row["window_start_idx"])
    ):
        window = list(group)
        for channel in CHANNELS:
            cutoff = 0.5 if highpass else 12 if channel.startswith("acc") else 15
            values = reference_filtfilt(
                [row[channel] for row in window], cutoff, highpass
            )
            for row, value in zip(window, values):
                row[channel] = value
    return pa.Table.from_pylist(rows, table.schema)


def fit_gaussian(
    baseline: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the baseline's means, scales, standardized covariance and its pseudo-inverse."""
    scales = np.where(np.ptp(baseline, axis=0) > 0, baseline.std(axis=0), 1.0)
    covariance = np.cov((baseline - baseline[0]) / scales, rowvar=False, bias=True)
    inverse = np.linalg.pinv(covariance, rcond=len(scales) * 2.2e-16)
    return baseline.mean(axis=0), scales, covariance, inverse


def squared_mahalanobis_distances(
    baseline: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return the squared Mahalanobis distance of each point from the baseline."""
    means, scales, _, inverse = fit_gaussian(baseline)
    return np.array([z @ inverse @ z for z in (points - means) / scales])
