"""Power spectra of upper-back rotation, used to detect tremor.

A *spectra* table has one row per window, with `power` (an array of bins) and `tick_count`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinemill.functions import spectrum
from kinemill.functions.numbers import FILL_MISSING, MissingValuePolicy
from kinemill.functions.signals import magnitude
from kinemill.functions.sql import alias_expressions, columns, with_expressions
from kinemill.operators.windows import TICK_COUNT, cut_windows
from kinemill.schema import WINDOW_KEY
from kinemill.settings import DEFAULTS, Settings

# Highest frequency included in reported spectra.
MAX_FREQ_HZ = 15.0
SPECTRUM_METADATA = (
    *WINDOW_KEY,
    "subject_id",
    "label",
    "session_phase",
    "motion_phase",
    "motion_phase_purity",
    "window_start_ms",
)


def with_spectrum(
    windows: DataFrame, missing_policy: MissingValuePolicy = FILL_MISSING
) -> DataFrame:
    """Add `tick_count` and `power` to windows packed with the upper gyro's axes or magnitude."""
    if "gyro_up_mag" in windows.schema["ticks"].dataType.elementType.names:
        signal = "ticks.gyro_up_mag"
    else:
        signal = (
            f"transform(ticks, tick -> {magnitude('tick.gyro_up', missing_policy)})"
        )
    return windows.withColumns(
        {
            "tick_count": F.expr(TICK_COUNT),
            "power": spectrum.one_sided_power(F.expr(signal)),
        }
    )


def window_spectra(samples: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the spectrum of each degradation window, keeping its metadata."""
    with_magnitude = with_expressions(samples, {"gyro_up_mag": magnitude("gyro_up")})
    windows = cut_windows(with_magnitude, settings.degradation_window()).pack(
        ["gyro_up_mag"]
    )
    return with_spectrum(windows).drop("ticks")


def _band_energies(sampling_hz: float) -> dict[str, str]:
    bands = {
        "fft_energy_4_8": spectrum.LOWER_BAND,
        "fft_energy_8_12": spectrum.UPPER_BAND,
    }
    return {
        name: spectrum.band_energy("power", "tick_count", band, sampling_hz)
        for name, band in bands.items()
    }


def with_spectral_features(
    spectra: DataFrame,
    sampling_hz: float,
    missing_policy: MissingValuePolicy = FILL_MISSING,
) -> DataFrame:
    """Add both tremor-band energies, the upper-band power ratio and the spectral entropy."""
    ratio = spectrum.upper_band_ratio(
        "power", "tick_count", sampling_hz / 2 - 1, sampling_hz
    )
    feature_exprs = _band_energies(sampling_hz) | {"fft_band_ratio_8_12": ratio}
    features = with_expressions(
        spectra, feature_exprs | {"_total": spectrum.total("power")}
    )
    output_exprs = {name: missing_policy.result(name) for name in feature_exprs}
    output_exprs["spectral_entropy"] = spectrum.spectral_entropy("power", "_total")
    return with_expressions(features, output_exprs).drop("_total")


def spectrum_bins(
    spectra: DataFrame, sampling_hz: float, max_freq_hz: float = MAX_FREQ_HZ
) -> DataFrame:
    """Return one row per window and bin up to `max_freq_hz`, with `bin_no`, `freq_hz` and `power`."""
    rate = f"{float(sampling_hz)}D"
    truncated_power = (
        f"slice(power, 1, int({float(max_freq_hz)}D * tick_count / {rate}) + 1)"
    )
    bins = spectra.selectExpr(
        "* EXCEPT (power)", f"posexplode({truncated_power}) AS (bin_no, power)"
    )
    return bins.selectExpr(
        "* EXCEPT (tick_count, power)",
        f"bin_no * {rate} / tick_count AS freq_hz",
        "power",
    )


def mean_spectrum_by_phase(spectra: DataFrame, sampling_hz: float) -> DataFrame:
    """Compute the mean of ln(1 + power) for each session phase and bin."""
    return (
        spectrum_bins(spectra, sampling_hz)
        .groupBy("session_phase", "bin_no", "freq_hz")
        .agg(*columns(window_count="count(*)", mean_log_power="avg(log1p(power))"))
    )


def tremor_bands(spectra: DataFrame, sampling_hz: float) -> DataFrame:
    """Compute each window's tremor-band energies and upper-band share of power up to `MAX_FREQ_HZ`."""
    ratio = spectrum.upper_band_ratio("power", "tick_count", MAX_FREQ_HZ, sampling_hz)
    feature_exprs = _band_energies(sampling_hz) | {"fft_ratio_8_12": ratio}
    metadata_cols = [name for name in SPECTRUM_METADATA if name in spectra.columns]
    return spectra.selectExpr(*metadata_cols, *alias_expressions(feature_exprs))
