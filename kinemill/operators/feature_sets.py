"""Built-in feature sets. Each feature is defined once, as a statistic of a window's signals."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from math import floor
from typing import Protocol

from kinemill.functions.butterworth import ButterworthFilter
from kinemill.functions.numbers import (
    FILL_MISSING,
    PROPAGATE_MISSING,
    MissingValuePolicy,
)
from kinemill.functions.window_statistics import Feature
from kinemill.operators.filtering import highpass_filters, lowpass_filters
from kinemill.schema import ANGLES, CHANNELS, SENSORS, axis_columns
from kinemill.settings import Settings, WindowShape

# Sentinel used in place of a statistic for features computed from the window's spectrum.
FROM_SPECTRUM = None

_GYRO_CORRELATION = Feature("gyro_up_mag", partner="gyro_low_mag")
_NULL_ANGLES = dict.fromkeys(ANGLES, "double(NULL)")
_ORIENTATION_STATISTICS = {
    "pitch_up": ("mean",),
    "pitch_low": ("mean",),
    "spine_flexion": ("mean", "max"),
    "spine_roll_delta": ("mean", "max"),
}
ORIENTATION_FEATURES = tuple(
    f"{signal}_{stat}"
    for signal, stats in _ORIENTATION_STATISTICS.items()
    for stat in stats
)


class Recipe(Protocol):
    """The interface that model training requires of a built-in or user-defined feature recipe."""

    name: str
    features: tuple[str, ...]


@dataclass(frozen=True)
class FeatureSet:
    """A recipe for a feature table. Models store its name to look it up when scoring new windows."""

    name: str
    window: Callable[[Settings], WindowShape]
    gaps: MissingValuePolicy
    definitions: Mapping[str, Feature | None]
    # Default SQL expressions for reading columns that may be missing from a sample table.
    optional_readings: Mapping[str, str]
    prefilter: Callable[[Settings], Mapping[str, ButterworthFilter]] | None = None

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in column order."""
        return tuple(self.definitions)

    @property
    def statistics(self) -> dict[str, Feature]:
        """The non-spectral feature definitions."""
        return {
            name: feature
            for name, feature in self.definitions.items()
            if feature is not FROM_SPECTRUM
        }

    @property
    def aggregates(self) -> dict[str, str]:
        """The SQL aggregate expression for each feature in `statistics`."""
        return {
            name: feature.aggregate(self.gaps)
            for name, feature in self.statistics.items()
        }

    @property
    def is_spectral(self) -> bool:
        """Whether any feature needs the window's spectrum."""
        return FROM_SPECTRUM in self.definitions.values()


def _define_features(
    stats_by_signal: Mapping[str, tuple[str, ...]], **options: bool
) -> dict[str, Feature]:
    return {
        f"{signal}_{stat}": Feature(signal, stat, **options)
        for signal, stats in stats_by_signal.items()
        for stat in stats
    }


def _define_posture_features(needs_orientation: bool) -> dict[str, Feature]:
    features = _define_features(dict.fromkeys(CHANNELS, ("mean", "std", "min", "max")))
    for sensor in SENSORS:
        intensity_stats = {
            f"acc_{sensor}_mag": ("mean", "std"),
            f"jerk_{sensor}": ("max", "mean"),
            f"gyro_{sensor}_mag": ("mean", "std"),
        }
        features |= _define_features(intensity_stats)
        features[f"gyro_{sensor}_energy"] = Feature(f"gyro_{sensor}_mag", "energy")
    features |= _define_features({"twist_rate_proxy": ("mean", "max", "energy")})
    features |= _define_features(
        _ORIENTATION_STATISTICS, needs_orientation=needs_orientation
    )
    return features | {"upper_lower_gyro_corr": _GYRO_CORRELATION}


POSTURE = FeatureSet(
    name="posture",
    window=Settings.posture_window,
    gaps=FILL_MISSING,
    definitions=_define_posture_features(needs_orientation=True),
    optional_readings=_NULL_ANGLES,
)
POSTURE_FILTERED = replace(POSTURE, name="posture_filtered", prefilter=lowpass_filters)
POSTURE_LEAN = FeatureSet(
    name="posture_lean",
    window=partial(Settings.posture_window, to_rows=floor),
    gaps=PROPAGATE_MISSING,
    definitions=_define_posture_features(needs_orientation=False),
    optional_readings=_NULL_ANGLES,
)

_trunk_feature = partial(Feature, needs_orientation=True, stand_in=0.0)
DEGRADATION = FeatureSet(
    name="degradation",
    window=Settings.degradation_window,
    gaps=FILL_MISSING,
    definitions={
        "gyro_up_var": Feature("gyro_up_mag", "var"),
        "gyro_low_var": Feature("gyro_low_mag", "var"),
        "gyro_up_rms": Feature("gyro_up_mag", "rms"),
        "gyro_low_rms": Feature("gyro_low_mag", "rms"),
        "jerk_up_mean_abs": Feature("jerk_up", "mean"),
        "jerk_low_mean_abs": Feature("jerk_low", "mean"),
        "spine_flexion_std": _trunk_feature("spine_flexion", "std"),
        "spine_flexion_max": _trunk_feature("spine_flexion", "max"),
        "roll_delta_std": _trunk_feature("spine_roll_delta", "std"),
        "twist_rate_proxy_energy": Feature("twist_rate_proxy", "energy"),
        "spectral_entropy": FROM_SPECTRUM,
        "upper_lower_gyro_corr": _GYRO_CORRELATION,
        "fft_energy_4_8": FROM_SPECTRUM,
        "fft_energy_8_12": FROM_SPECTRUM,
        "fft_band_ratio_8_12": FROM_SPECTRUM,
    },
    optional_readings=_NULL_ANGLES,
)
DEGRADATION_FILTERED = replace(
    DEGRADATION, name="degradation_filtered", prefilter=highpass_filters
)

VIBRATION = FeatureSet(
    name="vibration",
    window=partial(Settings.degradation_window, to_rows=floor),
    gaps=PROPAGATE_MISSING,
    definitions={
        "gyro_up_var": Feature("gyro_up_mag", "var"),
        "gyro_up_rms": Feature("gyro_up_mag", "rms"),
        "acc_up_var": Feature("acc_up_mag", "var"),
        "jerk_up_mean_abs": Feature("jerk_up", "mean"),
        "fft_energy_4_8": FROM_SPECTRUM,
        "fft_energy_8_12": FROM_SPECTRUM,
        "fft_band_ratio_8_12": FROM_SPECTRUM,
        "spectral_entropy": FROM_SPECTRUM,
        "upper_lower_gyro_corr": _GYRO_CORRELATION,
    },
    optional_readings=_NULL_ANGLES
    | dict.fromkeys(axis_columns("acc_low") + axis_columns("gyro_low"), "0D"),
)

FEATURE_SETS = {
    recipe.name: recipe
    for recipe in (
        POSTURE,
        POSTURE_FILTERED,
        POSTURE_LEAN,
        DEGRADATION,
        DEGRADATION_FILTERED,
        VIBRATION,
    )
}


def get_feature_set(name: str) -> FeatureSet:
    """Look up a built-in feature set by the name stored with a model."""
    if name not in FEATURE_SETS:
        raise ValueError(
            f"The features {name!r} are a user's own; give the model a table of them"
        )
    return FEATURE_SETS[name]
