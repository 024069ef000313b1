"""Settings for all jobs. Models are stored with the settings they were trained with."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class WindowShape:
    """A sliding window of `size` consecutive rows that advances by `stride` rows."""

    size: int
    stride: int

    def __post_init__(self) -> None:
        if not 1 <= self.stride <= self.size:
            raise ValueError(f"A window needs 1 <= stride <= size, got {self}")

    @classmethod
    def lasting(
        cls,
        seconds: float,
        overlap: float,
        sampling_hz: float,
        to_rows: Callable[[float], int] = round,
    ) -> WindowShape:
        """Create a window shape from a nominal duration; `to_rows` rounds fractional row counts."""
        if not 0 <= overlap < 1:
            raise ValueError(f"Overlap must be at least 0 and below 1, got {overlap}")
        size = to_rows(seconds * sampling_hz)
        return cls(size, to_rows(size * (1 - overlap)) or 1)


@dataclass(frozen=True)
class Settings:
    """Tunable parameters for windows, filters and models."""

    # Nominal sampling rate. Data is not resampled: windows are row-based.
    sampling_hz: float = 50.0
    posture_seconds: float = 1.5
    posture_overlap: float = 0.5
    degradation_seconds: float = 4.0
    degradation_overlap: float = 0.5

    filter_order: int = 4
    acc_lowpass_hz: float = 12.0
    gyro_lowpass_hz: float = 15.0
    highpass_hz: float = 0.5

    seed: int = 42
    # Minority classes are oversampled to this many windows. Noise is in standard deviations.
    class_target: int = 300
    noise_scale: float = 0.03
    # The forest sizes on the validation curve. The saved model uses the largest.
    tree_counts: tuple[int, ...] = (10, 25, 50, 100, 200)
    max_depth: int = 12
    min_leaf_rows: int = 2
    # If set, the forest is fitted to a seeded sample of at most this many windows per class.
    # Every window is still evaluated and scored.
    max_class_rows: int | None = None
    # Number of cross-validation folds, grouped by subject.
    fold_count: int = 5

    # Windows are flagged above this squared Mahalanobis distance from the baseline.
    anomaly_threshold: float = 12.0
    # Calibration picks the lowest threshold that flags at most this fraction of baseline windows.
    false_alarm_share: float = 0.05
    # Minimum number of windows for a per-subject baseline, after excluding the held-out fraction.
    min_personal_windows: int = 10
    held_out_fresh_share: float = 0.15

    def __post_init__(self) -> None:
        object.__setattr__(self, "tree_counts", tuple(sorted(set(self.tree_counts))))
        for name in ("sampling_hz", "filter_order", "max_depth", "min_leaf_rows"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive, got {getattr(self, name)}")
        if not self.tree_counts or self.tree_counts[0] < 1:
            raise ValueError(
                f"tree_counts must hold positive numbers, got {self.tree_counts}"
            )
        if self.max_class_rows is not None and self.max_class_rows < max(
            self.class_target, 1
        ):
            raise ValueError(
                f"max_class_rows must reach class_target, got {self.max_class_rows}"
            )
        if self.fold_count < 2:
            raise ValueError(f"fold_count must be at least 2, got {self.fold_count}")
        for name in ("false_alarm_share", "held_out_fresh_share"):
            if not 0 <= getattr(self, name) < 1:
                raise ValueError(f"{name} must be in [0, 1), got {getattr(self, name)}")

    def posture_window(self, to_rows: Callable[[float], int] = round) -> WindowShape:
        """Return the shape of the short windows used for posture classification."""
        return WindowShape.lasting(
            self.posture_seconds, self.posture_overlap, self.sampling_hz, to_rows
        )

    def degradation_window(
        self, to_rows: Callable[[float], int] = round
    ) -> WindowShape:
        """Return the shape of the long windows used for spectra and degradation scores."""
        return WindowShape.lasting(
            self.degradation_seconds,
            self.degradation_overlap,
            self.sampling_hz,
            to_rows,
        )


DEFAULTS = Settings()
