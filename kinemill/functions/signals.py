"""SQL expressions for biomechanical signals derived from each tick's sensor readings."""

from kinemill.functions.numbers import FILL_MISSING, MissingValuePolicy
from kinemill.schema import SENSORS, axis_columns

# Differences between the upper-back and lower-back sensors. Angles are not wrapped.
DIFFERENCE_SIGNALS = {
    "twist_rate_proxy": ("gyro_up_z", "gyro_low_z"),
    "spine_flexion": ("pitch_up", "pitch_low"),
    "spine_roll_delta": ("roll_up", "roll_low"),
}


def magnitude(triad: str, policy: MissingValuePolicy = FILL_MISSING) -> str:
    """Compute the Euclidean norm of a triad, such as `acc_up` or, in a struct, `tick.acc_up`."""
    squares = (f"{value} * {value}" for value in map(policy.axis, axis_columns(triad)))
    return f"sqrt({' + '.join(squares)})"


def jerk(current: str, previous: str, sampling_hz: float) -> str:
    """Compute the signed rate of change in acceleration magnitude between adjacent ticks."""
    return f"({current} - {previous}) * {float(sampling_hz)}D"


def derived_signals(policy: MissingValuePolicy = FILL_MISSING) -> dict[str, str]:
    """Return SQL for the four magnitudes, trunk twist rate, and forward and lateral flexion."""
    triads = (f"{kind}_{sensor}" for kind in ("acc", "gyro") for sensor in SENSORS)
    signals = {f"{triad}_mag": magnitude(triad, policy) for triad in triads}
    for name, (upper, lower) in DIFFERENCE_SIGNALS.items():
        signals[name] = policy.value(f"abs({upper} - {lower})")
    return signals
