"""Apply Butterworth filters to each packed window's channels independently. Angles are unchanged."""

from pyspark.sql import DataFrame

from kinemill.functions.butterworth import ButterworthFilter, apply_tick_filters
from kinemill.schema import ANGLES, CHANNELS
from kinemill.settings import DEFAULTS, Settings


def lowpass_filters(settings: Settings) -> dict[str, ButterworthFilter]:
    """Return the low-pass filter for each channel."""
    cutoffs = {"acc": settings.acc_lowpass_hz, "gyro": settings.gyro_lowpass_hz}
    return {
        name: ButterworthFilter(
            cutoffs[name.split("_")[0]], settings.sampling_hz, settings.filter_order
        )
        for name in CHANNELS
    }


def highpass_filters(settings: Settings) -> dict[str, ButterworthFilter]:
    """Return the high-pass filter for each channel."""
    highpass_filter = ButterworthFilter(
        settings.highpass_hz, settings.sampling_hz, settings.filter_order, highpass=True
    )
    return dict.fromkeys(CHANNELS, highpass_filter)


def lowpass(windows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Apply the low-pass filters to suppress sensor noise."""
    return windows.withColumn(
        "ticks", apply_tick_filters("ticks", lowpass_filters(settings), ANGLES)
    )


def highpass(windows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Apply the high-pass filters to remove gravity and slow drift."""
    return windows.withColumn(
        "ticks", apply_tick_filters("ticks", highpass_filters(settings), ANGLES)
    )


def apply_both_filters(
    windows: DataFrame, key: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per window, channel and tick with its `lowpassed` and `highpassed` values."""
    channel_structs = ", ".join(
        f"struct('{name}' AS channel, tick.low.{name} AS lowpassed, tick.high.{name} AS highpassed)"
        for name in CHANNELS
    )
    return (
        windows.select(
            key,
            apply_tick_filters("ticks", lowpass_filters(settings)).alias("low"),
            apply_tick_filters("ticks", highpass_filters(settings)).alias("high"),
        )
        .selectExpr(key, "posexplode(arrays_zip(low, high)) AS (tick_no, tick)")
        .selectExpr(key, "tick_no", f"inline(array({channel_structs}))")
        .select(key, "channel", "tick_no", "lowpassed", "highpassed")
    )
