"""Tests for power spectra and filters against known values and a scalar reference filter."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinemill.functions.butterworth import ButterworthFilter
from kinemill.functions.spectrum import one_sided_power
from kinemill.operators.feature_sets import DEGRADATION
from kinemill.plans import degradation, features_sql, signals, signals_sql
from kinemill.schema import CHANNELS, WORKING_PHASES
from kinemill.settings import Settings
from tests import brute_force
from tests.comparing import query_duckdb, assert_same_rows, to_records
from tests.made_up import BASE_TIME, make_ticks

SECONDS = np.arange(200) / 50
SIGNALS = st.lists(st.floats(-300, 300), min_size=4, max_size=120)


def make_sine_wave(frequency_hz):
    return np.sin(2 * np.pi * frequency_hz * SECONDS)


def make_window_requests(*windows):
    return [
        dict(window_id=i, posted_at=BASE_TIME, request="degradation", ticks=window)
        for i, window in enumerate(windows)
    ]


@given(SIGNALS)
@settings(deadline=None, database=None)
def test_total_spectral_power_matches_variance(values):
    (power,) = one_sided_power.func(pa.array([values])).to_pylist()
    nyquist_power = power[-1] if len(values) % 2 == 0 else 0
    expected = np.var(values) * len(values) ** 2
    assert 2 * sum(power) - nyquist_power == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("design", "known"),
    [
        (ButterworthFilter(12, 50, 4), brute_force.LOWPASS_12_HZ),
        (ButterworthFilter(15, 50, 4), brute_force.LOWPASS_15_HZ),
        (ButterworthFilter(0.5, 50, 4, highpass=True), brute_force.HIGHPASS_HALF_HZ),
    ],
)
def test_coefficients_match_known_values(design, known):
    gain, unscaled_numerator, denominator = known
    assert design.coefficients()[0] == pytest.approx(
        gain * np.array(unscaled_numerator), abs=1e-9
    )
    assert design.coefficients()[1] == pytest.approx(denominator, abs=1e-9)


@pytest.mark.parametrize("order", [1, 2, 3, 4, 7])
@pytest.mark.parametrize("highpass", [False, True])
def test_sine_at_cutoff_has_half_amplitude_and_no_phase_shift(order, highpass):
    (filtered,) = ButterworthFilter(12, 50, order, highpass).both_ways(
        make_sine_wave(12)[None]
    )
    assert filtered[80:120] == pytest.approx(make_sine_wave(12)[80:120] / 2, abs=1e-6)


@given(SIGNALS, st.floats(0.5, 20), st.booleans())
@settings(deadline=None, database=None)
def test_filter_matches_reference_implementation(values, cutoff, highpass):
    (filtered,) = ButterworthFilter(cutoff, 50, 4, highpass).both_ways(
        np.array([values])
    )
    assert filtered == pytest.approx(
        brute_force.reference_filtfilt(values, cutoff, highpass), abs=1e-6
    )


def test_out_of_range_cutoffs_disable_filtering(spark, tables):
    window = make_ticks(40)
    bypass_settings = Settings(acc_lowpass_hz=25, gyro_lowpass_hz=80, highpass_hz=0)
    rows = signals.zero_phase_filter(
        spark, tables(ready_windows=make_window_requests(window)), bypass_settings
    ).collect()
    assert len(rows) == 40 * 12
    assert all(
        row.lowpassed == row.highpassed == window[row.tick_no][row.channel]
        for row in rows
    )


def test_zero_phase_filter_matches_reference_for_posted_windows(spark, awkward):
    lowpass_rows, highpass_rows = (
        to_records(
            brute_force.reference_filtered_ticks(
                awkward, signals_sql.REQUEST_TICKS, highpass
            )
        )
        for highpass in (False, True)
    )
    expected = [
        {
            "window_id": lowpass_row["window_start_idx"],
            "channel": channel,
            "tick_no": lowpass_row["tick_no"],
            "lowpassed": lowpass_row[channel],
            "highpassed": highpass_row[channel],
        }
        for lowpass_row, highpass_row in zip(lowpass_rows, highpass_rows)
        for channel in CHANNELS
    ]
    assert_same_rows(signals.zero_phase_filter(spark, awkward), expected, 1e-7)


@pytest.fixture(scope="module")
def lowpassed(awkward):
    return brute_force.reference_filtered_ticks(
        awkward, signals_sql.POSTURE_TICKS, highpass=False
    )


@pytest.fixture(scope="module")
def highpassed(awkward):
    return brute_force.reference_filtered_ticks(
        awkward, signals_sql.DEGRADATION_TICKS, highpass=True
    )


@pytest.fixture(scope="module")
def highpassed_features(awkward, highpassed):
    columns = features_sql.degradation_columns("FROM filtered")
    sql = signals_sql.join_on_window_key_sql(signals_sql.DEGRADATION_METADATA, columns)
    return query_duckdb(awkward, sql, filtered=highpassed)


def test_windows_are_filtered_independently(spark, awkward, lowpassed, highpassed):
    assert_same_rows(signals.lowpass_windows(spark, awkward), lowpassed, 1e-7)
    assert_same_rows(signals.highpass_windows(spark, awkward), highpassed, 1e-7)


def test_scores_with_and_without_filtering(spark, awkward, highpassed_features):
    def summarize_scores(variant, table):
        clean_pdf = (
            table.to_pandas()
            .query("label_quality == 'clean'")
            .set_index("session_phase")
        )
        features = {
            phase: clean_pdf.loc[phase, list(DEGRADATION.features)].to_numpy()
            for phase in WORKING_PHASES
        }
        for phase in WORKING_PHASES:
            scores = brute_force.squared_mahalanobis_distances(
                features["fresh_baseline"], features[phase]
            )
            yield {
                "variant": variant,
                "session_phase": phase,
                "window_count": len(scores),
                "mean_score": scores.mean(),
                "median_score": np.median(scores),
                "std_score": scores.std(ddof=1),
            }

    raw_stats = list(
        summarize_scores(
            "raw", query_duckdb(awkward, features_sql.DEGRADATION_FEATURES)
        )
    )
    filtered_stats = list(summarize_scores("filtered", highpassed_features))
    comparison_df = degradation.compare_degradation_filtering(spark, awkward)
    assert_same_rows(comparison_df, raw_stats + filtered_stats, 1e-6)
    expected_means = [
        {name: raw_row[name] for name in ("session_phase", "window_count")}
        | {
            "raw_mean": raw_row["mean_score"],
            "filtered_mean": filtered_row["mean_score"],
        }
        for raw_row, filtered_row in zip(raw_stats, filtered_stats)
    ]
    assert_same_rows(
        degradation.phase_scores_by_variant(spark, awkward), expected_means, 1e-6
    )
