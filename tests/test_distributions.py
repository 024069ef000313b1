"""Tests for approximate and sampled profiles, checked against exact statistics."""

import numpy as np
import pytest
from kinemill.plans import profiles
from kinemill.plans.common import recordings
from kinemill.plans.ingest_sql import CLEAN_SAMPLES
from kinemill.schema import CHANNELS
from tests.comparing import query_duckdb


@pytest.mark.parametrize("data", ["supplied", "awkward"])
def test_approximate_profiles_are_within_error_bounds(request, spark, data):
    folder = request.getfixturevalue(data)
    samples = query_duckdb(folder, CLEAN_SAMPLES).to_pandas()

    coverage = profiles.coverage_counts_approx(spark, folder).collect()
    groups = samples.groupby(["label", "session_phase"])
    assert len(coverage) == groups.ngroups
    for row in coverage:
        group = groups.get_group((row.label, row.session_phase))
        assert row.row_count == len(group)
        assert row.approx_trials == pytest.approx(group["trial_id"].nunique(), rel=0.02)
        assert row.approx_subjects == pytest.approx(
            group["subject_id"].nunique(), rel=0.02
        )

    quantiles = profiles.channel_quantiles_approx(spark, folder).collect()
    assert len(quantiles) == 12 * samples["session_phase"].nunique()
    for row in quantiles:
        values = samples.loc[samples["session_phase"] == row.session_phase, row.channel]
        values = values[np.isfinite(values)]
        assert row.finite_count == len(values)
        for probability, estimate in zip((0.01, 0.25, 0.5, 0.75, 0.99), row[-5:]):
            assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_sampling_is_uniform_and_without_replacement(spark, supplied):
    samples = (
        query_duckdb(supplied, CLEAN_SAMPLES)
        .to_pandas()
        .set_index(["source_file", "line_no"])
    )
    sampled_rows = profiles.channel_value_sample(spark, supplied).toPandas()
    for name in CHANNELS:
        channel_rows = sampled_rows[sampled_rows["channel"] == name].set_index(
            ["source_file", "line_no"]
        )
        assert sorted(channel_rows["draw_no"]) == list(range(1, 5_001))
        assert channel_rows.index.is_unique
        assert (
            channel_rows["reading"].tolist()
            == samples.loc[channel_rows.index, name].tolist()
        )
        population, sample = np.sort(samples[name].dropna()), np.sort(
            channel_rows["reading"]
        )
        cdfs = [
            np.searchsorted(xs, population, "right") / len(xs)
            for xs in (population, sample)
        ]
        assert np.abs(cdfs[0] - cdfs[1]).max() < 0.04


def test_histogram_counts_match_sampled_values(spark, awkward):
    sampled_rows = profiles.channel_value_sample(spark, awkward).toPandas()
    bins = (
        profiles.sampled_channel_histograms(spark, awkward)
        .toPandas()
        .sort_values("bin_no")
    )
    for name in CHANNELS:
        values = sampled_rows.loc[
            (sampled_rows["channel"] == name) & np.isfinite(sampled_rows["reading"]),
            "reading",
        ]
        bin_indices = (
            (40 * (values - values.min()) / np.ptp(values)).astype(int).clip(upper=39)
        )
        counts = bins.loc[bins["channel"] == name, "sample_count"]
        assert counts.tolist() == np.bincount(bin_indices).tolist()
