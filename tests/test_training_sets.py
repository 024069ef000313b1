"""Tests for random dataset splits and minority class oversampling."""

from collections import Counter
from math import ceil

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinemill.errors import DataWarning, NotEnoughDataError
from kinemill.operators import splitting
from kinemill.operators.augmentation import class_sizes, oversample
from kinemill.operators.ordering import BLOCK_ROWS_SETTING
from kinemill.plans import datasets, datasets_sql
from kinemill.settings import Settings
from kinemill.sources.storage import get_latest_run
from tests.comparing import query_duckdb, assert_same_rows, to_records
from tests.made_up import make_trial


def windows(spark, count, subject="'s'", train_class="'a'"):
    return spark.range(count).selectExpr(
        "string(NULL) AS trial_id",
        "id AS window_start_idx",
        f"string({subject}) AS subject_id",
        f"string({train_class}) AS train_class",
    )


@pytest.fixture(scope="module")
def dataset(awkward):
    return to_records(query_duckdb(awkward, datasets_sql.POSTURE_DATASET))


@pytest.mark.parametrize(("subjects", "held_out"), [(3, 1), (5, 1), (10, 2), (30, 4)])
def test_validation_and_test_each_get_fifteen_percent_of_subjects(
    spark, subjects, held_out
):
    df = windows(spark, subjects + 1, subject="nullif(id, 0)")
    assigned_df = splitting.split_by_random_subjects(df, seed=42).assign(df)
    assert Counter(row.split_name for row in assigned_df.collect()) == {
        "train": subjects - 2 * held_out,
        "validation": held_out,
        "test": held_out,
        None: 1,
    }


def test_subject_split_depends_only_on_seed_and_subjects(spark, configure):
    unique_df = windows(spark, 400, "id")
    skewed_df = windows(spark, 4_000, "least(id, 399)").repartition(3)
    expected = to_records(
        splitting.split_by_random_subjects(unique_df, 42).assign(unique_df)
    )
    configure(BLOCK_ROWS_SETTING, 50)
    assert (
        to_records(splitting.split_by_random_subjects(skewed_df, 42).assign(unique_df))
        == expected
    )
    assert (
        to_records(splitting.split_by_random_subjects(unique_df, 43).assign(unique_df))
        != expected
    )


def test_subject_split_matches_window_counts_and_class_coverage(
    spark, awkward, dataset, tmp_path
):
    subjects = datasets.subject_split(spark, awkward, str(tmp_path)).collect()
    window_counts = Counter(
        row["subject_id"] for row in dataset if row["subject_id"] is not None
    )
    assert {row.subject_id: row.window_count for row in subjects} == window_counts

    split_by_subject = {row.subject_id: row.split_name for row in subjects}
    written_df = spark.read.parquet(
        f"{get_latest_run(spark, str(tmp_path))}/posture_dataset"
    )
    assert sorted(
        written_df.groupBy("subject_id", "split_name").count().collect()
    ) == sorted(
        (subject, split_by_subject[subject], count)
        for subject, count in window_counts.items()
    )

    class_split_counts = Counter(
        (row["train_class"], split_by_subject.get(row["subject_id"])) for row in dataset
    )
    coverage = datasets.split_class_coverage(spark, awkward).collect()
    assert sum(row.window_count for row in coverage) == len(dataset)
    for row in coverage:
        assert row[3:7] == tuple(
            class_split_counts[row.train_class, split]
            for split in (*splitting.SPLITS, None)
        )
        assert not row.missing_from_train


def test_warning_lists_classes_missing_from_train_split(spark):
    df = windows(spark, 3, subject="id", train_class="'class_' || id")
    coverage = splitting.class_coverage(splitting.split_by_last_subjects(df).assign(df))
    with pytest.warns(DataWarning, match="class_1, class_2"):
        splitting.warn_of_untrained_classes(coverage)


@pytest.mark.parametrize(
    "job", [datasets.subject_split, datasets.ordered_subject_split]
)
def test_split_warns_and_is_empty_with_only_two_subjects(spark, tables, job):
    data_dir = tables(
        imu_samples=make_trial("a", 80) + make_trial("b", 80, subject_id="s1")
    )
    with pytest.warns(DataWarning, match="only 2"):
        assert job(spark, data_dir).count() == 0


def test_raises_when_recordings_yield_no_windows(spark, tables):
    with pytest.raises(NotEnoughDataError):
        datasets.posture_dataset(spark, tables(imu_samples=make_trial("short", 74)))


@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=6), st.fractions(0, 1))
@settings(deadline=None, database=None)
def test_quotas_sum_to_total_with_rounding_error_below_one(counts, fraction):
    sizes = dict(zip("abcdef", counts))
    total = ceil(fraction * sum(counts))
    quotas = splitting.proportional_quotas(sizes, total)
    assert sum(quotas.values()) == total
    assert all(
        abs(quotas[label] * sum(counts) - sizes[label] * total) < sum(counts)
        for label in sizes
    )


def test_stratified_split_preserves_class_proportions(spark, awkward, dataset):
    with pytest.warns(DataWarning, match="optimistic"):
        split_pdf = datasets.stratified_split(spark, awkward).toPandas()
    assert len(split_pdf) == len(dataset) and split_pdf["stratified"].all()
    crosstab = pd.crosstab(split_pdf["train_class"], split_pdf["split_name"])
    class_totals = crosstab.sum(axis=1)
    held_out = crosstab["validation"] + crosstab["test"]
    assert held_out.sum() == ceil(0.3 * len(dataset))
    assert crosstab["test"].sum() == ceil(held_out.sum() / 2)
    for subset, population in ((held_out, class_totals), (crosstab["test"], held_out)):
        assert (subset - population * subset.sum() / population.sum()).abs().max() < 1


def test_single_window_class_disables_stratification(spark):
    df = windows(spark, 21, train_class="IF(id = 0, 'rare', 'usual')")
    with pytest.warns(DataWarning, match="can't be stratified"):
        split = splitting.split_by_random_windows(df, seed=42)
    assert not split.stratified
    counts = Counter(row.split_name for row in split.assign(df).collect())
    assert counts == {"train": 14, "validation": 3, "test": 4}


@pytest.mark.parametrize("job", [datasets.augment_classes, datasets.balance_classes])
def test_minority_classes_are_oversampled_with_gaussian_noise(
    spark, awkward, dataset, job
):
    rows = to_records(job(spark, awkward))
    class_counts = Counter(row["train_class"] for row in dataset)
    target_count = (
        300 if job is datasets.augment_classes else max(class_counts.values())
    )
    assert Counter(row["train_class"] for row in rows) == dict.fromkeys(
        class_counts, target_count
    )

    originals, augmented = [], []
    for row in rows:
        (augmented if row.pop("is_augmented") else originals).append(row)
    assert_same_rows(originals, dataset)

    originals_by_key = {
        (row["trial_id"], row["window_start_idx"]): row for row in originals
    }
    sources = [
        originals_by_key[row["trial_id"], row["window_start_idx"]] for row in augmented
    ]
    assert all(
        a | {"features": 0} == b | {"features": 0} for a, b in zip(augmented, sources)
    )
    augmented_pdf, source_pdf, original_pdf = (
        pd.DataFrame([row["features"] for row in records])
        for records in (augmented, sources, originals)
    )
    noise = ((augmented_pdf - source_pdf) / (0.03 * original_pdf.std())).to_numpy()
    assert (noise.mean(), noise.std()) == pytest.approx((0, 1), abs=0.03)
    assert (np.abs(noise) < 1).mean() == pytest.approx(0.683, abs=0.02)
    assert np.abs(np.corrcoef(noise.T) - np.eye(72)).max() < 0.3


def test_oversampling_is_uniform_and_deterministic(spark, configure):
    df = windows(spark, 4_100, train_class="IF(id < 100, 'rare', 'usual')").selectExpr(
        "'t' AS trial_id", "* EXCEPT (trial_id)", "5D AS constant"
    )
    oversample_settings = Settings(class_target=3_000)
    oversampled_df = oversample(
        df, class_sizes(df), oversample_settings, trial_suffix="__aug"
    )
    assert class_sizes(oversampled_df) == {"rare": 3_000, "usual": 4_000}
    augmented_pdf = oversampled_df.where("is_augmented").toPandas()
    assert set(augmented_pdf["trial_id"]) == {"t__aug"}
    assert augmented_pdf["window_start_idx"].value_counts().between(10, 55).sum() == 100
    assert augmented_pdf["constant"].std() == pytest.approx(0.03, rel=0.1)

    configure(BLOCK_ROWS_SETTING, 16)
    rerun_df = oversample(
        df.repartition(3), class_sizes(df), oversample_settings, trial_suffix="__aug"
    )
    assert_same_rows(rerun_df, oversampled_df, tolerance=0)
