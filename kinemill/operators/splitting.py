"""Train, validation and test splits for labelled windows.

A split is an expression over a window's own columns. Rows are randomly ordered by a hash, and only
the hashes at the split boundaries are collected. Applying a split therefore needs no join or
shuffle, regardless of subject or class skew.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinemill.errors import NotEnoughDataError, warn
from kinemill.functions.chance import shuffle_key
from kinemill.functions.sql import columns
from kinemill.operators.joins import Lookup
from kinemill.operators.ordering import number_rows
from kinemill.schema import WINDOW_KEY
from kinemill.sources.storage import materialize, stage

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
HELD_OUT_SPLITS = (VALIDATION, TEST)
MIN_SUBJECTS = len(SPLITS)
# Fraction of subjects (or windows) in each held-out split.
HELD_OUT_SHARE = Fraction(15, 100)


@dataclass(frozen=True)
class Split:
    """A rule that assigns each window a `split_name`, or null if the window is excluded."""

    name: Column
    stratified: bool = False

    def assign(self, windows: DataFrame) -> DataFrame:
        """Add the `split_name` column."""
        return windows.withColumn("split_name", self.name)


def split_by_random_subjects(dataset: DataFrame, seed: int) -> Split | None:
    """Hold out randomly chosen subjects. Warn and return None if there are too few."""
    random_key = F.expr(shuffle_key(seed, "subject_id"))
    subjects = materialize(_distinct_subjects(dataset).select(random_key.alias("draw")))
    count = subjects.count()
    if not _has_enough_subjects(count):
        return None
    quota = max(1, round(HELD_OUT_SHARE * count))
    test_cutoff, validation_cutoff = _draws_at_ranks(subjects, [quota, 2 * quota])
    split_name = F.when(random_key <= test_cutoff, TEST).when(
        random_key <= validation_cutoff, VALIDATION
    )
    return Split(F.when(F.col("subject_id").isNotNull(), split_name.otherwise(TRAIN)))


def split_by_last_subjects(dataset: DataFrame) -> Split | None:
    """Hold out the last two subjects by `subject_id`. Warn and return None if there are too few."""
    last_subjects = (
        _distinct_subjects(dataset).orderBy(F.desc("subject_id")).take(MIN_SUBJECTS)
    )
    if not _has_enough_subjects(len(last_subjects)):
        return None
    subject = F.col("subject_id")
    return Split(
        F.when(subject == last_subjects[0].subject_id, TEST)
        .when(subject == last_subjects[1].subject_id, VALIDATION)
        .when(subject.isNotNull(), TRAIN)
    )


def split_by_random_windows(dataset: DataFrame, seed: int) -> Split:
    """Hold out individual windows, stratified by class. Used when there are too few subjects."""
    warn(
        "Windows of one trial fall in several splits, so results on them may be optimistic"
    )
    is_held_out, stratified = _window_sample_predicate(
        dataset, 2 * HELD_OUT_SHARE, seed, "held-out"
    )
    is_test, _ = _window_sample_predicate(
        dataset.filter(is_held_out), Fraction(1, 2), seed, TEST
    )
    return Split(
        F.when(~is_held_out, TRAIN).when(is_test, TEST).otherwise(VALIDATION),
        stratified,
    )


def split_by_subjects_or_windows(dataset: DataFrame, seed: int) -> Split:
    """Split randomly by subject, or by window if there are too few subjects."""
    return split_by_random_subjects(dataset, seed) or split_by_random_windows(
        dataset, seed
    )


def assign_subject_folds(
    dataset: DataFrame, num_folds: int, seed: int
) -> tuple[DataFrame, int]:
    """Randomly assign each subject a 1-based `fold`, dropping windows with a null `subject_id`.

    Returns the windows and the number of folds, which is capped at the number of subjects.
    """
    subjects = materialize(
        _distinct_subjects(dataset).selectExpr(
            "*", f"{shuffle_key(seed, 'subject_id')} draw"
        )
    )
    if (num_folds := min(num_folds, subjects.count())) < 2:
        raise NotEnoughDataError(
            f"Cross-validation takes 2 subjects, but there are only {num_folds}"
        )
    assignments = number_rows(subjects, [], ["draw", "subject_id"], "place")
    assignments = assignments.selectExpr(
        "subject_id", f"int(place % {num_folds}) + 1 AS fold"
    )
    return stage(Lookup(assignments, ["subject_id"]).join(dataset)), num_folds


def hold_out_last_windows(
    windows: DataFrame, is_eligible: str, fraction: float
) -> DataFrame:
    """Add the `is_fitting` flag and its per-subject count, `fit_windows`, to materialized windows.

    Each subject's windows matching `is_eligible` are ordered by trial and start index. The last
    `fraction` of them (rounded up) is held out, and the rest are used for fitting.
    """
    sort_key = "struct(trial_id IS NULL AS is_unnamed, trial_id, window_start_idx)"
    candidates = windows.filter(is_eligible).selectExpr(
        "subject_id", f"{sort_key} AS _last"
    )
    quota = columns(
        fit_windows=f"count(*) - bigint(ceil({fraction:.15f}BD * count(*)))"
    )
    quotas = Lookup(candidates.groupBy("subject_id").agg(*quota), ["subject_id"])
    numbered = quotas.join(number_rows(candidates, ["subject_id"], ["_last"], "number"))
    cutoffs = Lookup(
        numbered.filter("number + 1 = fit_windows").drop("number"), ["subject_id"]
    )
    return cutoffs.join(windows, "left").selectExpr(
        "* EXCEPT (fit_windows, _last)",
        "coalesce(fit_windows, 0) AS fit_windows",
        f"coalesce({is_eligible} AND {sort_key} <= _last, false) AS is_fitting",
    )


def downsample_classes(
    dataset: DataFrame, class_sizes: Mapping[str, int], max_per_class: int, seed: int
) -> DataFrame:
    """Randomly sample up to `max_per_class` windows per class, given each class's window count."""
    quotas = {name: min(size, max_per_class) for name, size in class_sizes.items()}
    return dataset.filter(
        _stratified_sample_predicate(
            dataset, F.col("train_class"), quotas, seed, "fitting"
        )
    )


def class_coverage(assigned: DataFrame) -> DataFrame:
    """Summarize how each class's windows are distributed across the splits."""
    per_split = {
        f"{name}_windows": f"count_if(split_name = '{name}')" for name in SPLITS
    }
    aggregates = {
        "window_count": "count(*)",
        "subject_count": "count(DISTINCT subject_id)",
        **per_split,
        "unassigned_windows": "count_if(split_name IS NULL)",
        "missing_from_train": f"{per_split['train_windows']} = 0",
    }
    return assigned.groupBy("train_class").agg(*columns(aggregates))


def warn_of_untrained_classes(coverage: DataFrame) -> None:
    """Warn about classes in a `class_coverage` table that have no training windows."""
    untrained = coverage.filter("missing_from_train")
    (names,) = untrained.selectExpr("sort_array(collect_list(train_class))").first()
    if names:
        warn(
            f"No training windows for {', '.join(names)}; record them with more people"
        )


def proportional_quotas(sizes: Mapping[str, int], total: int) -> dict[str, int]:
    """Allocate `total` in proportion to group size, using the largest remainder method."""
    shares = {
        name: Fraction(size * total, sum(sizes.values()))
        for name, size in sizes.items()
    }
    by_remainder = sorted(shares, key=lambda name: (-(shares[name] % 1), name))
    rounded_up = by_remainder[: total - sum(map(int, shares.values()))]
    return {name: int(share) + (name in rounded_up) for name, share in shares.items()}


def _distinct_subjects(dataset: DataFrame) -> DataFrame:
    return dataset.select("subject_id").dropna().distinct()


def _has_enough_subjects(count: int) -> bool:
    if count < MIN_SUBJECTS:
        warn(
            f"Holding out people takes {MIN_SUBJECTS} subjects, but there are only {count}"
        )
    return count >= MIN_SUBJECTS


def _draws_at_ranks(random_keys: DataFrame, ranks: list[int]) -> list[int]:
    """Return the `draw` values at the given 1-based ranks, in ascending order."""
    ranked = number_rows(random_keys, [], ["draw"], "place")
    return sorted(
        row.draw for row in ranked.filter((F.col("place") + 1).isin(ranks)).collect()
    )


def _window_sample_predicate(
    windows: DataFrame, fraction: Fraction, seed: int, sample_name: str
) -> tuple[Column, bool]:
    """Return a predicate that samples `fraction` of the windows, and whether it is stratified."""
    class_sizes = dict(windows.groupBy("train_class").count().collect())
    sample_size = ceil(fraction * sum(class_sizes.values()))
    stratified = len(class_sizes) >= 2 and min(class_sizes.values()) >= 2
    if stratified:
        stratum = F.col("train_class")
        quotas = proportional_quotas(class_sizes, sample_size)
    else:
        warn(
            f"The {sample_name} windows can't be stratified: that takes two classes of two windows"
        )
        stratum = F.expr("left(train_class, 0)")
        quotas = {"": sample_size}
    return (
        _stratified_sample_predicate(windows, stratum, quotas, seed, sample_name),
        stratified,
    )


def _stratified_sample_predicate(
    windows: DataFrame, stratum: Column, quotas: Mapping[str, int], seed: int, salt: str
) -> Column:
    """Build a predicate that randomly samples each stratum's quota of windows."""
    random_key = F.expr(shuffle_key(seed, f"'{salt}'", *WINDOW_KEY))
    random_keys = windows.select(stratum.alias("stratum"), random_key.alias("draw"))
    quota_map = F.create_map(
        *(F.lit(part) for entry in quotas.items() for part in entry)
    )
    ranked = number_rows(random_keys, ["stratum"], ["draw"], "place")
    is_sampled = F.lit(False)
    for cutoff in ranked.filter(
        F.col("place") + 1 == quota_map[F.col("stratum")]
    ).collect():
        is_sampled |= (stratum == cutoff.stratum) & (random_key <= cutoff.draw)
    return is_sampled
