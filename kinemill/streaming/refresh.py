"""Incremental refresh of a stored feature table as batches of recordings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinemill.functions.sql import columns
from kinemill.operators.feature_sets import FeatureSet
from kinemill.operators.features import window_features
from kinemill.operators.joins import Lookup, null_safe_join
from kinemill.operators.windows import RECORDED_TIMELINE
from kinemill.schema import SAMPLE_COLUMNS, SAMPLE_SCHEMA, double_columns_ddl
from kinemill.settings import DEFAULTS, Settings
from kinemill.sources.batches import BatchTable, newest
from kinemill.sources.storage import materialize, staged

_WINDOW_SCHEMA = """
    trial_id string, window_start_idx bigint, subject_id string, label string, risk_label string,
    session_phase string, rpe double, load_level string, label_quality string, motion_phase string,
    motion_phase_purity double, window_start_ms double, window_end_ms double"""
# A *part* is one trial's rows in one file. A revision that drops it leaves a zero-row tombstone.
_PART_KEY = ("source_file", "trial_id")
_PART_SCHEMA = "source_file string, trial_id string, row_count bigint, digest bigint"


class FeatureStore:
    """Stores each batch's samples, its parts indexed by file and by trial, and its features.

    A new file can contain earlier timestamps and shift every window of a trial, so affected trials
    are fully recomputed. The part index records which batches hold their samples, and only the
    matching buckets of those batches are read. No other trial is recomputed or rewritten.

    The scan that finds a batch's parts also computes its sample counts, which windowing reuses.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        recipe: FeatureSet,
        settings: Settings = DEFAULTS,
    ) -> None:
        self._spark = spark
        self._recipe = recipe
        self._settings = settings
        self._samples = BatchTable(
            spark, f"{folder}/samples", SAMPLE_SCHEMA, "trial_id"
        )
        self._by_file = BatchTable(
            spark, f"{folder}/parts_by_file", _PART_SCHEMA, "source_file"
        )
        self._by_trial = BatchTable(
            spark, f"{folder}/parts_by_trial", _PART_SCHEMA, "trial_id"
        )
        schema = f"{_WINDOW_SCHEMA}, {double_columns_ddl(recipe.features)}"
        self._features = BatchTable(spark, f"{folder}/features", schema)

    def load(self, samples: DataFrame) -> None:
        """Upsert the cleaned samples of complete files, replacing stored files of the same name.

        Files already stored with identical contents are skipped.
        """
        self.catch_up()
        counts, parts, stored_parts = self._inspect(samples)
        occurrences = parts.union(stored_parts).groupBy(*parts.columns).count()
        changed_files = occurrences.filter("count = 1").select("source_file").distinct()
        changed_files = Lookup(changed_files, ["source_file"])
        new_parts = changed_files.join(parts, "left_semi")
        part_count, row_count = new_parts.selectExpr(
            "count(*)", "sum(row_count)"
        ).first()
        if not row_count:
            return
        if part_count < parts.count():
            unfiltered = samples, counts, parts, stored_parts
            samples, counts, parts, stored_parts = (
                changed_files.join(df, "left_semi") for df in unfiltered
            )
        batch_id = self._samples.last_batch() + 1
        self._samples.append(batch_id, samples, row_count)
        self._refresh(batch_id, counts, parts, stored_parts)

    def catch_up(self) -> None:
        """Finish the feature refresh for the last stored batch if it was interrupted."""
        if (batch_id := self._samples.last_batch()) > self._by_file.last_batch():
            self._refresh(batch_id, *self._inspect(self._samples.of_batch(batch_id)))

    def results(self) -> DataFrame:
        """Return the current features: each trial's rows from the latest batch that affected it."""
        latest_batches = (
            self._by_trial.read().groupBy("trial_id").agg(*columns(batch="max(batch)"))
        )
        return (
            Lookup(latest_batches, latest_batches.columns)
            .join(self._features.read(), "left_semi")
            .drop("batch")
        )

    def _inspect(self, samples: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Materialize a batch's sample counts, its parts, and the stored parts of its files."""
        counts = materialize(_tally(samples))
        parts = materialize(_aggregate_parts(counts))
        return counts, parts, materialize(self._stored_parts(parts))

    def _stored_parts(self, files: DataFrame) -> DataFrame:
        """Return the parts of the given files as of the last committed batch."""
        history = null_safe_join(
            self._by_file.pruned_to(files), files, ["source_file"], "left_semi"
        )
        return _get_current_parts(history).drop("batch")

    def _refresh(
        self,
        batch_id: int,
        counts: DataFrame,
        parts: DataFrame,
        stored_parts: DataFrame,
    ) -> None:
        """Recompute the trials a stored batch affects. Writing the by-file index commits the batch."""
        deleted_parts = null_safe_join(stored_parts, parts, _PART_KEY, "left_anti")
        changes = materialize(
            parts.union(deleted_parts.selectExpr(*_PART_KEY, "0L", "0L"))
        )
        history = null_safe_join(
            self._by_trial.pruned_to(changes), changes, ["trial_id"], "left_semi"
        )
        current_parts = _get_current_parts(
            history.union(changes.selectExpr("*", f"{batch_id}L"))
        )
        prior_parts = current_parts.filter(f"batch < {batch_id}").select(
            *_PART_KEY, "batch"
        )
        prior_parts = Lookup(prior_parts, [*_PART_KEY, "batch"])
        prior_samples = prior_parts.join(
            self._samples.pruned_to(prior_parts.table), "left_semi"
        )
        # Stage first: windowing scans its input repeatedly, and most rows in those buckets are unused.
        with staged(self._spark, prior_samples) as prior_samples:
            samples = (
                self._samples.of_batch(batch_id).union(prior_samples).drop("batch")
            )
            counts = counts.drop("source_file", "digest").unionByName(
                RECORDED_TIMELINE.tally(prior_samples)
            )
            window_shape = self._recipe.window(self._settings)
            timeline = RECORDED_TIMELINE.tallied(
                samples, window_shape, materialize(counts)
            )
            features = window_features(samples, self._recipe, self._settings, timeline)
            self._features.append(batch_id, features)
        part_count = changes.count()
        self._by_trial.append(batch_id, changes, part_count)
        self._by_file.append(batch_id, changes, part_count)


def _get_current_parts(parts: DataFrame) -> DataFrame:
    return newest(parts, *_PART_KEY).filter("row_count > 0")


def _tally(samples: DataFrame) -> DataFrame:
    """Cast samples to the storage schema, then compute timeline counts and row digests per file."""
    samples = samples.to(StructType.fromDDL(SAMPLE_SCHEMA))
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in SAMPLE_COLUMNS)
    return RECORDED_TIMELINE.tally(
        samples, "source_file", digest=f"bit_xor(xxhash64({hash_inputs}))"
    )


def _aggregate_parts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_PART_KEY).agg(
        *columns(row_count="sum(count)", digest="bit_xor(digest)")
    )
