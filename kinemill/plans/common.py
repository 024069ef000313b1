"""Input and output helpers shared by most jobs."""

import threading
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from kinemill.operators.cleaning import clean, clean_lean, select_lean_samples
from kinemill.operators.feature_sets import FeatureSet
from kinemill.operators.features import window_features
from kinemill.operators.windows import RECORDED_TIMELINE, TICK_COUNT, Timeline
from kinemill.schema import ANNOTATION_COLUMNS
from kinemill.settings import Settings
from kinemill.sources.reports import write_csv
from kinemill.sources.steps import Steps, compute_once
from kinemill.sources.storage import compute_run_id, new_run, release_shuffles, stage
from kinemill.sources.tables import read_table, get_table_file_stats

ALL_LABELS = (*ANNOTATION_COLUMNS, "motion_phase")


def select_labels(samples: DataFrame, labels: Collection[str]) -> DataFrame:
    """Drop label columns not in `labels` so they are pruned from the scan."""
    return samples.drop(*(name for name in ALL_LABELS if name not in labels))


def recordings(
    spark: SparkSession, data_dir: str, labels: Collection[str] = ALL_LABELS
) -> DataFrame:
    """Read and clean the labelled samples."""
    return select_labels(clean(read_table(spark, data_dir, "imu_samples")), labels)


def read_lean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the labelled samples used by the lean jobs."""
    return select_lean_samples(clean_lean(read_table(spark, data_dir, "imu_samples")))


def build_shared_timeline(samples: DataFrame, settings: Settings) -> Timeline:
    """Split the sample timeline once for use by both posture and degradation windows."""
    return RECORDED_TIMELINE.divided(
        samples, settings.posture_window(), settings.degradation_window()
    )


class Study:
    """Defers loading samples and splitting long trials until a step needs them."""

    def __init__(self, load: Callable[[], DataFrame], settings: Settings) -> None:
        self.settings = settings
        self.samples = compute_once(load)
        self._timeline = compute_once(
            lambda: build_shared_timeline(self.samples(), settings)
        )
        self._turn = threading.Lock()

    def features(self, recipe: FeatureSet, keep_spectrum: bool = False) -> DataFrame:
        """Compute and stage a feature table from the samples.

        Each table shuffles all samples, so a lock limits the shuffle data on disk to one copy.
        """
        samples = self.samples()
        timeline = self._timeline()
        table = window_features(
            samples, recipe, self.settings, timeline, keep_spectrum, on_slices=True
        )
        with self._turn:
            table = stage(table)
            release_shuffles(table.sparkSession)
        return table

    def saved_table(
        self, recipe: FeatureSet, steps: Steps, name: str
    ) -> Callable[[], DataFrame]:
        """Compute and save a feature table as a run step. Return a callable that provides it."""

        def build_table(folder: str) -> DataFrame:
            write_csv(table := self.features(recipe), f"{folder}/{name}")
            return table

        return steps.table(name, build_table)


def read_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read scoring requests of the given kind, skipping windows with no ticks."""
    requests = read_table(spark, data_dir, "ready_windows")
    return requests.filter(f"request = '{kind}' AND {TICK_COUNT} > 0").selectExpr(
        "window_id", "subject_id", f"{TICK_COUNT} AS tick_count", "ticks"
    )


def run_fingerprint(spark: SparkSession, data_dir: str, *setup: object) -> str:
    """Return a deterministic run ID derived from the labelled sample files and `setup`."""
    return compute_run_id(
        get_table_file_stats(spark, data_dir, "imu_samples").fingerprint, *setup
    )


def save_table(table: DataFrame, folder: str, name: str) -> DataFrame:
    """Stage a table, write it as CSV to the run directory, and return it for reuse."""
    table = stage(table)
    write_csv(table, f"{folder}/{name}")
    return table


def save_as_new_run(table: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Save a table with `save_table` as the only output of a new run."""
    with new_run(table.sparkSession, output_dir) as folder:
        return save_table(table, folder, name)
