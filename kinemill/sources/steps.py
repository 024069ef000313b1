"""Resumable runs that commit their outputs step by step.

Each step writes to a staging folder. Completed outputs are moved into the run's folder, followed
by a small commit record. Like Spark's streaming checkpoints, this requires a file system with
atomic directory renames.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import Future
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinemill.sources import storage
from kinemill.sources.reports import read_csv

Result = TypeVar("Result")


def compute_once(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that calls `compute` once and caches its result or exception."""
    lock, future = threading.Lock(), Future()

    def get_result() -> Result:
        if lock.acquire(blocking=False):
            try:
                future.set_result(compute())
            except BaseException as error:
                future.set_exception(error)
        return future.result()

    return get_result


class Steps:
    """Runs steps that write to a folder, skipping completed ones. Steps may run concurrently."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def within(self, subfolder: str) -> Steps:
        """Return a runner scoped to a subfolder."""
        return Steps(self.spark, f"{self.folder}/{subfolder}")

    def once(self, name: str, step_fn: Callable[[str], Any]) -> Any:
        """Call `step_fn` with a staging folder for its outputs, unless the step is already committed.

        Returns the step's recorded result, which must be small and JSON-serializable.
        """
        spark = self.spark
        record_path = f"{self.folder}/_steps/{name}.json"
        if not storage.exists(spark, record_path):
            with storage.drafting(
                spark, storage.get_staging_dir(spark, self.folder)
            ) as staging_dir:
                result = step_fn(f"{staging_dir}/outputs")
                storage.write_json(spark, f"{staging_dir}/record", {"result": result})
                storage.move_missing_entries(
                    spark, f"{staging_dir}/outputs", self.folder
                )
                storage.move(spark, f"{staging_dir}/record", record_path)
        return storage.read_json(spark, record_path)["result"]

    def kept(
        self,
        name: str,
        build: Callable[[str], Result],
        load: Callable[[SparkSession, str], Result],
    ) -> Result:
        """Return the artifact (e.g. a model) that `build` saves, or `load` it when resuming."""
        results = []
        self.once(name, lambda staging_dir: results.append(build(staging_dir)))
        return results[0] if results else load(self.spark, self.folder)

    def table(
        self, name: str, build: Callable[[str], DataFrame]
    ) -> Callable[[], DataFrame]:
        """Like `kept`, for a table that `build` writes as CSV under `name`.

        Returns a lazy loader, so the table is read back only if a later step needs it.
        """
        results = []

        def run_step(staging_dir: str) -> dict:
            results.append(build(staging_dir))
            return results[0].schema.jsonValue()

        def load_table() -> DataFrame:
            return storage.stage(read_csv(self.spark, f"{self.folder}/{name}", schema))

        schema = StructType.fromJson(self.once(name, run_step))
        return (lambda: results[0]) if results else compute_once(load_table)
