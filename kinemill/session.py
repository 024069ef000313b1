"""Spark session setup and tuning, and concurrent execution of independent jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_SQL_DEFAULTS = {
    # The posture features need about 170 aggregation buffer fields. Spark's default limit of 100
    # would disable whole-stage code generation for that aggregate.
    "spark.sql.codegen.maxFields": "400",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A sample takes about 13 bytes in Parquet, so even a few megabytes are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # A Python worker uses many times the Arrow batch size in memory, outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # AQE regenerates the full plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_sql_defaults(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings that the jobs rely on, unless the session already sets them."""
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def start_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a tuned session. Master and resources come from `spark-submit` or `options`."""
    builder = SparkSession.builder.appName("kinemill")
    return apply_sql_defaults(
        builder.config(map={**_STARTUP_DEFAULTS, **(options or {})}).getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Result], max_workers: int | None = None
) -> list[Result]:
    """Run independent jobs concurrently, so stages with few tasks don't leave the cluster idle.

    `max_workers` limits concurrency. Waits for all jobs to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers or len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
