"""Streaming windowing that produces the same windows as the batch job.

The watermark is the gateway clock minus the allowed delay. Once it passes a reading's event time,
no on-time reading can precede that reading. A window is emitted when it is full and the watermark
has passed its end. Until then it is *open*, and is recomputed with the trial's next readings,
however long the trial is idle.

This assumes that the feed is in arrival order. If a reading that precedes an emitted window still
arrives, its trial is *restarted*: it is recomputed in full, superseding its earlier windows.

Open windows are stored in Parquet rather than in per-key streaming state. This lets a micro-batch
reuse the batch operators, which distribute even a heavily skewed trial across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from kinemill.functions.sql import columns, with_expressions
from kinemill.operators.cleaning import normalize_missing_values
from kinemill.operators.joins import Lookup, null_safe_join
from kinemill.operators.windows import (
    LIVE_TIMELINE,
    TICK_COUNT,
    cut_windows,
    one_array_per_reading,
)
from kinemill.schema import LIVE_SCHEMA, READINGS
from kinemill.session import run_concurrently
from kinemill.settings import WindowShape
from kinemill.sources.batches import BatchTable
from kinemill.sources.storage import staged
from kinemill.sources.tables import create_small_table
from kinemill.streaming.feeds import for_each_batch
from kinemill.streaming.readings import IS_LATE, MAX_DELAY_US, Arrivals, ReadingLog

WindowTransform = Callable[[DataFrame], DataFrame]

_TICK_FIELDS = ("reading_id", "wearer", "event_time")
_WINDOW_SCHEMA = """
    trial_id string, window_start_idx bigint, subject_id string,
    window_start timestamp, window_end timestamp,
    ticks array<struct<sample_idx bigint, reading_id bigint, wearer string,
                       event_time timestamp{readings}>>"""
# Per-trial state: the start of the first open window, the end of the last emitted window, the
# trial's first step, whether this step restarted it, and whether a full window awaits the watermark.
_PROGRESS_SCHEMA = """
    trial_id string, resume_at bigint, delivered_until timestamp, first_step bigint,
    starts_over boolean, is_waiting boolean"""


class WindowStream:
    """A streaming job that writes `transform(windows)` for every packed window exactly once.

    `transform` must preserve `trial_id`. Its output goes to the Parquet table
    `<folder>/<name>/delivered`. Pass only the `readings` that the outputs use to prune the other
    reading columns from every shuffle and table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shape: WindowShape,
        transform: WindowTransform = one_array_per_reading,
        name: str = "windows",
        readings: Sequence[str] = READINGS,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._readings = readings
        unused_cols = set(READINGS) - set(readings)
        log_schema = StructType(
            [
                field
                for field in StructType.fromDDL(LIVE_SCHEMA)
                if field.name not in unused_cols
            ]
        )
        self._log = ReadingLog(
            spark, f"{folder}/readings", log_schema.toDDL(), "trial_id"
        )
        self._outputs: dict[str, _WindowSink] = {}
        self.also(shape, transform, name)

    def also(
        self, shape: WindowShape, transform: WindowTransform, name: str
    ) -> WindowStream:
        """Add another windowed output over the same readings. Call before the job first starts."""
        folder = f"{self._folder}/{name}"
        self._outputs[name] = _WindowSink(
            self._spark, folder, shape, transform, self._log, self._readings
        )
        return self

    def writer(self, readings: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that runs this job on a stream of readings."""
        return for_each_batch(readings, self._folder, self._advance)

    def close(self) -> None:
        """Flush the full windows that are still pending. Call once the input has ended."""
        if (batch_id := self._log.table.last_batch()) >= 0:
            self._for_each_output(_WindowSink.close, batch_id)

    def results(self) -> DataFrame:
        """Return the committed rows of all outputs, excluding those superseded by a restart."""
        dfs = (sink.results() for sink in self._outputs.values())
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        self._for_each_output(_WindowSink.advance, self._log.admit(batch_df, batch_id))

    def _for_each_output(self, func: Callable, argument: object) -> None:
        run_concurrently(
            self._spark,
            *(partial(func, sink, argument) for sink in self._outputs.values()),
        )


class _WindowSink:
    """Stores the emitted windows, open windows and per-trial progress for one window shape.

    Micro-batch n is step 2n, and closing the input after it is step 2n + 1. Each step appends rows
    for the affected trials to all three tables. Progress is written last and commits the step.
    Retries are idempotent: they compute the same rows and append only what is missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shape: WindowShape,
        transform: WindowTransform,
        log: ReadingLog,
        readings: Sequence[str],
    ) -> None:
        self._spark = spark
        self._shape = shape
        self._finish = transform
        self._log = log
        self._fields = (*_TICK_FIELDS, *readings)
        schema = _WINDOW_SCHEMA.format(
            readings="".join(f", {name} double" for name in readings)
        )
        output_schema = transform(create_small_table(spark, [], schema)).schema
        self._delivered = BatchTable(spark, f"{folder}/delivered", output_schema)
        self._open = BatchTable(spark, f"{folder}/open", schema, "trial_id")
        self._progress = BatchTable(
            spark, f"{folder}/trials", _PROGRESS_SCHEMA, "trial_id"
        )

    def advance(self, arrivals: Arrivals) -> None:
        step = 2 * arrivals.batch_no
        if self._progress.holds(step):
            return
        if self._delivered.holds(step - 1) or self._open.holds(step - 1):
            self.close(arrivals.batch_no - 1)
        readings = self._on_time(arrivals.readings)
        trial_lookup = Lookup(self._due_trials(readings, step), ["trial_id"])
        trial_count, first_step = trial_lookup.table.selectExpr(
            "count(*)", "min(first_step) FILTER (WHERE starts_over)"
        ).first()

        # Consecutive windows overlap, but their first strides contain each reading exactly once.
        open_df = self._open.pruned_to(
            trial_lookup.table.selectExpr("trial_id", "last_step AS batch")
        )
        buffered_df = trial_lookup.join(open_df).filter("batch = last_step")
        buffered_df = buffered_df.selectExpr(
            "trial_id", f"inline(slice(ticks, 1, {self._shape.stride}))"
        )
        readings = readings.union(buffered_df.drop("sample_idx"))
        if first_step is not None:
            restart_lookup = Lookup(
                trial_lookup.table.filter("starts_over").select("trial_id"),
                ["trial_id"],
            )
            history_df = self._log.table.pruned_to(restart_lookup.table).filter(
                f"batch >= {first_step // 2}"
            )
            readings = restart_lookup.join(readings, "left_anti").union(
                self._on_time(restart_lookup.join(history_df))
            )

        packed_df = cut_windows(readings, self._shape, LIVE_TIMELINE).pack(
            self._fields, keep_unfinished=True
        )
        window_exprs = dict(
            window_start_idx="window_start_idx + resume_at",
            subject_id="ticks[0].wearer",
        )
        windows_df = with_expressions(
            trial_lookup.join(packed_df), window_exprs
        ).select(*self._open.columns)
        with staged(self._spark, windows_df) as windows_df:
            is_final = f"unix_micros(window_end) < {arrivals.clock - MAX_DELAY_US}"
            self._conclude(step, windows_df, trial_lookup.table, trial_count, is_final)

    def close(self, batch_id: int) -> None:
        step = 2 * batch_id
        if not self._progress.holds(step):
            raise RuntimeError(
                "The last micro-batch is unfinished; resume the stream first"
            )
        if not self._progress.holds(step + 1):
            trials_df = with_expressions(
                self._progress.of_batch(step), {"starts_over": "false"}
            )
            self._conclude(
                step + 1,
                self._open.of_batch(step),
                trials_df,
                trials_df.count(),
                "true",
            )

    def results(self) -> DataFrame:
        is_committed = f"batch <= {self._progress.last_batch()}"
        restarts_df = self._progress.read().filter(f"starts_over AND {is_committed}")
        latest_restart_df = restarts_df.groupBy("trial_id").agg(
            *columns(_restart="max(batch)")
        )
        emitted_df = Lookup(latest_restart_df, ["trial_id"]).join(
            self._delivered.read().filter(is_committed), "left"
        )
        return emitted_df.filter("batch >= coalesce(_restart, 0)").drop(
            "batch", "_restart"
        )

    def _due_trials(self, readings: DataFrame, step: int) -> DataFrame:
        """Return the progress of each trial to process, and the `last_step` that processed it."""
        previous_df = self._progress.of_batch(
            step - 1 if self._progress.holds(step - 1) else step - 2
        )
        # Pending trials are reprocessed in every step, so the previous step contains all of them.
        pending_df = previous_df.filter("is_waiting").selectExpr("trial_id", "NULL")
        due_df = readings["trial_id", "event_time"].union(pending_df)
        # Scan earlier steps only for trials that are new or resuming after being idle.
        unmatched_df = null_safe_join(
            readings.select("trial_id").distinct(),
            previous_df,
            ["trial_id"],
            "left_anti",
        )
        progress_df = previous_df.union(self._progress.pruned_to(unmatched_df))
        needs_restart = (
            "coalesce(min(event_time) <= max_by(delivered_until, batch), false)"
        )
        agg_exprs = columns(
            resume_at=f"IF({needs_restart}, 0, coalesce(max_by(resume_at, batch), 0))",
            delivered_until=f"IF({needs_restart}, NULL, max_by(delivered_until, batch))",
            first_step=f"coalesce(min(first_step), {step})",
            starts_over=needs_restart,
            last_step="max(batch)",
            is_due="bool_or(batch IS NULL)",
        )
        combined_df = progress_df.unionByName(due_df, allowMissingColumns=True)
        return combined_df.groupBy("trial_id").agg(*agg_exprs).filter("is_due")

    def _conclude(
        self,
        step: int,
        windows_df: DataFrame,
        trials_df: DataFrame,
        trial_count: int,
        is_final: str,
    ) -> None:
        """Emit the windows that are full and final, store the rest as open, and commit progress."""
        is_full = f"{TICK_COUNT} = {self._shape.size}"
        should_emit = f"({is_full} AND {is_final})"
        run_concurrently(
            self._spark,
            lambda: self._delivered.append(
                step, self._finish(windows_df.filter(should_emit))
            ),
            lambda: self._open.append(
                step, windows_df.filter(f"NOT {should_emit}"), trial_count
            ),
        )
        updates_df = windows_df.filter(is_full).selectExpr(
            "trial_id",
            f"IF({should_emit}, window_start_idx + {self._shape.stride}, NULL) AS resume_at",
            f"IF({should_emit}, window_end, NULL) AS delivered_until",
            f"NOT {should_emit} AS is_waiting",
        )
        agg_exprs = {name: f"max({name})" for name in self._progress.columns[1:]}
        progress_df = with_expressions(trials_df, {"is_waiting": "false"})
        combined_df = progress_df.unionByName(updates_df, allowMissingColumns=True)
        self._progress.append(
            step, combined_df.groupBy("trial_id").agg(*columns(agg_exprs)), trial_count
        )

    def _on_time(self, readings: DataFrame) -> DataFrame:
        on_time_df = normalize_missing_values(readings.filter(f"NOT ({IS_LATE})"))
        return on_time_df.withColumnRenamed("subject_id", "wearer").select(
            "trial_id", *self._fields
        )
