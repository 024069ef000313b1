"""Running device health metrics for each live trial."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from kinemill.functions.numbers import finite
from kinemill.functions.sql import columns
from kinemill.operators.joins import null_safe_join
from kinemill.operators.trials import SHORTEST_S
from kinemill.schema import CHANNELS
from kinemill.sources.batches import BatchTable, newest
from kinemill.sources.storage import staged
from kinemill.streaming.feeds import for_each_batch
from kinemill.streaming.readings import IS_LATE, ReadingLog, without_repeats

_FLAGGED_SCHEMA = """reading_id bigint, trial_id string, event_time timestamp,
    received_at timestamp, has_gap boolean"""
_SCHEMA = """
    trial_id string, reading_count bigint, late_count bigint, incomplete_count bigint,
    first_event timestamp, last_event timestamp, duration_s double, approx_hz double"""
# Output column -> (per-reading expression, aggregate function that also merges partial results).
_AGGREGATIONS = {
    "reading_count": ("1", "sum"),
    "late_count": (f"int({IS_LATE})", "sum"),
    "incomplete_count": ("int(has_gap)", "sum"),
    "first_event": ("event_time", "min"),
    "last_event": ("event_time", "max"),
}


def trial_health(readings: DataFrame) -> DataFrame:
    """Compute the duration, sampling rate, sensor gaps and late arrivals for each trial."""
    return _add_sampling_rate(
        _aggregate_by_trial(without_repeats(_flag_sensor_gaps(readings)))
    )


def _flag_sensor_gaps(readings: DataFrame) -> DataFrame:
    has_gap = " OR ".join(f"{finite(name)} IS NULL" for name in CHANNELS)
    return readings.selectExpr(
        "reading_id", "trial_id", "event_time", "received_at", f"{has_gap} AS has_gap"
    )


def _aggregate_by_trial(flagged_readings: DataFrame) -> DataFrame:
    agg_exprs = {
        name: f"{agg_fn}({expr})" for name, (expr, agg_fn) in _AGGREGATIONS.items()
    }
    return flagged_readings.groupBy("trial_id").agg(*columns(agg_exprs))


def _add_sampling_rate(totals: DataFrame) -> DataFrame:
    seconds = f"greatest((unix_micros(last_event) - unix_micros(first_event)) / 1e6, {SHORTEST_S})"
    with_duration = totals.selectExpr(
        "*", f"IF(reading_count > 1, {seconds}, NULL) AS duration_s"
    )
    return with_duration.selectExpr(
        "*", "(reading_count - 1) / duration_s AS approx_hz"
    )


class HealthMonitor:
    """A streaming job that maintains one current `trial_health` row per trial.

    Each micro-batch appends updated totals for the affected trials, superseding their earlier rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._log = ReadingLog(spark, f"{folder}/readings", _FLAGGED_SCHEMA)
        self._table = BatchTable(spark, f"{folder}/trials", _SCHEMA, "trial_id")

    def writer(self, readings: DataFrame) -> DataStreamWriter:
        """Return the job's stream writer, ready to start. Readings may arrive out of order."""
        return for_each_batch(_flag_sensor_gaps(readings), self._folder, self._add)

    def results(self) -> DataFrame:
        """Return the latest row for each trial."""
        return newest(self._table.read(), "trial_id").drop("batch")

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        if self._table.holds(batch_id):
            return
        merge_exprs = {
            name: f"{agg_fn}({name})" for name, (_, agg_fn) in _AGGREGATIONS.items()
        }
        with staged(
            self._spark, _aggregate_by_trial(self._log.admit(batch, batch_id).readings)
        ) as batch_totals:
            history = null_safe_join(
                self._table.pruned_to(batch_totals),
                batch_totals,
                ["trial_id"],
                "left_semi",
            )
            previous_totals = newest(history, "trial_id").select(*batch_totals.columns)
            totals = (
                previous_totals.union(batch_totals)
                .groupBy("trial_id")
                .agg(*columns(merge_exprs))
            )
            self._table.append(
                batch_id, _add_sampling_rate(totals), batch_totals.count()
            )
