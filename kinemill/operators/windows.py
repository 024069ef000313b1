"""Sliding windows with a fixed number of rows over each trial.

Samples are shuffled once, then exploded into their windows and aggregated within the same
partition. A window inherits whichever annotation columns the samples have, so dropping one
beforehand prunes it from the scan.

Annotations are free text and rarely change within a trial, so they are dictionary-encoded. Samples
carry only a code, and each block of a trial gets a *dictionary*, one row per code, for decoding.

A *packed* window holds its samples in `ticks`, an array of structs in time order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinemill.functions.labels import dominant_phase_aggs, encode_phase
from kinemill.functions.sql import columns, identifier, with_expressions
from kinemill.operators.ordering import Division, number_rows, count_rows_by_cut_point
from kinemill.schema import ANNOTATION_COLUMNS, READINGS, WINDOW_KEY
from kinemill.settings import WindowShape

TICK_COUNT = "coalesce(array_size(ticks), 0)"
CODE_COLLISION_MESSAGE = "Different annotations of a trial share a 64-bit code"
_BLOCK_WINDOW_KEY = ("trial_id", "block_start", "window_start_idx")
_OVER_CODE = "OVER (PARTITION BY trial_id, block_start, _code)"
_DECODED_LABELS = f"""IF(count(_labels) {_OVER_CODE} = 1, first(_labels, true) {_OVER_CODE},
    raise_error('{CODE_COLLISION_MESSAGE}'))"""


@dataclass(frozen=True)
class Timeline:
    """The sort order for a type of sample, and the names of its window start and end columns."""

    clock: str
    instant: str
    tie_breakers: tuple[str, ...]
    start: str
    end: str
    division: Division | None = None

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns for samples returned by `with_instant`."""
        return ("_instant", *self.tie_breakers)

    def with_instant(self, samples: DataFrame) -> DataFrame:
        """Add `_instant`, the sortable form of the timestamp."""
        return samples.selectExpr("*", f"{self.instant} AS _instant")

    def divided(self, samples: DataFrame, *shapes: WindowShape) -> "Timeline":
        """Return a timeline specific to these samples, with block boundaries for all `shapes`.

        The boundaries for long trials are computed eagerly and reused for every window table.
        """
        lookahead = max(shape.size for shape in shapes) - 1
        if self.division and self.division.lookahead >= lookahead:
            return self
        division = Division(
            self.with_instant(samples), ["trial_id"], self.order, lookahead
        )
        return replace(self, division=division)

    def tally(self, samples: DataFrame, *group_by: str, **aggregates: str) -> DataFrame:
        """Count samples by trial, annotations (`_labels`) and cut point, as input to `tallied`.

        Callers can add their own grouping keys and aggregates to share the scan.
        """
        rows, dictionary_cols = dictionary_encode_labels(samples, self)
        return count_rows_by_cut_point(
            rows,
            ["trial_id", *(dictionary_cols or ()), *group_by],
            self.order,
            **aggregates,
        )

    def tallied(
        self, samples: DataFrame, shape: WindowShape, row_counts: DataFrame
    ) -> "Timeline":
        """Like `divided`, but reuse a materialized `tally` result for counts and dictionaries."""
        rows, _ = dictionary_encode_labels(samples, self)
        division = Division(rows, ["trial_id"], self.order, shape.size - 1, row_counts)
        return replace(self, division=division)


# NaN sorts after every number, which puts samples without a timestamp last.
RECORDED_TIMELINE = Timeline(
    clock="timestamp_ms",
    instant="coalesce(timestamp_ms, double('nan'))",
    tie_breakers=("source_file", "line_no"),
    start="window_start_ms",
    end="window_end_ms",
)
LIVE_TIMELINE = Timeline(
    clock="event_time",
    instant="event_time",
    tie_breakers=("reading_id",),
    start="window_start",
    end="window_end",
)


def with_sample_index(
    samples: DataFrame, timeline: Timeline = RECORDED_TIMELINE
) -> DataFrame:
    """Add `sample_idx`, each sample's 0-based index within its trial."""
    sortable = timeline.with_instant(samples)
    return number_rows(sortable, ["trial_id"], timeline.order, "sample_idx").drop(
        "_instant"
    )


@dataclass(frozen=True)
class Windows:
    """Indexed samples and dictionary rows from `cut_windows`, ready to be aggregated or packed."""

    samples: DataFrame
    shape: WindowShape
    timeline: Timeline

    def derive(self, expressions: Mapping[str, str]) -> "Windows":
        """Add or replace sample columns after the shuffle and before exploding into windows."""
        return replace(self, samples=with_expressions(self.samples, expressions))

    def aggregate(self, aggregates: Mapping[str, str] | None = None) -> DataFrame:
        """Return one row per full window with its key, metadata and the numeric SQL `aggregates`.

        Aggregates may reference `tick_no`, a sample's 0-based index within the window. An aggregate
        replaces the metadata column of the same name.
        """
        return self._gathered(
            self._measures() | dict(aggregates or {}), self.shape.size
        )

    def pack(
        self,
        fields: Sequence[str] = READINGS,
        aggregates: Mapping[str, str] | None = None,
        keep_unfinished: bool = False,
    ) -> DataFrame:
        """Like `aggregate`, but also add `ticks`. `keep_unfinished` keeps trailing partial windows."""
        tick = f"struct(sample_idx, {', '.join(map(identifier, fields))})"
        agg_exprs = self._measures() | dict(aggregates or {})
        agg_exprs["ticks"] = "sort_array(collect_list(_tick))"
        min_rows = 1 if keep_unfinished else self.shape.size
        return self.derive({"_tick": tick})._gathered(agg_exprs, min_rows)

    def _gathered(self, agg_exprs: Mapping[str, str], min_rows: int) -> DataFrame:
        agg_cols = columns(agg_exprs, _rows="count(tick_no)")
        annotation_exprs = {}
        if "_labels" in self.samples.columns:
            # Each dictionary row passes through the aggregation as its own group.
            agg_cols += columns(_code="max(IF(coalesce(tick_no, 0) = 0, _code, NULL))")
            windows = self._ticks("_labels IS NOT NULL").groupBy(
                *_BLOCK_WINDOW_KEY, "_labels"
            )
            windows = windows.agg(*agg_cols).withColumn(
                "_labels", F.expr(_DECODED_LABELS)
            )
            annotation_exprs = {
                name: f"_labels.{name}" for name in windows.select("_labels.*").columns
            }
        else:
            windows = self._ticks("false").groupBy(*_BLOCK_WINDOW_KEY).agg(*agg_cols)
        output_exprs = annotation_exprs | {name: identifier(name) for name in agg_exprs}
        return windows.filter(f"_rows >= {min_rows}").selectExpr(
            *WINDOW_KEY, *output_exprs.values()
        )

    def _ticks(self, is_dictionary_row: str) -> DataFrame:
        """Explode to one row per sample and window. Dictionary rows appear once, with null `tick_no`."""
        size, stride = self.shape.size, self.shape.stride
        # A sample belongs to the latest window (0 strides back) and any earlier ones that cover it.
        strides_back = (
            f"IF({is_dictionary_row}, array(NULL), sequence(0, {(size - 1) // stride}))"
        )
        tick_no = f"_offset + _back * {stride}"
        return (
            self.samples.selectExpr("*", f"int(sample_idx % {stride}) AS _offset")
            .selectExpr("*", f"explode_outer({strides_back}) AS _back")
            .selectExpr(
                "*",
                f"{tick_no} AS tick_no",
                f"sample_idx - ({tick_no}) window_start_idx",
            )
            .filter(
                f"""tick_no IS NULL OR tick_no < {size}
                    AND window_start_idx >= block_start AND window_start_idx < block_end"""
            )
        )

    def _measures(self) -> dict[str, str]:
        """Return SQL for metadata aggregated over a window rather than taken from its first sample."""
        time_col = self.timeline.clock
        last_tick = self.shape.size - 1
        phase_aggs = (
            dominant_phase_aggs("_phase", "tick_no")
            if "_phase" in self.samples.columns
            else {}
        )
        return phase_aggs | {
            self.timeline.start: f"max(IF(tick_no = 0, {time_col}, NULL))",
            self.timeline.end: f"max(IF(tick_no = {last_tick}, {time_col}, NULL))",
        }


def cut_windows(
    samples: DataFrame,
    shape: WindowShape,
    timeline: Timeline = RECORDED_TIMELINE,
    lag_exprs: Mapping[str, str] | None = None,
) -> Windows:
    """Split each trial into sliding windows in time order. Time gaps are ignored.

    `lag_exprs` maps output column names to expressions evaluated on the previous sample. Their
    values are undefined at tick 0, where the previous sample is outside the window.
    """
    rows, dictionary_cols = dictionary_encode_labels(samples, timeline)
    division = timeline.divided(samples, shape).division
    return Windows(
        division.number(rows, "sample_idx", lag_exprs, dictionary_cols), shape, timeline
    )


def dictionary_encode_labels(
    samples: DataFrame, timeline: Timeline
) -> tuple[DataFrame, tuple[str, str] | None]:
    """Return the samples with label codes added, and the dictionary's (code, value) columns, if any."""
    annotations = [name for name in ANNOTATION_COLUMNS if name in samples.columns]
    encoding_exprs, dictionary_cols = {}, None
    if annotations:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in annotations)
        encoding_exprs = {
            "_code": f"xxhash64({hash_inputs})",
            "_labels": f"struct({', '.join(annotations)})",
        }
        dictionary_cols = "_code", "_labels"
    if "motion_phase" in samples.columns:
        encoding_exprs["_phase"] = encode_phase("motion_phase")
    return (
        with_expressions(timeline.with_instant(samples), encoding_exprs),
        dictionary_cols,
    )


def unpack(
    windows: DataFrame, keys: Sequence[str], fields: Sequence[str] = READINGS
) -> DataFrame:
    """Explode packed windows into one row per tick, with `keys`, `tick_no` and `fields`."""
    # A plain explode makes Spark infer a filter on `ticks`, which would run a UDF twice.
    return (
        windows.selectExpr(*keys, "posexplode_outer(ticks) AS (tick_no, tick)")
        .filter("tick_no IS NOT NULL")
        .selectExpr(*keys, "tick_no", *(f"tick.{name}" for name in fields))
    )


def one_array_per_reading(windows: DataFrame) -> DataFrame:
    """Replace `ticks` in packed windows with one array column per channel and angle."""
    return windows.selectExpr(
        "* EXCEPT (ticks)", *(f"ticks.{name}" for name in READINGS)
    )


def filter_by_motion_phase(
    windows: DataFrame, phases: Sequence[str] | None = None, min_purity: float = 0.0
) -> DataFrame:
    """Filter windows by dominant motion phase and minimum purity. `phases=None` allows any phase."""
    pure_windows = windows.filter(F.col("motion_phase_purity") >= min_purity)
    return (
        pure_windows
        if phases is None
        else pure_windows.filter(F.col("motion_phase").isin(list(phases)))
    )
