"""Window feature computation on Arrow batches, for features that already require Python.

Spark shuffles and sorts the samples as in `cut_windows`. Each sample is then sent to Python once,
and a window is a slice of its block. Packing first would duplicate each sample for every window
and require another sort to aggregate the copies.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kinemill.functions.sql import identifier
from kinemill.operators.windows import (
    CODE_COLLISION_MESSAGE,
    Timeline,
    dictionary_encode_labels,
)
from kinemill.schema import MOTION_PHASES
from kinemill.settings import WindowShape

# Maps time-ordered samples and window start indices to feature columns with one row per window.
Measure = Callable[[pa.RecordBatch, np.ndarray], Sequence[pa.Array | np.ndarray]]
Batches = Iterator[pa.RecordBatch]

# Large enough to amortize NumPy call overhead, while bounding memory use for overlapping windows.
_TICKS_AT_ONCE = 65_536


def measure_windows(
    samples: DataFrame,
    shape: WindowShape,
    timeline: Timeline,
    fields: Sequence[str],
    measure: Measure,
    feature_schema: str,
) -> DataFrame:
    """Return one row per full window: the `cut_windows` key and metadata, then `feature_schema`.

    `measure` receives the sample columns listed in `fields`.
    """
    windows = measure_shapes(
        samples, [(shape, measure)], timeline, fields, feature_schema
    )
    return windows.drop("_shape")


def measure_shapes(
    samples: DataFrame,
    measures: Sequence[tuple[WindowShape, Measure]],
    timeline: Timeline,
    fields: Sequence[str],
    feature_schema: str,
) -> DataFrame:
    """Like `measure_windows`, for several shapes in one shuffle. `_shape` is their 0-based index."""
    rows, dictionary_cols = dictionary_encode_labels(samples, timeline)
    shapes = (shape for shape, _ in measures)
    blocks = timeline.divided(samples, *shapes).division.arrange(rows, dictionary_cols)
    time_col, fields = timeline.clock, list(dict.fromkeys(fields))
    encoded_cols = [
        name for name in ("_code", "_labels", "_phase") if name in blocks.columns
    ]
    required_cols = dict.fromkeys(
        ["trial_id", "block_start", "block_end", time_col, *encoded_cols, *fields]
    )
    blocks = blocks.select(*map(identifier, required_cols))

    schema = StructType([blocks.schema["trial_id"]]).add("window_start_idx", "long")
    for field in blocks.schema["_labels"].dataType if dictionary_cols else ():
        schema.add(field.name, field.dataType)
    if "_phase" in encoded_cols:
        schema.add("motion_phase", "string").add("motion_phase_purity", "double")
    for name in (timeline.start, timeline.end):
        schema.add(name, blocks.schema[time_col].dataType)
    schema = StructType([*schema, *StructType.fromDDL(feature_schema)]).add(
        "_shape", "long"
    )
    output_cols = schema.names

    def compute_window_features(batch: pa.RecordBatch, shape_idx: int) -> Batches:
        shape, measure = measures[shape_idx]
        ticks, starts, metadata = _locate_windows(batch, shape)
        chunk_size = max(_TICKS_AT_ONCE // shape.size, 1)
        for offset in range(0, len(starts), chunk_size):
            chunk_starts = starts[offset : offset + chunk_size]
            values = [column.slice(offset, chunk_size) for column in metadata]
            if "_phase" in encoded_cols:
                values += _dominant_phases(
                    ticks["_phase"].to_numpy(), chunk_starts, shape.size
                )
            values += [
                ticks[time_col].take(chunk_starts),
                ticks[time_col].take(chunk_starts + shape.size - 1),
            ]
            chunk = ticks.select(fields).slice(
                chunk_starts[0], chunk_starts[-1] - chunk_starts[0] + shape.size
            )
            values += [
                *measure(chunk, chunk_starts - chunk_starts[0]),
                pa.repeat(shape_idx, len(chunk_starts)),
            ]
            yield pa.record_batch(values, names=output_cols)

    def process_partition(batches: Batches) -> Batches:
        for batch in _align_batches_to_blocks(batches):
            for shape_idx in range(len(measures)):
                yield from compute_window_features(batch, shape_idx)

    return blocks.mapInArrow(process_partition, schema)


def pack_ticks(ticks: pa.RecordBatch, starts: np.ndarray, size: int) -> pa.Array:
    """Build the packed `ticks` column for the windows starting at the given row indices."""
    indices = (starts[:, None] + np.arange(size)).ravel()
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * size
    return pa.ListArray.from_arrays(offsets, ticks.take(indices).to_struct_array())


def _is_block_start(rows: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask marking the first row of each block."""
    trial_codes = pc.dictionary_encode(
        rows["trial_id"], null_encoding="encode"
    ).indices.to_numpy()
    is_boundary = (np.diff(trial_codes) != 0) | (
        np.diff(rows["block_start"].to_numpy()) != 0
    )
    return np.concatenate([[True], is_boundary])


def _align_batches_to_blocks(batches: Batches) -> Batches:
    """Rebatch the rows so that no block spans two batches."""
    buffer = []
    for batch in filter(len, batches):
        last_block_start = np.flatnonzero(_is_block_start(batch))[-1]
        if (
            last_block_start
            and sum(map(len, buffer)) + last_block_start >= _TICKS_AT_ONCE // 2
        ):
            yield pa.concat_batches([*buffer, batch.slice(0, last_block_start)])
            buffer, batch = [], batch.slice(last_block_start)
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _locate_windows(
    rows: pa.RecordBatch, shape: WindowShape
) -> tuple[pa.RecordBatch, np.ndarray, list[pa.Array]]:
    """Return the samples, window start indices, and window keys and annotations of whole blocks."""
    block_ids = np.cumsum(_is_block_start(rows))
    dictionary = None
    if "_labels" in rows.column_names:
        is_dictionary_row = rows["_labels"].is_valid().to_numpy(zero_copy_only=False)
        dictionary = (
            rows.select(["_code", "_labels"]).filter(is_dictionary_row),
            block_ids[is_dictionary_row],
        )
        rows = rows.drop_columns(["_labels"]).filter(~is_dictionary_row)
        block_ids = block_ids[~is_dictionary_row]
    block_sizes = np.bincount(block_ids)
    row_idx = np.arange(len(block_ids))
    block_ends = np.cumsum(block_sizes)[block_ids]
    sample_idx = (
        rows["block_start"].to_numpy() + row_idx - (block_ends - block_sizes[block_ids])
    )
    is_owned = sample_idx < rows["block_end"].to_numpy()
    is_full = row_idx + shape.size <= block_ends
    starts = np.flatnonzero((sample_idx % shape.stride == 0) & is_owned & is_full)
    metadata = [rows["trial_id"].take(starts), pa.array(sample_idx[starts])]
    if dictionary:
        metadata += _decode_annotations(
            *dictionary, rows["_code"].to_numpy()[starts], block_ids[starts]
        ).flatten()
    return rows, starts, metadata


def _decode_annotations(
    dictionary: pa.RecordBatch,
    dictionary_block_ids: np.ndarray,
    codes: np.ndarray,
    block_ids: np.ndarray,
) -> pa.Array:
    """Look up the annotations for each code in its block's dictionary."""
    unique_codes, code_indices = np.unique(
        dictionary["_code"].to_numpy(), return_inverse=True
    )
    entry_keys, entry_indices = np.unique(
        dictionary_block_ids * len(unique_codes) + code_indices, return_index=True
    )
    if len(entry_keys) < len(dictionary):
        raise ValueError(CODE_COLLISION_MESSAGE)
    lookup_keys = block_ids * len(unique_codes) + np.searchsorted(unique_codes, codes)
    return dictionary["_labels"].take(
        entry_indices[np.searchsorted(entry_keys, lookup_keys)]
    )


def _dominant_phases(
    codes: np.ndarray, starts: np.ndarray, size: int
) -> list[pa.Array]:
    """Return each window's most frequent phase and its purity. Break ties by first occurrence."""
    matches = np.equal.outer(
        range(len(MOTION_PHASES)), codes[starts[:, None] + np.arange(size)]
    )
    counts = matches.sum(axis=2)
    dominant_codes = (counts * (size + 1) - matches.argmax(axis=2)).argmax(axis=0)
    return [
        pa.array(MOTION_PHASES).take(dominant_codes),
        pa.array(counts.max(axis=0) / size),
    ]
