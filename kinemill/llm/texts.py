"""Helpers for processing Arrow batches of texts as flat arrays.

Multiple texts share one array of bytes or tokens. The `bounds` offset array has one more entry
than there are texts, and text `i` spans the slice `bounds[i]:bounds[i + 1]`.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = b" \t\n\x0b\x0c\r"
# ASCII letters and digits, plus all bytes of non-ASCII characters.
ALPHANUMERIC = bytes(byte for byte in range(256) if byte > 127 or chr(byte).isalnum())

_CHUNK_BYTES = 2**20


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts, with token start offsets and per-text bounds."""

    values: pa.LargeBinaryArray
    starts: np.ndarray
    bounds: np.ndarray


def sanitize_text(text: Column | str) -> Column:
    """Coerce text to valid UTF-8 and replace null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    text: Column | str,
    func: Callable[[pa.LargeStringArray], pa.Array],
    result_type: str,
) -> Column:
    """Apply `func` to chunks of texts, returning one value per text. Nulls are passed as empty."""

    @F.arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([func(chunk) for chunk in iter_chunks(texts)])

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into each filter on its result.
    return map_batches.asNondeterministic()(sanitize_text(text))


def skip_consecutive_duplicates(
    func: Callable[[pa.LargeStringArray], pa.Array],
) -> Callable[[pa.LargeStringArray], pa.Array]:
    """Wrap `func` to reuse its result for consecutive duplicate texts, even across chunks."""
    last_text, last_result = pa.nulls(1, pa.large_string()), []

    def wrapper(chunk: pa.LargeStringArray) -> pa.Array:
        nonlocal last_text, last_result
        if not len(chunk):
            return func(chunk)
        previous_texts = pa.concat_arrays([last_text, chunk[:-1]])
        is_new = np.asarray(pc.not_equal(chunk, previous_texts).fill_null(True))
        new_results = [func(chunk.filter(is_new))] if is_new.any() else []
        results = pa.concat_arrays(last_result + new_results).take(
            is_new.cumsum() + len(last_result) - 1
        )
        last_text, last_result = chunk[-1:], [results[-1:]]
        return results

    return wrapper


def iter_chunks(texts: pa.Array) -> Iterator[pa.LargeStringArray]:
    """Yield chunks of about 1 MiB. Texts are never split, so a long text yields a larger chunk."""
    texts = texts.cast(pa.large_string())
    _, bounds = unpack(texts)
    split_points = np.flatnonzero(np.diff(bounds[:-1] // _CHUNK_BYTES)) + 1
    for start, end in pairwise([0, *split_points, len(texts)]):
        yield texts[start:end]


def unpack(
    texts: pa.LargeStringArray | pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their bounds."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and bounds. Inverse of `unpack`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def build_byte_mask(members: bytes) -> np.ndarray:
    """Build a boolean lookup table marking the byte values in `members`."""
    return np.isin(np.arange(256), list(members))


def split_runs(
    data: np.ndarray,
    bounds: np.ndarray,
    char_classes: np.ndarray,
    offsets: np.ndarray | None = None,
) -> Tokens:
    """Split each text into maximal runs of one character class, dropping runs of class 0.

    `char_classes` and `bounds` use byte positions, or character positions if `offsets` gives the
    byte offset of each character.
    """
    is_boundary = np.ones(len(char_classes) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(char_classes[run_bounds[:-1]])
    starts = run_bounds[token_indices]
    runs = pack(data, run_bounds if offsets is None else offsets[run_bounds])
    return Tokens(runs.take(token_indices), starts, np.searchsorted(starts, bounds))


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `values`, returning the distinct values and each input's index in them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each position."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values or rows in each segment. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(bounds))
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], axis=0, dtype=dtype)
    return sums
