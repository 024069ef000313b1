"""Helpers for processing Arrow batches of variable-length signals as NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return lists.value_lengths().fill_null(0).to_numpy()


def group_by_length(
    lengths: np.ndarray, shortest: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (list indices, value indices) for each distinct length of at least `shortest`.

    Indexing the flattened values with the value indices gives a matrix with one list per row.
    """
    offsets = lengths_to_offsets(lengths)
    for length in np.unique(lengths[lengths >= shortest]):
        list_indices = np.flatnonzero(lengths == length)
        yield list_indices, offsets[list_indices, None] + np.arange(length)
