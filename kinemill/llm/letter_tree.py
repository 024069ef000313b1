"""K-d trees over letter-count vectors, with range search for words at edit distance 1.

A substitution decrements one count and increments another; a deletion only decrements one. So a
word has at most one extra letter and one missing letter relative to a neighbour.

Count vectors are unary-encoded, with one bit per threshold, such as "has at least two e's". A tree
split is then a single bit, a bounding box is a pair of required and allowed bitmasks, and the
distance to a box is a popcount. Only 64 thresholds are kept, and letters far apart in Unicode share
an axis. Both approximations can only underestimate distances, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kinemill.llm import texts
from kinemill.llm.characters import decode

# Lower-case Latin-1 letters do not collide modulo this value.
_NUM_AXES = 96
_THRESHOLDS_PER_AXIS = 16
_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_MAX_FRONTIER_SIZE = 2**16

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def to_code_point_matrix(words: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Convert equal-length words to a matrix of code points, one row per word."""
    flat = pa.chunked_array(words).cast(pa.large_string()).combine_chunks()
    return decode(*texts.unpack(flat)).points.reshape(len(words), length)


class ThresholdEncoder(NamedTuple):
    """Maps each letter-count threshold to its bitmask, or to 0 if it was not selected."""

    bits: np.ndarray

    @classmethod
    def fit(cls, matrices: Sequence[np.ndarray]) -> ThresholdEncoder:
        """Select the 64 thresholds that split the words in the code point matrices most evenly."""
        size = _NUM_AXES * _THRESHOLDS_PER_AXIS
        counts = sum(
            np.bincount(_letter_thresholds(words).ravel(), minlength=size)
            for words in matrices
        )
        bits = np.zeros(size, np.uint64)
        bits[
            np.argsort(abs(2 * counts - sum(map(len, matrices))), kind="stable")[:64]
        ] = _BIT_MASKS
        return cls(bits)

    def vectors(self, words: np.ndarray) -> np.ndarray:
        """Encode each row of a code point matrix as a unary count vector."""
        return np.bitwise_or.reduce(self.bits[_letter_thresholds(words)], axis=1)


def _letter_thresholds(words: np.ndarray) -> np.ndarray:
    """Return the threshold index of each letter occurrence in each word."""
    axes = np.sort((words % _NUM_AXES).astype(np.int32), axis=1)
    positions = np.arange(axes.shape[1], dtype=np.int32)
    run_starts = np.where(np.diff(axes, prepend=np.int32(-1)), positions, 0)
    repeats = positions - np.maximum.accumulate(run_starts, axis=1)
    return axes * _THRESHOLDS_PER_AXIS + np.minimum(repeats, _THRESHOLDS_PER_AXIS - 1)


class KdTree(NamedTuple):
    """An array-backed k-d tree, root first. Siblings are adjacent; a leaf's `first_child` is 0."""

    first_child: np.ndarray
    split: np.ndarray
    must: np.ndarray
    may: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, leaf_size: int = 1, tight: bool = True
    ) -> KdTree:
        """Build the tree level by level, splitting each node at the threshold nearest its median.

        If `tight`, use minimal bounding boxes. Otherwise the leaf boxes partition the whole space.
        """
        levels, sizes, node_count = [], np.array([len(vectors)]), 1
        required, allowed = np.zeros(1, np.uint64), ~np.zeros(1, np.uint64)
        while len(sizes):
            starts = texts.lengths_to_bounds(sizes)[:-1]
            if tight:
                required = np.bitwise_and.reduceat(vectors, starts)
                allowed = np.bitwise_or.reduceat(vectors, starts)
            vector_bytes = vectors.astype("<u8")[:, None].view(np.uint8)
            bits = np.unpackbits(vector_bytes, axis=1, bitorder="little")
            bit_counts = np.add.reduceat(bits, starts, dtype=np.int32)
            split_bit = np.minimum(
                bit_counts, sizes[:, None] - bit_counts, dtype=np.int32
            ).argmax(axis=1)
            right_sizes = bit_counts[np.arange(len(sizes)), split_bit]
            should_split = (
                (sizes > leaf_size) & (right_sizes > 0) & (right_sizes < sizes)
            )
            first_child = np.where(
                should_split, node_count + 2 * (np.cumsum(should_split) - 1), 0
            )
            levels.append(
                (
                    first_child.astype(np.int32),
                    split := _BIT_MASKS[split_bit],
                    required,
                    allowed,
                )
            )

            child = np.repeat(first_child, sizes) + (
                vectors & np.repeat(split, sizes) > 0
            )
            is_active = np.repeat(should_split, sizes)
            vectors = vectors[is_active][np.argsort(child[is_active], kind="stable")]
            sizes, required, allowed = (
                np.column_stack(pair)[should_split].ravel()
                for pair in (
                    (sizes - right_sizes, right_sizes),
                    (required, required | split),
                    (allowed & ~split, allowed),
                )
            )
            node_count += len(sizes)
        return cls(*map(np.concatenate, zip(*levels)))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each vector is routed to."""
        nodes = np.zeros(len(vectors), np.int32)
        while (children := self.first_child[nodes]).any():
            nodes = np.where(
                children, children + (vectors & self.split[nodes] > 0), nodes
            )
        return nodes

    def search(self, vectors: np.ndarray, may_lack: int) -> PairBatches:
        """Yield batches of (vector index, leaf index) pairs for all leaves in range.

        A box is in range if the vector has at most one extra letter and at most `may_lack` missing
        letters: 1 when searching words of the same length, and 0 for words one letter shorter.
        """
        stack = [
            (np.arange(len(vectors), dtype=np.int32), np.zeros(len(vectors), np.int32))
        ]
        while stack:
            query_idx, nodes = stack.pop()
            if len(query_idx) > _MAX_FRONTIER_SIZE:
                stack += zip(np.array_split(query_idx, 2), np.array_split(nodes, 2))
                continue
            queries = vectors.take(query_idx)
            in_range = np.bitwise_count(queries & ~self.may.take(nodes)) <= 1
            in_range &= np.bitwise_count(self.must.take(nodes) & ~queries) <= may_lack
            children = self.first_child.take(nodes)
            if len(leaf_hits := np.flatnonzero(in_range & (children == 0))):
                yield query_idx.take(leaf_hits), nodes.take(leaf_hits)
            if len(internal_hits := np.flatnonzero(in_range & (children > 0))):
                query_idx = query_idx.take(internal_hits)
                children = children.take(internal_hits)
                stack.append((np.tile(query_idx, 2), np.append(children, children + 1)))


def find_one_edit_pairs(queries: np.ndarray, words: np.ndarray) -> PairBatches:
    """Yield batches of unique (query index, word index) pairs at edit distance 1.

    Queries must be the same length as the words, or one longer. Anagrams share a leaf, so to avoid
    comparing them all, candidates must match on the first or second half: one edit changes only one.
    """
    encoder = ThresholdEncoder.fit([queries, words])
    length = words.shape[1]
    tree = KdTree.build(np.unique(vectors := encoder.vectors(words)))
    leaves = tree.leaves_of(vectors).astype(np.int64)
    unique_vectors, inverse = np.unique(encoder.vectors(queries), return_inverse=True)
    anagram_index = _KeyIndex(inverse)

    prefix_len = length // 2
    suffix_len = length - length // 2
    prefix_ids = _factorize_rows(queries[:, :prefix_len], words[:, :prefix_len])
    suffix_ids = _factorize_rows(
        queries[:, queries.shape[1] - suffix_len :], words[:, prefix_len:]
    )
    prefix_index, suffix_index = (
        _KeyIndex(leaves << 32 | affix_ids[1]) for affix_ids in (prefix_ids, suffix_ids)
    )
    for vector_idx, leaf_idx in tree.search(
        unique_vectors, may_lack=int(queries.shape[1] == length)
    ):
        for pair_idx, query_idx in anagram_index.matches(vector_idx):
            leaf_keys = leaf_idx[pair_idx].astype(np.int64) << 32
            for index, affix_ids in (
                (prefix_index, prefix_ids),
                (suffix_index, suffix_ids),
            ):
                for hit_idx, word_idx in index.matches(
                    leaf_keys | affix_ids[0][query_idx]
                ):
                    is_match = _is_one_edit_apart(
                        queries[query_idx[hit_idx]], words[word_idx]
                    )
                    if index is suffix_index:
                        is_match &= (
                            prefix_ids[0][query_idx[hit_idx]] != prefix_ids[1][word_idx]
                        )
                    yield query_idx[hit_idx[is_match]], word_idx[is_match]


def _is_one_edit_apart(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Check whether each pair of rows differs by exactly one substitution or deletion."""
    if longer.shape == shorter.shape:
        return np.count_nonzero(longer != shorter, axis=1) == 1
    seen_mismatch = np.logical_or.accumulate(longer[:, :-1] != shorter, axis=1)
    return ~(seen_mismatch & (longer[:, 1:] != shorter)).any(axis=1)


def _factorize_rows(first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """Assign an integer id to each row of two matrices, with equal rows sharing an id."""
    rows = np.vstack([first, second])
    _, row_ids = texts.distinct(
        texts.pack(rows.ravel(), np.arange(len(rows) + 1) * rows[0].nbytes)
    )
    return np.split(row_ids, [len(first)])


class _KeyIndex:
    """A sorted index from each key to the positions where it occurs."""

    def __init__(self, keys: np.ndarray) -> None:
        self._positions = np.argsort(keys, kind="stable")
        self._keys, counts = np.unique(keys, return_counts=True)
        self._bounds = texts.lengths_to_bounds(counts)

    def matches(self, query_keys: np.ndarray) -> PairBatches:
        """Yield bounded batches of (query position, indexed position) pairs with equal keys."""
        groups = np.searchsorted(self._keys[:-1], query_keys)
        query_idx = np.flatnonzero(self._keys[groups] == query_keys)
        starts = self._bounds[groups[query_idx]]
        bounds = texts.lengths_to_bounds(self._bounds[groups[query_idx] + 1] - starts)
        for batch_start in range(0, bounds[-1], _MAX_FRONTIER_SIZE):
            pair_idx = np.arange(
                batch_start, min(batch_start + _MAX_FRONTIER_SIZE, bounds[-1])
            )
            segment_idx = texts.segment_ids(
                np.clip(bounds, batch_start, pair_idx[-1] + 1)
            )
            yield query_idx[segment_idx], self._positions[
                starts[segment_idx] + pair_idx - bounds[segment_idx]
            ]
