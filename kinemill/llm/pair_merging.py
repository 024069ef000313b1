"""Encode pieces of text with BPE by repeatedly merging the lowest-ranked adjacent pair.

Nearly all pieces are short and use a vectorized merge, where each pass merges one pair in every
piece. Long pieces would need too many passes, so they are merged individually using a heap. Both
paths break rank ties leftmost first, and a piece that is already a token is never split.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinemill.llm import texts

_SHORT_PIECE_BYTES = 64
# A task's cache is reset once its pieces and their token ids exceed this size.
_CACHE_BYTES = 2**22
# Sentinel token id. It ranks after all real tokens and never merges.
_NO_MERGE = 2**31 - 1
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class PairMerger:
    """A BPE encoder holding the vocabulary's `tokens` by id and a merge table for pairs of ids."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        rank_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(rank_to_token.get, range(max(rank_to_token) + 1)), pa.large_binary()
        )
        self._id_of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        merges[_NO_MERGE << 32 | _NO_MERGE] = _NO_MERGE
        self._pairs, self._joins = np.array(sorted(merges.items())).T.copy()
        self._join_of_bytes = self._join(self._id_of_byte[:, None], self._id_of_byte)

    def merge(self, pieces: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token ids for each piece. Pieces must be non-empty."""
        piece_ids = pc.index_in(pieces, self.tokens).fill_null(_NO_MERGE).to_numpy()
        is_token = piece_ids != _NO_MERGE
        is_long = ~is_token & (pc.binary_length(pieces).to_numpy() > _SHORT_PIECE_BYTES)
        token_idx, long_idx, short_idx = map(
            np.flatnonzero, (is_token, is_long, ~is_token & ~is_long)
        )
        merged = [
            pa.ListArray.from_arrays(
                np.arange(len(token_idx) + 1), piece_ids[token_idx]
            ),
            pa.array(
                [merge_pairs(p.as_py(), self._ranks) for p in pieces.take(long_idx)],
                _TOKEN_IDS_TYPE,
            ),
            self._merge_side_by_side(*texts.unpack(pieces.take(short_idx))),
        ]
        return pa.concat_arrays(merged).take(
            np.argsort(np.concatenate([token_idx, long_idx, short_idx]))
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._joins[indices], _NO_MERGE)

    def _merge_side_by_side(self, data: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
        # Append a sentinel to each piece to prevent merges across piece boundaries.
        ends = bounds[1:]
        merges = self._join_of_bytes[data, np.roll(data, -1)]
        merges[ends - 1] = _NO_MERGE
        ids, merges = (
            np.insert(arr, ends, _NO_MERGE) for arr in (self._id_of_byte[data], merges)
        )
        lengths = np.diff(bounds) + 1
        positions = np.arange(len(ids))
        output_ids = ids.astype(np.int32)
        while len(lengths):
            best = np.minimum.reduceat(
                merges << 32 | np.arange(len(ids)), lengths.cumsum() - lengths
            )
            can_merge = best >> 32 != _NO_MERGE
            merged_ids, idx = np.divmod(best[can_merge], 2**32)
            output_ids[positions[idx]], output_ids[positions[idx + 1]] = (
                merged_ids,
                _NO_MERGE,
            )
            ids[idx] = merged_ids
            merges[idx - 1] = self._join(ids[idx - 1], merged_ids)
            merges[idx] = self._join(merged_ids, ids[idx + 2])
            is_active = np.repeat(can_merge, lengths)
            is_active[idx + 1] = False
            ids, merges, positions, lengths = (
                ids[is_active],
                merges[is_active],
                positions[is_active],
                lengths[can_merge] - 1,
            )
        token_positions = np.flatnonzero(output_ids != _NO_MERGE)
        offsets = np.searchsorted(token_positions, bounds + np.arange(len(bounds)))
        return pa.ListArray.from_arrays(offsets, output_ids[token_positions])


class MergeCache:
    """A memory-bounded, per-task cache of the token ids for each piece."""

    def __init__(self, merger: PairMerger, max_bytes: int = _CACHE_BYTES) -> None:
        self._merger, self._max_bytes = merger, max_bytes
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def merge(self, pieces: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token ids for each piece. Pieces must be distinct and non-empty."""
        cache_idx = pc.index_in(pieces, self._pieces).fill_null(-1).to_numpy().copy()
        misses = pieces.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._pieces) + np.arange(len(misses))
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids = pa.concat_arrays([self._ids, self._merger.merge(misses)])
        ids = self._ids.take(cache_idx)
        if self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            self._pieces, self._ids = pieces, ids
        return ids


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the token ids for one piece in O(n log n) time, which scales to megabyte inputs."""
    get_rank, size = ranks.get, len(piece)
    if (token_id := get_rank(piece)) is not None:
        return [token_id]
    # `ends[i]` is the end offset of the part starting at byte `i`, or 0 if no part starts there.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        prev_start = prev_starts[start]
        next_end = ends[end]
        if start and (rank := get_rank(piece[prev_start:end])) is not None:
            heapq.heappush(heap, (rank, prev_start, start, end))
        if next_end and (rank := get_rank(piece[start:next_end])) is not None:
            heapq.heappush(heap, (rank, start, end, next_end))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
