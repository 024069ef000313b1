"""Lossless subword tokenization: split tokens into short word pieces.

Each token is terminated with a space, which no token contains, so its last piece marks its end.
Every single byte is in the vocabulary as a fallback, so any token can be split.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinemill.llm import texts

_END_OF_TOKEN = ord(" ")
_MAX_PIECE_LENGTH = 4
# Long tokens are split into segments of this many bytes, and matching is vectorized across them.
_SEGMENT_LENGTH = 32


class WordPieces:
    """A vocabulary of the given pieces followed by all single bytes. Piece ids index `values`."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.values = list(
            dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))])
        )
        self._sizes = np.array([len(piece) for piece in self.values])
        # A lookup key packs a piece's bytes into an integer; a high sentinel bit marks its length.
        self._keys = pa.array(
            [int.from_bytes(piece + b"\1", "little") for piece in self.values]
        )

    def split(self, tokens: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Split tokens by greedy longest match, returning piece ids and per-token offsets."""
        lookahead, bounds = _spell(tokens)
        segment_bounds = texts.lengths_to_bounds(-(-np.diff(bounds) // _SEGMENT_LENGTH))
        token = texts.segment_ids(segment_bounds)
        pos = (
            bounds[token]
            + (np.arange(len(token)) - segment_bounds[token]) * _SEGMENT_LENGTH
        )
        end = np.minimum(pos + _SEGMENT_LENGTH, bounds[token + 1])
        sizes = np.arange(_MAX_PIECE_LENGTH, 0, -1)[:, None]
        matched_ids = np.full(len(lookahead), -1, np.int32)
        while len(pos):
            sentinels = 1 << 8 * np.minimum(sizes, end - pos)
            keys = lookahead[pos] & sentinels - 1 | sentinels
            ids = pc.index_in(keys.ravel(), self._keys).fill_null(-1).to_numpy()
            longest, *shorter = ids.reshape(keys.shape)
            for fallback in shorter:
                longest = np.where(longest < 0, fallback, longest)
            matched_ids[pos] = longest
            pos = pos + self._sizes[longest]
            pos, end = pos[pos < end], end[pos < end]
        starts = np.flatnonzero(matched_ids >= 0)
        return matched_ids[starts], np.searchsorted(starts, bounds)

    def uses(self, tokens: pa.LargeBinaryArray, counts: np.ndarray) -> Iterator[tuple]:
        """Yield the pieces and their frequencies in the split tokens, weighted by `counts`."""
        ids, bounds = self.split(tokens)
        piece_counts = np.bincount(
            ids, np.repeat(counts, np.diff(bounds)), len(self.values)
        )
        yield pa.array(self.values), piece_counts.astype(np.int64)


def possible_pieces(tokens: pa.LargeBinaryArray, counts: np.ndarray) -> Iterator[tuple]:
    """Yield the byte n-grams and their `counts`-weighted frequencies for each length above one."""
    lookahead, bounds = _spell(tokens)
    token = texts.segment_ids(bounds)
    remaining = bounds[token + 1] - np.arange(len(lookahead))
    for size in range(2, _MAX_PIECE_LENGTH + 1):
        starts = np.flatnonzero(remaining >= size)
        ngrams, index = texts.distinct(pa.array(lookahead[starts] & 256**size - 1))
        data = (
            ngrams.to_numpy()
            .view(np.uint8)
            .reshape(-1, _MAX_PIECE_LENGTH)[:, :size]
            .ravel()
        )
        ngram_counts = np.bincount(index, counts[token[starts]]).astype(np.int64)
        yield texts.pack(data, np.arange(len(ngrams) + 1) * size), ngram_counts


def _spell(tokens: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Append token terminators; return a packed lookahead integer per byte, and token offsets."""
    data, bounds = texts.unpack(tokens)
    terminated = np.insert(data, bounds[1:], _END_OF_TOKEN)
    padded = np.pad(terminated, (0, _MAX_PIECE_LENGTH))
    lookahead = np.ndarray(
        len(terminated), f"<u{_MAX_PIECE_LENGTH}", padded, strides=(1,)
    )
    return lookahead, bounds + np.arange(len(bounds))
