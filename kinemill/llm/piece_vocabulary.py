"""Compile a SentencePiece BPE vocabulary into the valid transitions between pieces.

BPE merges the highest-scoring adjacent pair first, breaking ties leftmost first. A sequence of
pieces is the BPE encoding of its text if and only if no two adjacent pieces, encoded in isolation,
would merge across their boundary (Berglund and van der Merwe, 2023). Because this condition is
pairwise, a finite automaton can recognize the valid sequences.
"""

from __future__ import annotations

import struct
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise
from math import inf
from pathlib import Path

SPACE_MARK = "▁"

# Field numbers and enum values in SentencePiece's model format.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_ADD_DUMMY_PREFIX_FIELD = 3
# Required model settings, as (section, field, default value, expected value).
_REQUIRED_SETTINGS = {
    "BPE as its algorithm": (_TRAINER, 3, 1, 2),
    "spaces in front of words": (_TRAINER, 24, 0, 0),
    "byte fallback": (_TRAINER, 35, 0, 1),
    "no normalization rules": (_NORMALIZER, 2, b"", b""),
    "all white space kept": (_NORMALIZER, 4, 1, 0),
    "spaces written as marks": (_NORMALIZER, 5, 1, 1),
}
_VARINT, _FIXED_BYTES = 0, {1: 8, 5: 4}


class PieceVocabulary:
    """The sorted pieces reachable by BPE, and the merge rules between adjacent pieces.

    A set of pieces with a common prefix is a bitmask whose lowest bit is the first piece in `span`.
    """

    def __init__(self, scores: Mapping[str, float], adds_prefix: bool = True) -> None:
        self.adds_prefix = adds_prefix
        if missing := {char for piece in scores for char in piece} - scores.keys():
            raise ValueError(
                f"Some characters occur only within pieces, such as {min(missing)!r}"
            )
        merges = {
            piece: _find_last_merge(piece, scores) for piece in scores if len(piece) > 1
        }
        merges = {piece: pair for piece, pair in merges.items() if pair}
        self.pieces = sorted(
            piece for piece in scores if len(piece) == 1 or piece in merges
        )
        self._right_half = {
            piece: (right, scores[piece]) for piece, (_, right) in merges.items()
        }

        extensions = defaultdict(list)
        for piece, (left, _) in merges.items():
            extensions[left].append(piece)

        def build_prefix_mask(piece: str, max_score: float) -> int:
            """Return a bitmask of pieces whose first part is `piece` when BPE reaches a score."""
            piece_bit = 1 << bisect_left(self.pieces, piece) - bisect_left(
                self.pieces, piece[0]
            )
            pending = (
                extension
                for extension in extensions[piece]
                if scores[extension] <= max_score
            )
            return piece_bit + sum(descendant_masks[extension] for extension in pending)

        descendant_masks: dict[str, int] = {}
        for piece in sorted(merges, key=len, reverse=True):
            descendant_masks[piece] = build_prefix_mask(piece, inf)
        self._rivals: dict[str, list[tuple[float, int]]] = {}
        for piece, (left, right) in merges.items():
            competing_merge = scores[piece], build_prefix_mask(right, scores[piece])
            self._rivals.setdefault(left + right[0], []).append(competing_merge)

    @classmethod
    def from_file(cls, path: str) -> PieceVocabulary:
        """Load a `.model` file, rejecting models that would produce incorrect token counts."""
        sections = defaultdict(list)
        for field_number, message in _fields(Path(path).read_bytes()):
            sections[field_number].append(dict(_fields(message)))
        for description, (
            section,
            field,
            default,
            expected,
        ) in _REQUIRED_SETTINGS.items():
            if sections[section][0].get(field, default) != expected:
                raise ValueError(f"{path} is not a model with {description}")
        piece_types = [piece.get(_KIND, _NORMAL) for piece in sections[_PIECE]]
        if not {_USER_DEFINED, _UNUSED}.isdisjoint(piece_types):
            raise ValueError(f"{path} has user-defined or unused pieces")
        scores = {
            piece[_TEXT].decode(): struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0]
            for piece, piece_type in zip(sections[_PIECE], piece_types, strict=True)
            if piece_type == _NORMAL
        }
        return cls(
            scores, bool(sections[_NORMALIZER][0].get(_ADD_DUMMY_PREFIX_FIELD, 1))
        )

    def span(self, prefix: str) -> range:
        """Return the index range of the entries in `pieces` that start with `prefix`."""
        start = bisect_left(self.pieces, prefix)
        return range(start, bisect_left(self.pieces, prefix + "\U0010ffff", start))

    def followers(self, piece: str, char: str) -> int:
        """Return a bitmask of the pieces starting with `char` that may follow `piece`.

        As a piece is built, each of its nested right halves is its last part in turn. A successor
        is excluded if one of these would merge with its first part before either is consumed.
        """
        excluded_mask, parent_score = 0, -inf
        while piece:
            for score, conflict_mask in self._rivals.get(piece + char, ()):
                if score > parent_score:
                    excluded_mask |= conflict_mask
            piece, parent_score = self._right_half.get(piece, ("", inf))
        return ~excluded_mask


def _find_last_merge(piece: str, scores: Mapping[str, float]) -> tuple[str, str] | None:
    """Return the final pair that BPE merges to form `piece`, or None if it is unreachable."""
    parts, prev_score = list(piece), inf
    while True:
        pair_scores = [
            scores.get(left + right, -inf) for left, right in pairwise(parts)
        ]
        if (best_score := max(pair_scores)) == -inf:
            return None
        if best_score > prev_score:
            raise ValueError(
                f"The piece {piece!r} is built from parts that rank below their merge"
            )
        if len(parts) == 2:
            return parts[0], parts[1]
        idx = pair_scores.index(best_score)
        prev_score = best_score
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while message[offset] & 0x80:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
        offset += 1
        return value | message[offset - 1] << shift

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == _VARINT:
            yield field_number, read_varint()
        else:
            size = _FIXED_BYTES.get(wire_type) or read_varint()
            offset += size
            yield field_number, message[offset - size : offset]
