"""Vectorized UTF-8 decoding and Unicode character classification."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinemill.llm.texts import pack

OTHER, LETTER, MARK, NUMBER, SPACE = range(5)

# The code points with the Unicode property White_Space.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
_SURROGATES = slice(0xD800, 0xE000)


class DecodedChars(NamedTuple):
    """Code points, their byte offsets (plus the end offset), and text boundaries in code points."""

    points: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray


def decode(data: np.ndarray, bounds: np.ndarray) -> DecodedChars:
    """Decode concatenated UTF-8 texts into code points."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    return DecodedChars(code_points, offsets, np.searchsorted(offsets, bounds))


def build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class.

    The table takes 1 MB, so build it once and pass it to the tasks.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[_SURROGATES] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = pack(data, decode(data, np.array([0])).offsets).cast(pa.large_string())
    classes = np.full(len(code_points), OTHER, np.uint8)
    classes[np.asarray(pc.match_substring_regex(characters, r"\pM"))] = MARK
    classes[np.asarray(pc.utf8_is_alpha(characters))] = LETTER
    classes[np.asarray(pc.utf8_is_numeric(characters))] = NUMBER
    classes[_WHITE_SPACE] = SPACE
    return classes
