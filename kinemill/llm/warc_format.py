"""Build and parse WARC 1.1 records in Zstandard files with an embedded dictionary.

Each file starts with a skippable frame containing the dictionary. Every record is a separate
frame, so a reader with the dictionary can access any record by its offset and length.
"""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import zstandard

# Magic numbers of skippable frames. The format reserves the second for the dictionary.
_SKIPPABLE, _DICTIONARY = 0x184D2A50, 0x184D2A5D
_FRAME_HEADER, _FRAME_HEADER_BYTES = "<II", 8
_READ_BYTES = 2**14
_HEADER_TERMINATOR = b"\r\n\r\n"

# Header of a skippable frame with a one-byte payload, so readers ignore the next byte.
SKIP_NEXT_BYTE = struct.pack(_FRAME_HEADER, _SKIPPABLE, 1)


class Frame(NamedTuple):
    """A decompressed record with its file offset and compressed length."""

    offset: int
    length: int
    content: bytes


def sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format: `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_message(
    start_line: str, headers: Mapping[str, object], body: bytes = b""
) -> bytes:
    """Serialize a WARC or HTTP message, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR + body


def parse_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its headers (keyed by lowercase name) and body."""
    raw_headers, _, body = data.partition(_HEADER_TERMINATOR)
    headers = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in headers}, body


def build_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize headers and a content block as a WARC record."""
    return build_message(
        "WARC/1.1",
        {**headers, "Content-Length": len(block)},
        block + _HEADER_TERMINATOR,
    )


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a single WARC record into its headers and content block."""
    headers, body = parse_message(data)
    length = int(headers["content-length"])
    if not data.startswith(b"WARC/") or body[length:] != _HEADER_TERMINATOR:
        raise ValueError("A frame doesn't hold exactly one WARC record")
    return headers, body[:length]


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build a file's leading skippable frame, which contains the compressed dictionary."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack(_FRAME_HEADER, _DICTIONARY, len(compressed)) + compressed


def iter_frames(archive: bytes | memoryview) -> Iterator[Frame]:
    """Yield each decompressed record frame. Raise if the archive is corrupt or truncated."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset + _FRAME_HEADER_BYTES <= len(archive):
        magic, size = struct.unpack_from(_FRAME_HEADER, archive, offset)
        if magic >> 4 != _SKIPPABLE >> 4:
            frame = _read_frame(archive, offset, decompressor)
            offset += frame.length
            yield frame
            continue
        offset += _FRAME_HEADER_BYTES + size
        if magic == _DICTIONARY:
            dictionary = bytes(archive[offset - size : offset])
            if dictionary.startswith(zstandard.FRAME_HEADER):
                dictionary = zstandard.decompress(dictionary)
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
    if offset != len(archive):
        raise ValueError("The archive ends inside a frame")


def _read_frame(
    archive: bytes, offset: int, decompressor: zstandard.ZstdDecompressor
) -> Frame:
    stream = decompressor.decompressobj()
    chunks = []
    end = offset
    while not stream.eof:
        if not len(data := archive[end : end + _READ_BYTES]):
            raise ValueError("The archive ends inside a frame")
        chunks.append(stream.decompress(data))
        end += len(data)
    return Frame(offset, end - len(stream.unused_data) - offset, b"".join(chunks))
