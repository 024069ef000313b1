"""Byte-level BPE encoding and decoding with a vocabulary of ranked tokens.

Both are column functions: they need no shuffle, give duplicate rows identical results, return no
rows for empty input and leave other columns unchanged. Null text encodes to no tokens, like an
empty string, and null IDs decode to empty bytes. Long texts are not truncated. Among equally ranked
pairs, the leftmost merges first. Special tokens are not supported and are encoded as ordinary text.
"""

import base64
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from kinemill.llm import texts
from kinemill.llm.pair_merging import MergeCache, PairMerger
from kinemill.llm.pretokenizer import Pretokenizer


class BytePairCodec:
    """A BPE encoder and decoder in which a token's rank is both its ID and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._merger = PairMerger(ranks)
        self._tokens = self._merger.tokens
        self._id_type = np.min_scalar_type(len(self._tokens)).newbyteorder("<")

    @classmethod
    def from_file(cls, path: str) -> "BytePairCodec":
        """Load a `.tiktoken` file, which has a Base64-encoded token and its rank on each line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: Column | str) -> Column:
        """Encode text as token `ids` and the UTF-8 byte `offsets` at which the tokens start."""
        encode_ids = self._encoder()

        def encode_chunk(chunk: pa.LargeStringArray) -> pa.StructArray:
            ids = encode_ids(chunk)
            byte_offsets = self._starts(ids.values.to_numpy())
            row_offsets = ids.offsets.to_numpy()
            offsets = byte_offsets[:-1] - np.repeat(
                byte_offsets[row_offsets[:-1]], np.diff(row_offsets)
            )
            offsets = pa.ListArray.from_arrays(row_offsets, offsets.astype(np.int32))
            return texts.to_struct_array(ids=ids, offsets=offsets)

        return texts.map_texts(text, encode_chunk, "ids array<int>, offsets array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token IDs to bytes, or null if any ID is not in the vocabulary."""

        @F.arrow_udf("binary")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._spell, batches)

        return decode_batches(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return token `ids` and their `decoded` bytes, using one Python worker instead of two."""
        encode_ids = self._encoder()

        def round_trip_chunk(chunk: pa.LargeStringArray) -> pa.StructArray:
            ids = encode_ids(chunk)
            return texts.to_struct_array(ids=ids, decoded=self._spell(ids))

        return texts.map_texts(text, round_trip_chunk, "ids array<int>, decoded binary")

    def encode_packed(self, text: Column | str) -> Column:
        """Encode text as packed binary `ids`, with `n_tokens` and a `round_trips` flag.

        IDs use the narrowest integer type that fits, so prefer this format for storage and
        shuffles. Consecutive duplicate texts are encoded only once.
        """
        encode_ids = self._encoder()

        def encode_chunk(chunk: pa.LargeStringArray) -> pa.StructArray:
            ids = encode_ids(chunk)
            round_trips = pc.equal(self._spell(ids), chunk.cast(pa.binary()))
            row_offsets = ids.offsets.to_numpy().astype(np.int64)
            downcast_ids = ids.values.to_numpy().astype(self._id_type)
            packed = texts.pack(downcast_ids, row_offsets * downcast_ids.itemsize).cast(
                pa.binary()
            )
            return texts.to_struct_array(
                ids=packed, n_tokens=np.diff(row_offsets), round_trips=round_trips
            )

        encode_deduplicated = texts.skip_consecutive_duplicates(encode_chunk)
        return texts.map_texts(
            text, encode_deduplicated, "ids binary, n_tokens long, round_trips boolean"
        )

    def unpack(self, ids: Column | str) -> Column:
        """Unpack the binary IDs from `encode_packed` into an integer array."""
        id_type = self._id_type

        @F.arrow_udf("array<int>")
        def unpack_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                data, bounds = texts.unpack(batch.cast(pa.large_binary()))
                values = data.view(id_type).astype(np.int32)
                yield pa.ListArray.from_arrays(bounds // id_type.itemsize, values)

        return unpack_batches(ids)

    def _encoder(self) -> Callable[[pa.LargeStringArray], pa.ListArray]:
        pretokenizer = Pretokenizer()
        cache = MergeCache(self._merger)

        def encode_ids(chunk: pa.LargeStringArray) -> pa.ListArray:
            data, bounds = texts.unpack(chunk)
            unique_pieces, inverse = texts.distinct(
                texts.pack(data, pretokenizer.cuts(data, bounds))
            )
            ids = cache.merge(unique_pieces).take(inverse).flatten().to_numpy()
            return pa.ListArray.from_arrays(
                np.searchsorted(self._starts(ids), bounds), ids
            )

        return encode_ids

    def _starts(self, ids: np.ndarray) -> np.ndarray:
        """Return the byte offset of each token in a sequence, followed by the end offset."""
        return texts.lengths_to_bounds(
            pc.binary_length(self._tokens).take(ids).to_numpy()
        )

    def _spell(self, id_lists: pa.Array) -> pa.BinaryArray:
        row_offsets = texts.lengths_to_bounds(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        data, byte_offsets = texts.unpack(tokens)
        is_valid = texts.segment_sums(np.asarray(tokens.is_null()), row_offsets) == 0
        return pc.if_else(
            is_valid,
            texts.pack(data, byte_offsets[row_offsets]).cast(pa.binary()),
            None,
        )
