"""An inverted index, partitioned into blocks of documents so each posting list fits in one task.

A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kinemill.llm import texts
from kinemill.operators.joins import Lookup
from kinemill.sources.storage import stage

# A posting consists of a document's position within its block and the term frequency.
PLACE = np.dtype("<u2")
FREQUENCY = np.dtype("<u4")

_IS_TERM_BYTE = texts.build_byte_mask(texts.ALPHANUMERIC)
_MAX_BLOCK_POSTINGS = 2**22
_INDEX_ROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "term": pa.binary(),
        "doc_count": pa.int64(),
        "places": pa.binary(),
        "frequencies": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class InvertedIndex:
    """An index of the documents with at least one term, sorted by id within each block.

    `blocks` has each `block`'s `doc_ids` and their `lengths` in terms. `postings` has one row per
    `block` and `term`, with the block-level `doc_count` and the packed `places` and `frequencies`.
    """

    blocks: DataFrame
    postings: DataFrame


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into UTF-8 encoded terms, keeping duplicates."""

    def tokenize_chunk(chunk: pa.LargeStringArray) -> pa.ListArray:
        terms = _tokenize(chunk)
        return pa.ListArray.from_arrays(terms.bounds, terms.values.cast(pa.binary()))

    return texts.map_texts(text, tokenize_chunk, "array<binary>")


def build_index(
    docs: DataFrame, allowed_terms: DataFrame | None = None, block_docs: int = 16_384
) -> InvertedIndex:
    """Index each partition in one pass, optionally keeping only the `term`s in `allowed_terms`."""
    if not 0 < block_docs <= np.iinfo(PLACE).max:
        raise ValueError(
            f"A block holds 1 to {np.iinfo(PLACE).max} documents, not {block_docs}"
        )
    term_lookup = (
        None
        if allowed_terms is None
        else Lookup(allowed_terms.select("term").distinct(), ["term"])
    )
    collected_terms = (
        term_lookup.table.toArrow()["term"].combine_chunks()
        if term_lookup and term_lookup.is_small
        else None
    )
    broadcast_terms = docs.sparkSession.sparkContext.broadcast(collected_terms)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _BlockBuilder(
            TaskContext.get().partitionId() << 32, broadcast_terms.value
        )
        for batch in batches:
            ids = batch["doc_id"]
            for chunk in texts.iter_chunks(batch["text"]):
                while len(chunk):
                    num_docs = min(len(chunk), block_docs - block.doc_count)
                    block.add(ids[:num_docs], chunk[:num_docs])
                    ids, chunk = ids[num_docs:], chunk[num_docs:]
                    if (
                        block.doc_count == block_docs
                        or block.posting_count >= _MAX_BLOCK_POSTINGS
                    ):
                        yield from block.rows()
                        block = _BlockBuilder(block.number + 1, broadcast_terms.value)
        yield from block.rows()

    sanitized_docs = docs.select(
        F.col("doc_id").cast("long"), texts.sanitize_text("text").alias("text")
    )
    # Blocks depend on partitioning, so stage them to stay stable across downstream task retries.
    staged_index = stage(
        sanitized_docs.mapInArrow(index_partition, from_arrow_schema(_INDEX_ROW_SCHEMA))
    )
    postings = staged_index.where("term IS NOT NULL").drop("doc_ids", "lengths")
    if term_lookup and not term_lookup.is_small:
        postings = term_lookup.join(postings, "left_semi")
    blocks = staged_index.where("term IS NULL").select("block", "doc_ids", "lengths")
    return InvertedIndex(blocks, postings)


def _tokenize(chunk: pa.LargeStringArray) -> texts.Tokens:
    data, bounds = texts.unpack(pc.ascii_lower(chunk))
    return texts.split_runs(data, bounds, _IS_TERM_BYTE[data])


class _BlockBuilder:
    """Accumulates the documents and postings of one index block."""

    def __init__(self, block_id: int, allowed_terms: pa.Array | None) -> None:
        self.number = block_id
        self._wanted = allowed_terms
        self.doc_count = self.posting_count = 0
        self._docs: list[pa.Table] = []
        self._postings: list[pa.Table] = []

    def add(self, ids: pa.Array, chunk: pa.LargeStringArray) -> None:
        terms = _tokenize(chunk)
        lengths = np.diff(terms.bounds)
        docs = pa.table({"id": ids, "length": lengths}).filter(lengths > 0)
        values = terms.values
        doc_idx = np.repeat(np.arange(len(docs)), lengths[lengths > 0])
        if self._wanted is not None:
            allowed_idx = np.flatnonzero(pc.is_in(values, self._wanted))
            values = values.take(allowed_idx)
            doc_idx = doc_idx[allowed_idx]
        distinct_terms, codes = texts.distinct(values)
        pairs, frequencies = np.unique(doc_idx << 32 | codes, return_counts=True)
        postings = {
            "term": distinct_terms.take(pairs & 2**32 - 1),
            "doc": self.doc_count + (pairs >> 32).astype(PLACE),
            "frequency": frequencies.astype(FREQUENCY),
        }
        self._docs.append(docs)
        self._postings.append(pa.table(postings))
        self.doc_count += len(docs)
        self.posting_count += len(pairs)

    def rows(self) -> Iterator[pa.RecordBatch]:
        if not self.doc_count:
            return
        docs = pa.concat_tables(self._docs)
        postings = pa.concat_tables(self._postings)
        doc_order = pc.sort_indices(docs["id"])
        ids, lengths = (column.to_pylist() for column in docs.take(doc_order).columns)
        yield self._batch(1, doc_ids=[ids], lengths=[lengths])

        terms, codes = texts.distinct(postings["term"].combine_chunks())
        doc_positions = np.argsort(doc_order).astype(PLACE)[postings["doc"].to_numpy()]
        term_order = np.argsort(codes, kind="stable")
        doc_counts = np.bincount(codes)

        def pack_by_term(values: np.ndarray) -> pa.Array:
            bounds = texts.lengths_to_bounds(doc_counts) * values.itemsize
            return texts.pack(values[term_order], bounds).cast(pa.binary())

        yield self._batch(
            len(terms),
            term=terms.cast(pa.binary()),
            doc_count=doc_counts,
            places=pack_by_term(doc_positions),
            frequencies=pack_by_term(postings["frequency"].to_numpy()),
        )

    def _batch(self, num_rows: int, **columns: object) -> pa.RecordBatch:
        nulls = {
            field.name: pa.nulls(num_rows, field.type) for field in _INDEX_ROW_SCHEMA
        }
        return pa.record_batch(
            nulls | columns | {"block": np.full(num_rows, self.number)},
            _INDEX_ROW_SCHEMA,
        )
