"""Near-duplicate document detection using SimHash fingerprints and the Gray-order index.

Each text is lowercased (A-Z only) and split on ASCII whitespace. Every shingle of `shingle_words`
words, including repeats, is joined with spaces and hashed with XXH64. A fingerprint bit is set if
it is set in more than half of the hashes. Documents within a Hamming distance of `max_distance`
share an edge, and each connected component forms a duplicate group.

Input documents must have `doc_id` and `text` columns. Edge cases:

- A text shorter than `shingle_words` is a single shingle. A null or blank text has fingerprint 0,
  which is matched like any other. Long texts are not truncated, and tied bits resolve to 0.
- Duplicate rows are all listed in their group. `component_id` is null only if all its ids are.
- Empty input produces no rows, and extra columns never cause name collisions.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinemill.llm.components import connected_components
from kinemill.llm.gray_index import PAGE_CODES, build_pages, find_spanning_edges
from kinemill.llm.tables import restore_column_names, alias_to_internal_names
from kinemill.llm.texts import map_texts
from kinemill.operators.joins import Lookup
from kinemill.sources.storage import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of each text as a long."""

    def hash_chunk(chunk: pa.LargeStringArray) -> pa.Array:
        encoded = chunk.cast(pa.large_binary()).to_pylist()
        bits = b"".join(
            _compute_simhash(_iter_shingles(text, shingle_words)) for text in encoded
        )
        return pa.array(np.frombuffer(bits, np.int64))

    return map_texts(text, hash_chunk, "long")


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    page_codes: int = PAGE_CODES,
) -> DataFrame:
    """Return each `doc_id` and `fingerprint` with `component_id`, the smallest id in its group.

    Fingerprints are deduplicated before indexing, so exact duplicates share one index entry.
    """
    fingerprints = stage(fingerprints.select("doc_id", "fingerprint"))
    codes = fingerprints.groupBy(F.col("fingerprint").alias("code")).agg(
        F.min("doc_id").alias("first")
    )
    codes = stage(codes)
    edges = find_spanning_edges(
        build_pages(codes, max_distance, page_codes), max_distance
    )
    roots = connected_components(edges).withColumnRenamed("node", "code")
    codes = stage(
        codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    )
    component_ids = stage(
        codes.groupBy("root").agg(F.min("first").alias("component_id"))
    )
    groups = codes.join(component_ids, "root").selectExpr(
        "code AS fingerprint", "component_id"
    )
    return fingerprints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each document."""
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each group, preserving all columns.

    Rows with the same id (including null) are kept or dropped together and deduplicated by text.
    """
    by_id = find_near_duplicate_groups(docs, shingle_words, max_distance).groupBy(
        "doc_id"
    )
    id_stats = by_id.agg(
        F.expr("max(doc_id <=> component_id) AS stays"), F.count("*").alias("rows")
    )
    flagged_ids = stage(id_stats.filter("NOT stays OR rows > 1"))
    aliased_docs = docs.select("doc_id", "text", *alias_to_internal_names(docs))
    deduplicated = Lookup(flagged_ids.select("doc_id"), ["doc_id"]).join(
        aliased_docs, "left_anti"
    )
    if not (repeated_ids := flagged_ids.filter("stays").select("doc_id")).isEmpty():
        repeated_docs = Lookup(repeated_ids, ["doc_id"]).join(aliased_docs, "left_semi")
        deduplicated = deduplicated.union(
            repeated_docs.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.select(restore_column_names(docs))


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    return map(b" ".join, zip(*shifted, strict=False))


def _compute_simhash(shingles: Iterator[bytes]) -> bytes:
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts, total = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        total += len(batch)
    return np.packbits(2 * bit_counts > total).tobytes()
