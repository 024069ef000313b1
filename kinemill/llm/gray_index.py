"""A hierarchical index that links 64-bit codes within a Hamming distance (after Tang et al., 2015).

Adjacent codes in Gray order share most of their leading bits. Each tree node stores the bits that
are common to its subtree and not already stored by an ancestor. A search accumulates the distance
as it descends, and prunes a subtree once the maximum distance is exceeded.

Two codes within distance `d` match exactly in one of `d + 1` bit blocks. The index is therefore
stored in `d + 1` rotations, each starting with a different block, and a search requires an exact
match on the leading block. Matches thus sort close together, so little data moves between tasks.

Spark sorts the codes and splits them into equal-sized pages, regardless of skew. Each page has its
own tree, and the page roots are the leaves of a directory tree. No step processes more than two
pages at once.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinemill.llm.components import find_local_roots
from kinemill.sources.storage import stage

PAGE_CODES = 2**15
# The page size grows to stay within this limit, which caps the directory at a few megabytes.
_MAX_FULL_PAGES = 2**18
_FANOUT = 4
_PROBE_BATCH_SIZE = 2048
_ALL_BITS = np.uint64(2**64 - 1)

_PAGES_SCHEMA = "rotation long, page long, pattern long, mask long, codes binary"
_PROBES_SCHEMA = "rotation long, page long, visitors binary"


class GrayTree:
    """A tree over leaves in Gray order. Each leaf is a bit pattern with a mask of known bits."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None) -> None:
        masks = np.full(len(patterns), _ALL_BITS) if masks is None else masks
        self.levels = []
        while len(patterns) > 1:
            group_starts = np.arange(0, len(patterns), _FANOUT)
            parent = np.arange(len(patterns)) // _FANOUT
            matching_bits = masks & ~(patterns ^ patterns[group_starts][parent])
            shared_bits = np.bitwise_and.reduceat(matching_bits, group_starts)
            self.levels.insert(0, (patterns, masks & ~shared_bits[parent]))
            patterns = patterns[group_starts]
            masks = shared_bits
        self.levels.insert(0, (patterns, masks))

    def search(
        self, probes: np.ndarray, max_distance: int, exact_bits: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, leaf) indices within `max_distance`, equal on `exact_bits`."""
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            probe = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(probes)))
            node = np.zeros_like(probe)
            distance = np.zeros(len(probe), np.uint8)
            for patterns, masks in self.levels:
                children = node[:, None] * _FANOUT + np.arange(_FANOUT)
                diff_bits = probes[probe, None] ^ patterns.take(children, mode="clip")
                diff_bits &= masks.take(children, mode="clip")
                distances = distance[:, None] + np.bitwise_count(diff_bits)
                is_match = (distances <= max_distance) & (
                    diff_bits & np.uint64(exact_bits) == 0
                )
                is_match &= children < len(patterns)
                probe = probe[is_match.nonzero()[0]]
                node = children[is_match]
                distance = distances[is_match]
            yield probe, node


def build_pages(
    codes: DataFrame, max_distance: int, page_codes: int = PAGE_CODES
) -> DataFrame:
    """Build and stage index pages from distinct `code` values, each keyed by its first rank."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    width = _block_width(max_distance)
    page_codes = max(
        page_codes, ceil(codes.count() * (max_distance + 1) / _MAX_FULL_PAGES)
    )
    rotations = F.lit([block * width for block in range(max_distance + 1)])
    entries = codes.select("code", F.explode(rotations).alias("rotation")).selectExpr(
        "rotation",
        "shiftleft(code, rotation) | shiftrightunsigned(code, 64 - rotation) AS rank",
    )
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )

    def paginate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers: dict[int, np.ndarray] = {}
        for batch in batches:
            batch_rotations = batch["rotation"].to_numpy()
            batch_ranks = batch["rank"].to_numpy()
            for rotation in np.unique(batch_rotations).tolist():
                ranks = batch_ranks[batch_rotations == rotation]
                ranks = np.concatenate([buffers.get(rotation, ranks[:0]), ranks])
                while len(ranks) > page_codes:
                    yield _build_page(rotation, ranks[:page_codes])
                    ranks = ranks[page_codes:]
                buffers[rotation] = ranks
        yield from (_build_page(rotation, ranks) for rotation, ranks in buffers.items())

    # Ranks sort as signed integers. This is still Gray order because the Gray code is cyclic.
    sort_keys = ["rotation", "rank"]
    sorted_entries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return stage(sorted_entries.mapInArrow(paginate, _PAGES_SCHEMA))


def find_spanning_edges(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return edges from `node` to a smaller `neighbour` that span each connected component.

    Every pair within `max_distance` is found, but each search emits at most one edge per code, so
    a dense cluster doesn't produce all of its pairs.
    """
    prefix_mask = 2**64 - 2 ** (64 - _block_width(max_distance))

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            codes = np.frombuffer(row["codes"], np.uint64)
            probes = np.frombuffer(row["visitors"] or row["codes"], np.uint64)
            all_codes = _rotate_back(np.concatenate([codes, probes]), row["rotation"])
            nodes, index = np.unique(all_codes, return_inverse=True)
            pairs = GrayTree(codes).search(probes, max_distance, prefix_mask)
            pairs = ((index[len(codes) + probe], index[leaf]) for probe, leaf in pairs)
            roots = nodes[find_local_roots(len(nodes), pairs)]
            has_edge = roots != nodes
            yield pa.record_batch(
                {"node": nodes[has_edge], "neighbour": roots[has_edge]}
            )

    page_contents = pages.select("rotation", "page", "codes")
    # Stage the probes, or each task would hold two Python workers: one for routing, one for edges.
    probed_pages = stage(_route_probes(pages, max_distance, prefix_mask)).join(
        page_contents, ["rotation", "page"]
    )
    searches = probed_pages.unionByName(page_contents, allowMissingColumns=True)
    return searches.mapInArrow(emit_edges, "node long, neighbour long")


def _route_probes(pages: DataFrame, max_distance: int, prefix_mask: int) -> DataFrame:
    """Route each page's codes to the later pages that may contain a match."""
    roots = (
        pages.select("rotation", "page", "pattern", "mask").toArrow().sort_by("page")
    )
    rotations, all_page_ids, patterns, masks = (
        column.to_numpy() for column in roots.columns
    )
    directory = {}
    for rotation in np.unique(rotations).tolist():
        in_rotation = rotations == rotation
        tree = GrayTree(
            patterns[in_rotation].view(np.uint64), masks[in_rotation].view(np.uint64)
        )
        directory[rotation] = all_page_ids[in_rotation], tree

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            page_ids, tree = directory[row["rotation"]]
            codes = np.frombuffer(row["codes"], np.uint64)
            # Only the page's last prefix can span pages, and only those that start with it.
            boundary_codes = codes[(codes ^ codes[-1]) & prefix_mask == 0]
            matches = tree.search(boundary_codes, max_distance, prefix_mask)
            probe, leaf = map(np.concatenate, zip(*matches, strict=True))
            page = page_ids[leaf]
            is_target = (page > row["page"]) & (
                (_gray_codes(page) ^ codes[-1]) & prefix_mask == 0
            )
            for target_page in np.unique(page[is_target]):
                probe_bytes = boundary_codes[probe[page == target_page]].tobytes()
                yield _to_record_batch(
                    rotation=row["rotation"], page=target_page, visitors=probe_bytes
                )

    return pages.select("rotation", "page", "codes").mapInArrow(route, _PROBES_SCHEMA)


def _block_width(max_distance: int) -> int:
    return 64 // (max_distance + 1)


def _gray_codes(ranks: np.ndarray) -> np.ndarray:
    unsigned = ranks.view(np.uint64)
    return unsigned ^ unsigned >> 1


def _rotate_back(codes: np.ndarray, rotation: int) -> np.ndarray:
    return (codes >> rotation | codes << (64 - rotation) % 64).view(np.int64)


def _build_page(rotation: int, ranks: np.ndarray) -> pa.RecordBatch:
    codes = _gray_codes(ranks).view(np.int64)
    root = {"pattern": codes[0], "mask": ~np.bitwise_or.reduce(codes ^ codes[0])}
    return _to_record_batch(
        rotation=rotation, page=ranks[0], **root, codes=codes.tobytes()
    )


def _to_record_batch(**values: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values])


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
