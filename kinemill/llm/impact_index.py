"""An impact-ordered inverted index over integer vectors, searched score-at-a-time.

Each dimension is a term, and each non-zero component is a posting whose impact is its value
quantized to a few significant bits. Postings with the same dimension and impact form a segment.
Segments are added to the accumulators in descending magnitude, for a batch of queries at once.

The remaining change in a vector's score is bounded by the norm of its unprocessed residual times
the query norm (Cauchy-Schwarz). A query terminates early once this bound shows that only a few
vectors can be in its top k, or reach a score threshold obtained from other shards. Those
candidates are then rescored exactly.
"""

from collections.abc import Iterator
from io import BytesIO
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

_IMPACT_BITS = 4
_QUERY_BATCH_SIZE = 128
_PAIR_BATCH_SIZE = 2**13
# Rescoring this fraction of the vectors costs about as much as one more tier of segments.
_RESCORE_FRACTION = 1 / 16
# Skip pruning while the residual norms exceed this fraction of the full vector norms.
_PRUNING_CUTOFF_FRACTION = 0.15


class ImpactTier(NamedTuple):
    """The (dimension, impact, rows) segments of one magnitude, and residual norms after them."""

    segments: list[tuple[int, int, np.ndarray]]
    lengths_left: np.ndarray


class Matches(NamedTuple):
    """Top-k matches for a batch of queries, with the number of postings each query processed."""

    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray
    postings: np.ndarray


class ImpactIndex:
    """An impact-ordered index over one shard of vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, **postings: np.ndarray
    ) -> None:
        self._ids = ids.astype(np.int64)
        self._vectors = vectors.astype(np.int64)
        self._postings = postings = postings or _build_impact_postings(self._vectors)
        self._lengths = np.linalg.norm(self._vectors, axis=1)
        self.width = vectors.shape[1]
        rows = np.split(postings["rows"].astype(np.intp), postings["starts"][1:])
        segments = list(
            zip(postings["dimensions"].tolist(), postings["impacts"].tolist(), rows)
        )
        tiers = zip(
            _equal_key_slices(abs(postings["impacts"])),
            postings["lengths_left"],
            strict=True,
        )
        self.tiers = [
            ImpactTier([], self._lengths),
            *(ImpactTier(segments[span], norms) for span, norms in tiers),
        ]

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize an index written by `to_bytes`."""
        return cls(**np.load(BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the vectors and sorted postings, using the smallest integer dtypes that fit."""
        arrays = {"ids": self._ids, "vectors": self._vectors} | self._postings
        np.savez(
            buffer := BytesIO(),
            **{name: _downcast(array) for name, array in arrays.items()},
        )
        return buffer.getvalue()

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | None = None,
    ) -> Iterator[Matches]:
        """Yield each query's top `k` rows, excluding its own id and breaking ties by smaller id.

        Rows that score below the query's entry in `min_scores` may be omitted.
        """
        min_scores = (
            np.full(len(queries), np.iinfo(np.int64).min)
            if min_scores is None
            else min_scores
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            yield from self._search_block(
                query_ids[batch], queries[batch], k, min_scores[batch]
            )

    def _search_block(
        self, ids: np.ndarray, queries: np.ndarray, k: int, min_scores: np.ndarray
    ) -> Iterator[Matches]:
        query_norms = np.linalg.norm(queries, axis=1)
        is_self_match = self._ids[:, None] == ids
        dtype = _accumulator_type(
            np.outer(self._lengths, query_norms).max(where=~is_self_match, initial=0)
        )
        weights = np.ascontiguousarray(queries.T).astype(dtype)
        scores = np.zeros(is_self_match.shape, dtype)
        min_scores = min_scores.clip(np.iinfo(dtype).min, np.iinfo(dtype).max).astype(
            dtype
        )
        max_candidates = max(2 * k, _RESCORE_FRACTION * len(scores))
        num_postings = 0
        for tier in self.tiers:
            for dimension, impact, rows in tier.segments:
                contributions = np.int64(impact).astype(dtype) * weights[dimension]
                scores[rows] = scores.take(rows, axis=0) + contributions
                num_postings += len(rows)
            is_last = tier is self.tiers[-1]
            if (
                not is_last
                and tier.lengths_left.sum()
                > _PRUNING_CUTOFF_FRACTION * self._lengths.sum()
            ):
                continue
            is_candidate = _candidate_mask(
                scores, tier.lengths_left, query_norms, is_self_match, k, min_scores
            )
            done = is_last | (np.count_nonzero(is_candidate, axis=0) <= max_candidates)
            if not done.any():
                continue
            yield self._rescore(
                ids[done], queries[done], is_candidate[:, done], k, num_postings
            )
            ids, queries, query_norms, min_scores = (
                a[~done] for a in (ids, queries, query_norms, min_scores)
            )
            scores, weights, is_self_match = (
                a.compress(~done, axis=1) for a in (scores, weights, is_self_match)
            )
            if not len(ids):
                return

    def _rescore(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        is_candidate: np.ndarray,
        k: int,
        num_postings: int,
    ) -> Matches:
        query, row = is_candidate.T.nonzero()
        scores = np.zeros(len(row), np.int64)
        for start in range(0, len(row), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            scores[batch] = np.einsum(
                "ij,ij->i", self._vectors[row[batch]], queries[query[batch]]
            )
        vec_ids = self._ids[row]
        is_top_k = np.zeros(len(row), bool)
        for group in _equal_key_slices(query):
            is_top_k[group][np.lexsort((vec_ids[group], -scores[group]))[:k]] = True
        return Matches(
            ids[query[is_top_k]],
            vec_ids[is_top_k],
            scores[is_top_k],
            np.full(is_top_k.sum(), num_postings),
        )


def _build_impact_postings(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Build postings by descending impact magnitude, with segments and per-tier residual norms."""
    dimensions, rows = vectors.T.nonzero()
    values = vectors[rows, dimensions]
    dropped_bits = np.maximum(np.frexp(values)[1] - _IMPACT_BITS, 0)
    magnitudes = abs(values) >> dropped_bits << dropped_bits
    order = np.lexsort((values > 0, -magnitudes))
    dimensions, rows, magnitudes = dimensions[order], rows[order], magnitudes[order]
    impacts = np.sign(values[order]) * magnitudes

    residuals, residual_norms = vectors.copy(), []
    for tier in _equal_key_slices(magnitudes):
        residuals[rows[tier], dimensions[tier]] -= impacts[tier]
        residual_norms.append(np.linalg.norm(residuals, axis=1))
    starts = np.array(
        [segment.start for segment in _equal_key_slices(dimensions, impacts)], np.int64
    )
    return {
        "rows": rows,
        "starts": starts,
        "dimensions": dimensions[starts],
        "impacts": impacts[starts],
        "lengths_left": np.array(residual_norms, np.float32),
    }


def _downcast(array: np.ndarray) -> np.ndarray:
    if array.dtype.kind != "i":
        return array
    max_abs = max(int(array.max(initial=0)), -int(array.min(initial=0)))
    return array.astype(np.min_scalar_type(max(-max_abs - 1, np.iinfo(np.int64).min)))


def _candidate_mask(
    scores: np.ndarray,
    residual_norms: np.ndarray,
    query_norms: np.ndarray,
    is_self_match: np.ndarray,
    k: int,
    min_scores: np.ndarray,
) -> np.ndarray:
    """Flag rows that can still reach both `min_scores` and a lower bound on the k-th best score."""
    if len(scores) < k:
        return ~is_self_match
    # The margins cover rounding in the norms and truncation of their product.
    error_bounds = np.outer(
        (residual_norms * 1.00001).astype(np.float32), query_norms.astype(np.float32)
    )
    error_bounds[is_self_match] = 0
    error_bounds = error_bounds.astype(scores.dtype) + 1
    lower_bounds = scores - error_bounds
    lower_bounds[is_self_match] = np.iinfo(scores.dtype).min
    # Group maxima come from distinct rows, so their k-th largest is at most that of all rows.
    num_groups = min(len(lower_bounds), 8 * k)
    group_maxima = (
        lower_bounds[: len(lower_bounds) // num_groups * num_groups]
        .reshape(-1, num_groups, len(query_norms))
        .max(axis=0)
    )
    thresholds = np.maximum(np.partition(group_maxima, -k, axis=0)[-k], min_scores)
    return (scores + error_bounds >= thresholds) & ~is_self_match


def _accumulator_type(max_score: float) -> type:
    """Return the smallest integer dtype that fits any score plus its error bound."""
    for dtype in (np.int16, np.int32, np.int64):
        if 2.001 * max_score + 2 < np.iinfo(dtype).max:
            return dtype
    raise OverflowError(
        "The vectors are so long that their scores may not fit in 64 bits"
    )


def _equal_key_slices(*keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal keys."""
    boundaries = (
        np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    )
    return [
        slice(*span)
        for span in pairwise([0, *boundaries, len(keys[0])])
        if span[0] < span[1]
    ]
