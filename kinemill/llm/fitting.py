"""Shared training utilities for the small models: bounded sampling and an optimizer."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinemill.llm.texts import sanitize_text


def sample_prefilter(sample_key: Column, row_count: Column, sample_size: int) -> Column:
    """Return a hash predicate that keeps about twice `sample_size` rows, ahead of any shuffle."""
    return F.pmod(sample_key, F.greatest(row_count, F.lit(1))) < 2 * sample_size + 16


def sample_rows(
    df: DataFrame, sample_key: Column, sample_size: int, *columns: Column
) -> pa.Table:
    """Sample `columns` of up to `sample_size` rows by `sample_key`, independent of partitioning."""
    sampled_df = df.filter(sample_prefilter(sample_key, F.lit(df.count()), sample_size))
    sampled_df = sampled_df.select(
        sample_key.alias("ticket"), F.struct(*columns).alias("row")
    )
    return (
        sampled_df.orderBy("ticket", "row").limit(sample_size).select("row.*").toArrow()
    )


def random_excerpt(text: Column | str, sample_key: Column, max_chars: int) -> Column:
    """Return a substring of up to `max_chars` characters, at an offset seeded by `sample_key`."""
    text = sanitize_text(text)
    num_offsets = F.greatest(F.length(text) - max_chars + 1, F.lit(1))
    return F.substring(
        text, (F.pmod(F.xxhash64(sample_key), num_offsets) + 1).cast("int"), max_chars
    )


def sample_excerpts(
    docs: DataFrame, sample_size: int, max_chars: int, seed: int
) -> pa.Array:
    """Sample up to `sample_size` documents and return one excerpt from each."""
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    sample = sample_rows(
        docs,
        sample_key,
        sample_size,
        random_excerpt("text", sample_key, max_chars).alias("text"),
    )
    return sample["text"].combine_chunks().cast(pa.large_string())


def softmax(scores: np.ndarray, axis: int) -> np.ndarray:
    """Compute a numerically stable softmax of `scores` along `axis`."""
    weights = scores - scores.max(axis, keepdims=True)
    np.exp(weights, out=weights)
    weights *= 1 / weights.sum(axis, keepdims=True)
    return weights


def sum_by_index(index: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum `rows` grouped by `index` into a matrix with `size` rows."""
    return np.stack(
        [np.bincount(index, column, size) for column in rows.T], 1, dtype=rows.dtype
    )


class Adam:
    """Gradient descent with adaptive moment estimation (Kingma and Ba, 2015)."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Iterable[np.ndarray], learning_rate: float) -> None:
        """Apply one optimization step, updating the parameters in place."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-7)
