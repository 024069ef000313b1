"""Tests for fit concurrency. Forests cache their training data, so large fits run sequentially."""

import time

import pytest

from kinemill.models import posture


def test_concurrent_fits_are_limited_by_cached_rows_per_core(spark):
    row_budget = spark.sparkContext.defaultParallelism * 250_000
    assert [
        posture.max_concurrent_fits(spark, rows)
        for rows in (row_budget // 5, row_budget, 9 * row_budget)
    ] == [5, 1, 1]
