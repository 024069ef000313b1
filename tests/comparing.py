"""Helpers for order-insensitive table comparison and for querying a data directory with DuckDB."""

import math
from collections.abc import Iterator

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from kinemill.schema import TABLE_SCHEMAS

Table = DataFrame | pa.Table | list[dict]


def query_duckdb(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and any `extra_tables`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def to_records(table: Table) -> list[dict]:
    """Return the rows of a table as dictionaries."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return (
        table.to_pylist(maps_as_pydicts="strict")
        if isinstance(table, pa.Table)
        else table
    )


def assert_same_rows(actual: Table, expected: Table, tolerance: float = 1e-9) -> None:
    """Assert that both tables have the same columns and rows, with floats within `tolerance`."""
    actual, expected = (
        sorted(to_records(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        if actual_row != expected_row:
            differences = list(
                _find_differences(actual_row, expected_row, tolerance, "row")
            )
            assert not differences, f"{differences[:5]} in {_sort_key(actual_row)[0]}"


def _sort_key(row: dict) -> tuple[str, list[float]]:
    exact_values = [
        value for value in row.values() if not isinstance(value, float | list | dict)
    ]
    return repr(exact_values), [
        value for value in row.values() if isinstance(value, float)
    ]


def _find_differences(
    actual: object, expected: object, tolerance: float, path: str
) -> Iterator[str]:
    if isinstance(actual, list) and isinstance(expected, list):
        actual = dict(enumerate(actual))
        expected = dict(enumerate(expected))
    if (
        isinstance(actual, dict)
        and isinstance(expected, dict)
        and actual.keys() == expected.keys()
    ):
        for key in actual:
            yield from _find_differences(
                actual[key], expected[key], tolerance, f"{path}.{key}"
            )
    elif isinstance(actual, float) and isinstance(expected, float):
        if not math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance):
            yield f"{path}: {actual} != {expected}"
    elif actual != expected:
        yield f"{path}: {actual!r} != {expected!r}"
