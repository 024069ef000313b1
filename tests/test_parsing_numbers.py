"""Tests for numeric parsing of CSV fields. The malformed fields are synthetic."""

from itertools import product

from kinemill.functions import csv_text
from kinemill.sources.tables import create_small_table


def test_fast_path_matches_regex_parsing(spark):
    fields = [
        "".join(chars) for size in range(5) for chars in product("-.07de ", repeat=size)
    ]
    is_plain_expr = csv_text.are_plain_numbers(["field", "NULL"])
    parsed = create_small_table(spark, zip(fields), "field string").selectExpr(
        "field",
        is_plain_expr,
        csv_text.number("field", is_plain_expr),
        csv_text.number("field"),
    )
    for field, is_plain, fast_result, strict_result in parsed.collect():
        assert is_plain == (set(field) <= set("-.07"))
        assert fast_result == strict_result
