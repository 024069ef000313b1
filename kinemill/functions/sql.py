"""Helpers for building Spark SQL expression strings.

Most expressions here are repeated over dozens of channels and features. With strings, a whole
projection reaches the JVM in one call, whereas `Column` objects take several calls per operator.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float) -> str:
    """Format a string, integer or finite double as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def array_literal(values: Iterable[str | float]) -> str:
    """Format values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Alias each expression with its key, for use in `selectExpr`."""
    return [
        f"{expression} AS {identifier(name)}"
        for name, expression in expressions.items()
    ]


def columns(
    expressions: Mapping[str, str] | None = None, /, **named_exprs: str
) -> list[Column]:
    """Convert named SQL expressions to aliased columns, for use in `agg`."""
    return [
        F.expr(expr)
        for expr in alias_expressions({**(expressions or {}), **named_exprs})
    ]


def with_expressions(table: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns in position and append new ones, like `withColumns` for SQL strings."""
    existing_cols = {name: identifier(name) for name in table.columns}
    return table.selectExpr(
        *(
            existing_cols | dict(zip(expressions, alias_expressions(expressions)))
        ).values()
    )
