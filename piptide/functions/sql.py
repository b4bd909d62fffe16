"""Spark SQL literal and expression builders, and DataFrame helpers that take named SQL expressions."""

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def _escape_char(char: str) -> str:
    if char in "\\'":
        return "\\" + char
    # Escape "$" because Spark would apply variable substitution to "${...}".
    return (
        f"\\u{ord(char):04x}"
        if char == "$" or (ord(char) <= 0xFFFF and not char.isprintable())
        else char
    )


def literal(value: str | float | dt.date | Sequence) -> str:
    """Render a value as a SQL literal. Floats are typed as doubles, since a bare 0.8 would parse as a decimal."""
    if isinstance(value, str):
        return f"'{''.join(map(_escape_char, value))}'"
    if isinstance(value, float):
        return f"({float(value)!r}D)"
    if isinstance(value, int):
        return f"({value})"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    return array(map(literal, value))


def array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def struct(**fields: str) -> str:
    return f"struct({', '.join(_alias_expressions(fields))})"


def all_of(conditions: Iterable[str]) -> str:
    return f"({' AND '.join(conditions) or 'true'})"


def any_of(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions) or 'false'})"


def is_in(expression: str, values: Sequence) -> str:
    return (
        f"({expression} IN ({', '.join(map(literal, values))}))" if values else "false"
    )


def let_binding(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, evaluating `value` only once.

    Spark does not eliminate common subexpressions inside lambda functions.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def _alias_expressions(columns: dict[str, str]) -> list[str]:
    return [f"{expression} AS `{name}`" for name, expression in columns.items()]


def extend(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. Outside window functions, an expression may reference a new column defined before it."""
    return df.withColumns(
        {name: expr(expression) for name, expression in columns.items()}
    )


def project(df: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the `kept` expressions followed by the aliased `columns`."""
    return df.selectExpr(*kept, *_alias_expressions(columns))


def aggregate(df: DataFrame, /, *keys: str, **columns: str) -> DataFrame:
    """Group by the key expressions and aggregate. With no keys, the result has exactly one row."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, _alias_expressions(columns)))


def with_columns_no_pushdown(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add new columns behind a predicate pushdown barrier, so downstream filters don't recompute them.

    Spark pushes a filter below an ordinary projection by inlining the expression, so a parser would run once per
    reference. Filters on a generator's output are not pushed down, and this generator yields one row per input row.
    """
    return df.selectExpr("*", f"inline(array({struct(**columns)}))")
