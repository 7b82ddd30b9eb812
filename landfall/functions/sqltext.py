"""Helpers for generating Spark SQL from Python."""

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Escape braces so that neither `${variable}` nor `{df}` substitution can alter a value.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "{": "\\u007B", "}": "\\u007D"})


def literal(value: str | int | float | bool | datetime.date | None) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, datetime.date):
        return f"DATE'{value.isoformat()}'"
    return str(value)


def literal_list(values: Iterable) -> str:
    """Format Python values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def identifier_list(names: Iterable[str]) -> str:
    """Format names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def inline_table(rows: Iterable[Sequence], columns: Sequence[str]) -> str:
    """Build a `VALUES` subquery from a small set of literal rows."""
    values = ", ".join(f"({literal_list(row)})" for row in rows)
    return f"(SELECT * FROM VALUES {values} AS fixed({identifier_list(columns)}))"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods such as `agg` that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def sql(query: str, **dataframes: DataFrame) -> DataFrame:
    """Run a SQL query, binding each `{name}` placeholder to the DataFrame passed under that name."""
    return next(iter(dataframes.values())).sparkSession.sql(query, **dataframes)
