"""Projections and filters. All are shuffle-free and support streaming DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from landfall.functions.numbers import is_missing, to_integer
from landfall.functions.sqltext import literal, quoted
from landfall.operators.checks import require_columns
from landfall.schemas import Columns

FLOATING_TYPES = ("float", "double")


def get_columns_of_type(df: DataFrame, *sql_types: str) -> list[str]:
    return [name for name, sql_type in df.dtypes if sql_type in sql_types]


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace existing columns with SQL expressions in one projection, preserving column order."""
    if not expressions:
        return df
    require_columns(df, expressions)
    return df.selectExpr(
        *(
            f"{expressions.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike `DataFrame.drop`, raises an error if a column is missing."""
    return require_columns(df, columns).drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously (case-sensitive), ignoring any that are missing."""
    new_names = [mapping.get(name, name) for name in df.columns]
    return df if new_names == df.columns else df.toDF(*new_names)


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select and cast the schema's columns by name, filling missing columns with null."""
    available = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({quoted(name) if name in available else 'NULL'} AS {sql_type}) AS {quoted(name)}"
            for name, sql_type in schema.items()
        )
    )


def cast_to_string(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast columns to string, preserving nulls."""
    return replace_columns(
        df, {name: f"CAST({quoted(name)} AS string)" for name in columns}
    )


def cast_to_integer(df: DataFrame, column_types: Columns) -> DataFrame:
    """Cast columns to `int` or `bigint`, truncating toward zero. Invalid values become null."""
    return replace_columns(
        df,
        {
            name: to_integer(quoted(name), sql_type)
            for name, sql_type in column_types.items()
        },
    )


def cast_dates_to_string(df: DataFrame) -> DataFrame:
    """Format date columns as yyyy-MM-dd, for tools whose date types cannot hold the year 1000."""
    return cast_to_string(df, get_columns_of_type(df, "date"))


def fill_nulls(df: DataFrame, columns: Sequence[str], value: float = 0) -> DataFrame:
    """Replace null and NaN with `value` in the given numeric columns."""
    return replace_columns(
        df,
        {
            name: f"IF({has_value(df, name)}, {quoted(name)}, {literal(value)})"
            for name in columns
        },
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column."""
    return replace_columns(df, _nan_to_null_exprs(df))


def replace_blanks_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null in every column."""
    string_exprs = {
        name: f"nullif({quoted(name)}, '')"
        for name in get_columns_of_type(df, "string")
    }
    return replace_columns(df, string_exprs | _nan_to_null_exprs(df))


def _nan_to_null_exprs(df: DataFrame) -> dict[str, str]:
    return {
        name: f"nanvl({quoted(name)}, NULL)"
        for name in get_columns_of_type(df, *FLOATING_TYPES)
    }


def has_value(df: DataFrame, column: str) -> str:
    """Return a SQL predicate that is true when the column is neither null nor NaN."""
    if column in get_columns_of_type(df, *FLOATING_TYPES):
        return f"NOT {is_missing(quoted(column))}"
    return f"{quoted(column)} IS NOT NULL"


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key column is null or NaN."""
    return require_columns(df, keys).na.drop(subset=list(map(quoted, keys)))


def drop_sparse_rows(df: DataFrame, min_values: int) -> DataFrame:
    """Drop rows with fewer than `min_values` non-null, non-NaN values."""
    return df.na.drop(thresh=min_values, subset=list(map(quoted, df.columns)))


def build_equality_predicate(filters: Mapping[str, object]) -> str:
    """Return a SQL predicate that is true when every column in `filters` equals its value."""
    conditions = [
        f"{quoted(name)} = {literal(value)}" for name, value in filters.items()
    ]
    return " AND ".join(conditions) or "true"


def filter_equals(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Keep rows that match every equality filter, or all rows if `filters` is empty."""
    return require_columns(df, filters).filter(build_equality_predicate(filters))


def filter_missing(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where the column is null or NaN."""
    return require_columns(df, [column]).filter(f"NOT ({has_value(df, column)})")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
