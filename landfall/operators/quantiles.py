"""Exact quantiles without holding a group's values in memory.

The input is first aggregated to one row per distinct value, with `frequency` (the value's row
count), `upto` (the cumulative count, inclusive) and `total` (the group's row count). A quantile
is then a regular aggregate over these rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.functions.sqltext import exprs, identifier_list, literal, quoted, sql
from landfall.operators.partitioning import assign_range_slices
from landfall.operators.snapshots import lookup_side


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return cumulative counts for all distinct values in each group.

    Intended for low-cardinality values, such as a number of days.
    """
    partition_clause = f"PARTITION BY {identifier_list(keys)}"
    return _count_frequencies(df, keys, value_col).selectExpr(
        "*",
        f"sum(frequency) OVER ({partition_clause} ORDER BY {quoted(value_col)}) AS upto",
        f"sum(frequency) OVER ({partition_clause}) AS total",
    )


def cumulative_counts_around(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Sequence[float]
) -> DataFrame:
    """Return cumulative counts for the distinct values near the given quantiles.

    Scales to high-cardinality groups: values are range-partitioned into slices, per-slice counts
    identify the few slices that contain a requested position, and only those are sorted. The
    keys must not be null.
    """
    sliced_df = assign_range_slices(
        _count_frequencies(df, keys, value_col), [*keys, value_col]
    )
    contains_quantile = " OR ".join(
        f"{_quantile_position(fraction)} BETWEEN rows_before - 1 AND rows_before + slice_rows"
        for fraction in fractions
    )
    quantile_slices = sql(
        f"""
        WITH sizes AS (
            SELECT {identifier_list(keys)}, slice, sum(frequency) AS slice_rows FROM {{sliced}} GROUP BY ALL
        ), placed AS (
            SELECT *,
                   sum(slice_rows) OVER (PARTITION BY {identifier_list(keys)} ORDER BY slice) - slice_rows
                       AS rows_before,
                   sum(slice_rows) OVER (PARTITION BY {identifier_list(keys)}) AS total
            FROM sizes
        )
        SELECT {identifier_list(keys)}, slice, rows_before, total FROM placed WHERE {contains_quantile}
        """,
        sliced=sliced_df,
    )
    slice_window = (
        f"PARTITION BY {identifier_list(keys)}, slice ORDER BY {quoted(value_col)}"
    )
    return sliced_df.join(lookup_side(quantile_slices), [*keys, "slice"]).selectExpr(
        *map(quoted, [*keys, value_col]),
        "frequency",
        f"rows_before + sum(frequency) OVER ({slice_window}) AS upto",
        "total",
    )


def interpolated_quantile(value_expr: str, fraction: float) -> str:
    """Build a SQL aggregate that linearly interpolates the value at position fraction * (n - 1)."""
    position = _quantile_position(fraction)
    lower = f"double(min({value_expr}) FILTER (WHERE upto > floor({position})))"
    upper = f"double(min({value_expr}) FILTER (WHERE upto > ceil({position})))"
    return f"{lower} + ({upper} - {lower}) * min({position} - floor({position}))"


def nearest_rank_quantile(value_expr: str, fraction: float) -> str:
    """Build a SQL aggregate for the smallest value whose cumulative share reaches `fraction`."""
    # Use a decimal literal: a floating-point product could just exceed an integer and skip a row.
    return f"min({value_expr}) FILTER (WHERE upto >= {fraction}BD * total)"


def _quantile_position(fraction: float) -> str:
    return f"({literal(float(fraction))} * (total - 1))"


def _count_frequencies(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return df.groupBy(*keys, value_col).agg(*exprs("count(*) AS frequency"))
