"""Data profiling: counts, summary statistics and row previews."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from landfall.functions.numbers import is_finite
from landfall.functions.sqltext import exprs, inline_table, literal, quoted, sql
from landfall.operators.columns import FLOATING_TYPES, get_columns_of_type, has_value
from landfall.operators.quantiles import cumulative_counts_around, interpolated_quantile

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# A KLL sketch of this size has a rank error of about 0.04 percent.
SKETCH_SIZE = 8192
_SKETCHES_PER_MERGE = 256
_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", *FLOATING_TYPES)


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.selectExpr("count(*) AS row_count")


def aggregate_columns(
    df: DataFrame, aggs_by_column: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compute named aggregates in a single pass, returning one row per `column_name`."""
    structs = (
        f"struct({literal(column)} AS column_name, "
        + ", ".join(f"{agg_expr} AS {name}" for name, agg_expr in aggs.items())
        + ")"
        for column, aggs in aggs_by_column.items()
    )
    aggregated_df = df.selectExpr(f"array({', '.join(structs)}) AS columns")
    return aggregated_df.selectExpr("inline(columns)")


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return the total row count and the non-null, non-NaN count for each column."""
    return aggregate_columns(
        df,
        {
            name: {
                "row_count": "count(*)",
                "non_null": f"count_if({has_value(df, name)})",
            }
            for name in df.columns
        },
    )


def describe_numeric(df: DataFrame) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles for each numeric column.

    Nulls, NaN and infinities are excluded.
    """
    values_df = _unpivot_finite_values(df)
    cumulative_df = cumulative_counts_around(
        values_df, ["column_name"], "value", list(QUARTILES.values())
    )
    quartiles_df = cumulative_df.groupBy("column_name").agg(
        *exprs(
            *(
                f"{interpolated_quantile('value', p)} AS {name}"
                for name, p in QUARTILES.items()
            )
        )
    )
    agg_functions = {
        "value_count": "count",
        "mean": "avg",
        "stddev": "stddev_samp",
        "minimum": "min",
        "maximum": "max",
    }
    stats_df = aggregate_columns(
        df,
        {
            column: {
                name: f"{function}({value_expr})"
                for name, function in agg_functions.items()
            }
            for column, value_expr in _finite_value_exprs(df).items()
        },
    )
    return stats_df.join(quartiles_df, "column_name", "left").selectExpr(
        "column_name", "value_count", "mean", "stddev", "minimum", *QUARTILES, "maximum"
    )


def approx_describe_numeric(df: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Return exact count, min and max, and approximate quartiles per numeric column in one pass.

    Per-task sketches are merged in two stages, so no single task has to fetch all of them.
    """
    quartile_exprs = ", ".join(
        f"kll_sketch_get_quantile_double(sketch, {literal(fraction)}) AS {name}"
        for name, fraction in QUARTILES.items()
    )
    column_names_table = inline_table(
        [[name] for name in _finite_value_exprs(df)], ["column_name"]
    )
    return sql(
        f"""
        WITH parts AS (
            SELECT column_name, count(*) AS value_count, min(value) AS minimum,
                   max(value) AS maximum, kll_sketch_agg_double(value, {sketch_size}) AS sketch
            FROM (SELECT *, spark_partition_id() DIV {_SKETCHES_PER_MERGE} AS part FROM {{values}})
            GROUP BY column_name, part
        ), merged AS (
            SELECT column_name, sum(value_count) AS value_count, min(minimum) AS minimum,
                   max(maximum) AS maximum, kll_merge_agg_double(sketch, {sketch_size}) AS sketch
            FROM parts GROUP BY column_name
        )
        SELECT column_name, coalesce(value_count, 0) AS value_count, minimum, {quartile_exprs}, maximum
        FROM {column_names_table} LEFT JOIN merged USING (column_name)
        """,
        values=_unpivot_finite_values(df),
    )


def preview(df: DataFrame, order_by: Sequence[str], limit: int = 5) -> DataFrame:
    """Return the first `limit` rows in ascending order, nulls last, with a 1-based `position`."""
    top_df = df.orderBy(
        *(df[quoted(name)].asc_nulls_last() for name in order_by)
    ).limit(limit)
    # Each task keeps only its top rows, so the unpartitioned window sees at most `limit` rows.
    order_clause = ", ".join(f"{quoted(name)} NULLS LAST" for name in order_by)
    return top_df.selectExpr(
        f"row_number() OVER (ORDER BY {order_clause}) AS position", "*"
    )


def _finite_value_exprs(df: DataFrame) -> dict[str, str]:
    double_exprs = {
        name: f"double({quoted(name)})"
        for name in get_columns_of_type(df, *_NUMERIC_TYPES)
    }
    if not double_exprs:
        raise ValueError("The table has no numeric column to describe")
    return {
        name: f"IF({is_finite(expr)}, {expr}, NULL)"
        for name, expr in double_exprs.items()
    }


def _unpivot_finite_values(df: DataFrame) -> DataFrame:
    value_exprs = _finite_value_exprs(df)
    stack_args = ", ".join(
        f"{literal(name)}, {expr}" for name, expr in value_exprs.items()
    )
    unpivoted_df = df.selectExpr(
        f"stack({len(value_exprs)}, {stack_args}) AS (column_name, value)"
    )
    return unpivoted_df.filter("value IS NOT NULL")
