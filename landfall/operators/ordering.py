"""Skew-aware window operations for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.functions.sqltext import exprs, identifier_list, quoted, sql
from landfall.operators.partitioning import assign_range_slices
from landfall.operators.snapshots import checkpoint, lookup_side, create_snapshot

HOT_KEY_ROW_THRESHOLD = 50_000


def with_previous_row(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Add each row's 1-based `position` in its group and the preceding row as `previous`.

    `key` must not be null and `order_by` must be unique within a group. Regular keys use a plain
    window. Hot keys are range-partitioned into slices that are numbered in parallel; each slice
    is then joined to its row offset and the last row of the preceding slice.
    """
    row_struct = f"struct({identifier_list(df.columns)})"
    df = checkpoint(df)
    key_counts = df.groupBy(key).agg(*exprs("count(*) AS group_rows"))
    hot_keys = create_snapshot(
        key_counts.filter(f"group_rows > {hot_key_threshold}").drop("group_rows")
    )

    def add_window_columns(subset_df: DataFrame, *partition_by: str) -> DataFrame:
        window = f"OVER (PARTITION BY {identifier_list(partition_by)} ORDER BY {identifier_list(order_by)})"
        return subset_df.selectExpr(
            "*",
            f"bigint(row_number() {window}) AS position",
            f"lag({row_struct}) {window} AS previous",
        )

    if not hot_keys.rows:
        return add_window_columns(df, key)

    regular_df = add_window_columns(
        df.join(hot_keys.join_side(), key, "left_anti"), key
    )
    sliced_df = assign_range_slices(
        df.join(hot_keys.join_side(), key, "left_semi"), [key, *order_by]
    )
    slice_offsets = sql(
        f"""
        SELECT {quoted(key)}, slice,
               (sum(slice_rows) OVER slices) - slice_rows AS rows_before,
               lag(last_row) OVER slices AS row_before
        FROM (
            SELECT {quoted(key)}, slice, count(*) AS slice_rows,
                   max_by({row_struct}, struct({identifier_list(order_by)})) AS last_row
            FROM {{sliced}} GROUP BY ALL
        )
        WINDOW slices AS (PARTITION BY {quoted(key)} ORDER BY slice)
        """,
        sliced=sliced_df,
    )
    hot_df = (
        add_window_columns(sliced_df, key, "slice")
        .join(lookup_side(slice_offsets), [key, "slice"])
        .selectExpr(
            *map(quoted, df.columns),
            "position + rows_before AS position",
            "coalesce(previous, row_before) AS previous",
        )
    )
    return hot_df.unionByName(regular_df)
