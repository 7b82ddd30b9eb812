"""Deduplicate and compare record versions.

Resent and corrected rows share a `cicid`. The latest version is chosen by filing date, then by
departure date, then by the greater value in the first remaining column that differs. This is a
total order, so the result is deterministic regardless of input row order.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from landfall.functions.sqltext import (
    exprs,
    identifier_list,
    literal,
    literal_list,
    sql,
)
from landfall.operators.partitioning import (
    repartition_by_boundaries,
    compute_range_boundaries,
)
from landfall.operators.snapshots import Snapshot, create_snapshot
from landfall.schemas import IMMIGRATION, KEY_BUCKET, Table, key_bucket
from landfall.sources.warehouse import Warehouse

VALUE_COLUMNS = tuple(name for name in IMMIGRATION.columns if name != "cicid")
PRECEDENCE_COLUMNS = tuple(
    dict.fromkeys(["log_date", "departure_date", *VALUE_COLUMNS])
)
TRACKED_COLUMNS = ("addr_code", "departure_date", "date_allowed_stay")


def version(columns: Sequence[str] = VALUE_COLUMNS) -> str:
    """Build a struct expression that contains `columns` and sorts highest for the latest version.

    Columns with lower precedence than all of `columns` cannot affect the result and are pruned.
    """
    return f"struct({identifier_list(PRECEDENCE_COLUMNS[: max(map(PRECEDENCE_COLUMNS.index, columns)) + 1])})"


def select_latest_versions(
    arrivals: DataFrame,
    columns: Sequence[str] = VALUE_COLUMNS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the latest `version` struct for each cicid, using map-side partial aggregation.

    If the input is partitioned by columns derived from cicid, pass them as `within` to avoid a shuffle.
    """
    return arrivals.groupBy("cicid", *within).agg(
        *exprs(f"max({version(columns)}) AS version")
    )


def current_records(
    arrivals: DataFrame,
    columns: Sequence[str] = VALUE_COLUMNS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per cicid with the given columns from its latest version."""
    latest_df = select_latest_versions(arrivals, columns, within)
    return latest_df.selectExpr("cicid", *(f"version.{name}" for name in columns))


def deduplicate_by_id_range(arrivals: DataFrame) -> DataFrame:
    """Return the current records, range-partitioned by id in a single shuffle.

    Hot ids with enough duplicates to fill a partition are pre-aggregated map-side to avoid skew.
    """
    boundaries = compute_range_boundaries(arrivals, "cicid")
    if hot_ids := sorted(
        {start for start, next_start in pairwise(boundaries) if start == next_start}
    ):
        is_hot = f"double(cicid) IN ({literal_list(hot_ids)})"
        non_hot_df = arrivals.filter(f"({is_hot}) IS NOT TRUE").select(
            "cicid", *VALUE_COLUMNS
        )
        arrivals = non_hot_df.unionByName(current_records(arrivals.filter(is_hot)))
    return current_records(
        repartition_by_boundaries(arrivals, "cicid", boundaries), within=["key_range"]
    )


def snapshot_with_id_stats(df: DataFrame) -> Snapshot:
    """Snapshot incoming rows along with the min, max and buckets of their record ids."""
    return create_snapshot(
        df,
        lowest="coalesce(min(cicid), 0)",
        highest="coalesce(max(cicid), -1)",
        buckets=f"collect_set({key_bucket('cicid')})",
    )


def filter_by_incoming_ids(df: DataFrame, incoming: Snapshot) -> DataFrame:
    """Keep rows whose cicid is in `incoming`. The id range filter lets the scan skip row groups."""
    in_range_df = df.filter(
        "cicid BETWEEN {lowest}L AND {highest}L".format(**incoming.measures)
    )
    return in_range_df.join(incoming.join_side("cicid"), "cicid", "left_semi")


def read_by_incoming_ids(
    warehouse: Warehouse, table: Table, incoming: Snapshot
) -> DataFrame:
    """Apply `filter_by_incoming_ids` to a bucketed table, reading only the matching buckets."""
    buckets = literal_list(incoming.measures["buckets"] or [None])
    return filter_by_incoming_ids(
        warehouse.read(table, where=f"{KEY_BUCKET} IN ({buckets})"), incoming
    )


def classify_delivery_changes(arrivals: DataFrame, delivery: DataFrame) -> DataFrame:
    """Classify each incoming cicid as new, same, newer or stale, and list its changed columns."""
    incoming = snapshot_with_id_stats(select_latest_versions(delivery))
    changed_column_exprs = ", ".join(
        f"IF(old.version.{name} <=> new.version.{name}, NULL, {literal(name)})"
        for name in VALUE_COLUMNS
    )
    return sql(
        f"""
        SELECT cicid,
               CASE WHEN old.version IS NULL THEN 'new'
                    WHEN new.version = old.version THEN 'same'
                    WHEN new.version > old.version THEN 'newer'
                    ELSE 'stale' END AS status,
               IF(old.version IS NULL, NULL, concat_ws(',', {changed_column_exprs})) AS changed_columns
        FROM {{delivered}} AS new LEFT JOIN {{stored}} AS old USING (cicid)
        """,
        delivered=incoming.frame,
        stored=select_latest_versions(filter_by_incoming_ids(arrivals, incoming)),
    )


def build_record_history(
    arrivals: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history with one row per change in a record's tracked columns.

    Only the latest version per filing date is used. `valid_to` is exclusive, and null if current.
    """
    tracked_fields = ", ".join(f"winner.{name}" for name in tracked_columns)
    return sql(
        f"""
        WITH daily AS (
            SELECT cicid, log_date, max({version(tracked_columns)}) AS winner
            FROM {{arrivals}} GROUP BY cicid, log_date
        ), states AS (
            SELECT cicid, log_date, struct({tracked_fields}) AS state FROM daily
        ), compared AS (
            SELECT *, lag(state) OVER (PARTITION BY cicid ORDER BY log_date) AS earlier FROM states
        )
        SELECT cicid, row_number() OVER changes AS version, state.*,
               log_date AS valid_from, lead(log_date) OVER changes AS valid_to
        FROM compared
        WHERE state IS DISTINCT FROM earlier
        WINDOW changes AS (PARTITION BY cicid ORDER BY log_date)
        """,
        arrivals=arrivals,
    )
