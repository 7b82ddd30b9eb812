"""Streaming aggregations over incoming arrivals.

Spark keeps the running counts in streaming state, which grows with the number of groups rather
than rows. Each batch overwrites the totals of the groups it updated, so replays are idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.dates import is_known_date
from landfall.functions.sqltext import exprs, identifier_list
from landfall.operators.snapshots import checkpoint
from landfall.plans.cleaning.labels import build_label_lookup
from landfall.plans.quality.integrity import count_code_usage
from landfall.plans.quality.monitoring import LATE_AFTER_DAYS
from landfall.schemas import PORT_CODE, Table
from landfall.sources.warehouse import Warehouse
from landfall.streaming.landing import Landing, start_micro_batch_query

DAILY_PORT_COUNTS = Table(
    "daily_port_counts",
    {
        "port_code": "string",
        "arrival_date": "date",
        "port": "string",
        "arrivals": "bigint",
        "filed_late": "bigint",
    },
)

ORPHAN_CODES = Table(
    "orphan_codes",
    {
        "column_name": "string",
        "table_name": "string",
        "code": "string",
        "row_count": "bigint",
        "first_filed": "date",
        "last_filed": "date",
    },
)


def stream_daily_port_counts(
    warehouse: Warehouse, landing: Landing, labels: DataFrame
) -> StreamingQuery:
    """Maintain `daily_port_counts`: total and late-filed arrivals per port and day."""
    is_late = f"{is_known_date('log_date')} AND datediff(log_date, arrival_date) > {LATE_AFTER_DAYS}"
    counts_df = (
        landing.arrivals(warehouse.spark)
        .filter(is_known_date("arrival_date"))
        .groupBy("port_code", "arrival_date")
        .agg(*exprs("count(*) AS arrivals", f"count_if({is_late}) AS filed_late"))
    )
    ports_df = build_label_lookup(labels, PORT_CODE, "port_code", "port")

    def write_batch(updates_df: DataFrame, _key: str) -> None:
        existing_df = warehouse.read(DAILY_PORT_COUNTS).drop("port")
        merged_df = _upsert_rows(existing_df, updates_df, ["port_code", "arrival_date"])
        warehouse.write(
            DAILY_PORT_COUNTS,
            merged_df.join(ports_df, "port_code", "left"),
            "overwrite",
        )

    return start_micro_batch_query(
        counts_df, warehouse, landing, DAILY_PORT_COUNTS.name, write_batch
    )


def stream_orphan_codes(
    warehouse: Warehouse, landing: Landing, labels: DataFrame
) -> StreamingQuery:
    """Maintain `orphan_codes`: codes in use but missing from `labels`, with their filing dates."""
    filed_date = f"IF({is_known_date('log_date')}, log_date, NULL)"
    usage_df = count_code_usage(
        landing.arrivals(warehouse.spark),
        f"min({filed_date}) AS first_filed",
        f"max({filed_date}) AS last_filed",
    ).withColumnRenamed("uses", "row_count")

    def write_batch(updates_df: DataFrame, _key: str) -> None:
        merged_df = _upsert_rows(
            warehouse.read(ORPHAN_CODES), updates_df, ["column_name", "code"]
        )
        orphans_df = merged_df.join(labels, ["table_name", "code"], "left_anti")
        warehouse.write(ORPHAN_CODES, orphans_df, "overwrite")

    return start_micro_batch_query(
        usage_df, warehouse, landing, ORPHAN_CODES.name, write_batch
    )


def _upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates_df` into `existing_df`, matching on `keys` with null-safe equality."""
    # A stateful micro-batch must be evaluated exactly once and in full.
    updates_df = checkpoint(updates_df)
    join_key = f"struct({identifier_list(keys)}) AS key"
    unchanged_df = existing_df.selectExpr("*", join_key).join(
        updates_df.selectExpr(join_key), "key", "left_anti"
    )
    return unchanged_df.drop("key").unionByName(updates_df)
