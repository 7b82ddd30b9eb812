"""Streaming ingestion into warehouse tables."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.sqltext import exprs, identifier_list, literal
from landfall.plans.cleaning.temperatures import DEFAULT_COUNTRY, clean_temperatures
from landfall.plans.records.merge import (
    CURRENT_RECORDS,
    sync_from_fact_table,
    insert_new_records,
    upsert_delivery,
    refresh_summary,
)
from landfall.plans.records.summaries import Summary
from landfall.plans.records.versions import snapshot_with_id_stats, read_by_incoming_ids
from landfall.schemas import GLOBAL_TEMPERATURE, IMMIGRATION
from landfall.sources.country_folders import (
    get_country_partition_path,
    parse_temperature_lines,
)
from landfall.sources.deliveries import load_text_lines
from landfall.sources.warehouse import Warehouse, repartition_for_write
from landfall.streaming.landing import Landing, start_micro_batch_query


def stream_arrivals(warehouse: Warehouse, landing: Landing) -> StreamingQuery:
    """Append incoming arrivals to the fact table, skipping duplicate rows.

    Batches are deduplicated against the table itself. A row can be resent at any time, so a state
    store would have to keep a second copy of every row indefinitely. Each batch reads only the
    buckets for its record IDs and is compared only with existing rows that have those IDs.
    """

    def write_batch(batch_df: DataFrame, key: str) -> None:
        if not warehouse.completed(IMMIGRATION, key):
            new_df = _filter_new_arrivals(warehouse, batch_df.distinct())
            warehouse.write(
                IMMIGRATION, repartition_for_write(IMMIGRATION, new_df), key=key
            )

    return start_micro_batch_query(
        landing.arrivals(warehouse.spark), warehouse, landing, "arrivals", write_batch
    )


def _filter_new_arrivals(warehouse: Warehouse, arrivals_df: DataFrame) -> DataFrame:
    """Return arrivals not already in the fact table, using null-safe and NaN-safe equality."""
    if warehouse.is_empty(IMMIGRATION):
        return arrivals_df
    incoming = snapshot_with_id_stats(arrivals_df)
    existing_df = read_by_incoming_ids(warehouse, IMMIGRATION, incoming)
    row_struct = f"struct({identifier_list(IMMIGRATION.columns)})"
    candidates_df = existing_df.selectExpr(
        "cicid AS stored_id", f"{row_struct} AS stored_row"
    )
    return incoming.frame.join(
        candidates_df,
        *exprs(f"cicid = stored_id AND {row_struct} = stored_row"),
        "anti",
    )


def stream_current_records(
    warehouse: Warehouse, landing: Landing, summaries: Sequence[Summary] = ()
) -> StreamingQuery:
    """Upsert incoming arrivals into the current records table and update the given summaries."""
    sync_from_fact_table(warehouse, summaries)

    def write_batch(batch_df: DataFrame, _key: str) -> None:
        if not warehouse.is_empty(CURRENT_RECORDS):
            upsert_delivery(warehouse, batch_df, summaries)
            return
        # Insert directly: the first batch is often the entire backlog, and the target is empty.
        insert_new_records(warehouse, batch_df)
        for summary in summaries:
            refresh_summary(warehouse, summary)

    arrivals_df = landing.arrivals(warehouse.spark)
    return start_micro_batch_query(
        arrivals_df, warehouse, landing, "current_records", write_batch
    )


def stream_temperatures(
    warehouse: Warehouse, landing: Landing, country: str = DEFAULT_COUNTRY
) -> StreamingQuery:
    """Append each temperature file in one country's landing zone partition exactly once."""
    partition_path = get_country_partition_path(
        warehouse.spark, landing.folder, country
    )
    lines_df = load_text_lines(landing.reader(warehouse.spark), partition_path)
    raw_df = parse_temperature_lines(lines_df, literal(country))

    def write_batch(batch_df: DataFrame, key: str) -> None:
        warehouse.write(GLOBAL_TEMPERATURE, batch_df, key=key)

    name = f"temperatures-{quote(country, safe='').replace('%', '_')}"
    return start_micro_batch_query(
        clean_temperatures(raw_df, country), warehouse, landing, name, write_batch
    )
