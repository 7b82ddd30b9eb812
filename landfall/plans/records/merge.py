"""Incrementally merge deliveries into the table of current records.

The table is partitioned by arrival month, then by record id bucket. A merge reads only the buckets
that contain incoming ids. New records are appended, and only partitions with an updated record are
rewritten. Merges are idempotent, so an interrupted job can simply be rerun.

The initial load is range-partitioned by record id in a single shuffle. Each range holds all
versions of its records and spans few buckets, so the same task deduplicates and writes them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from landfall.operators.snapshots import Snapshot, create_snapshot
from landfall.plans.records.summaries import Summary
from landfall.plans.records.versions import (
    current_records,
    deduplicate_by_id_range,
    snapshot_with_id_stats,
    read_by_incoming_ids,
    version,
    select_latest_versions,
)
from landfall.schemas import IMMIGRATION, key_bucket
from landfall.sources.catalog_table import partition_filter_expr
from landfall.sources.load_log import Load
from landfall.sources.warehouse import Warehouse, repartition_for_write

CURRENT_RECORDS = replace(
    IMMIGRATION,
    name="current_immigration",
    partitioned_by=("arrival_year", "arrival_month"),
)


def insert_new_records(warehouse: Warehouse, delivery: DataFrame) -> Load:
    """Insert the latest version of each incoming record whose id is not yet in any partition."""
    sync_from_fact_table(warehouse)
    if warehouse.is_empty(CURRENT_RECORDS):
        return warehouse.write(
            CURRENT_RECORDS, deduplicate_by_id_range(delivery), arranged=True
        )
    incoming = snapshot_with_id_stats(current_records(delivery))
    existing_df = read_by_incoming_ids(warehouse, CURRENT_RECORDS, incoming)
    return warehouse.write(
        CURRENT_RECORDS, incoming.frame.join(existing_df, "cicid", "left_anti")
    )


def upsert_delivery(
    warehouse: Warehouse, delivery: DataFrame, summaries: Sequence[Summary] = ()
) -> Snapshot:
    """Insert new records, update those with a newer incoming version, and ignore the rest.

    An updated record keeps its id. Returns the changes: each cicid with its `old` and `new`
    versions and an `action` of inserted or updated. Only changed records are stored under the
    merge's `load_id`, so they can be read back without scanning the rest of their partitions.
    """
    sync_from_fact_table(warehouse, summaries)
    return _upsert(warehouse, delivery, summaries, built_from={})


def sync_from_fact_table(
    warehouse: Warehouse, summaries: Sequence[Summary] = ()
) -> None:
    """Merge the arrivals loaded since the last sync and refresh the summaries."""
    fact_version = (
        warehouse.version(IMMIGRATION) if warehouse.has_folder(IMMIGRATION) else 0
    )
    synced_version = warehouse.built_from(CURRENT_RECORDS).get(IMMIGRATION.name, 0)
    built_from = {IMMIGRATION.name: fact_version}
    if fact_version != synced_version and warehouse.is_empty(CURRENT_RECORDS):
        records = deduplicate_by_id_range(warehouse.read(IMMIGRATION))
        initial_load = warehouse.stage(CURRENT_RECORDS, records, arranged=True)
        warehouse.publish(replace(initial_load, built_from=built_from))
        synced_version = fact_version
    for summary in summaries:
        refresh_summary(warehouse, summary)
    if fact_version != synced_version:
        appended_df = warehouse.appended_since(IMMIGRATION, synced_version)
        arrivals = warehouse.read(IMMIGRATION) if appended_df is None else appended_df
        _upsert(warehouse, arrivals, summaries, built_from)


def refresh_summary(warehouse: Warehouse, summary: Summary) -> None:
    """Fully recompute a summary unless it is already up to date with the stored records.

    A summary is keyed by the id of the records load it was computed from, so one left stale by an
    interrupted merge is detected and rebuilt here.
    """
    latest_load = warehouse.latest_load(CURRENT_RECORDS)
    key = latest_load.load_id if latest_load else None
    is_up_to_date = (
        warehouse.completed(summary.table, key)
        if key
        else warehouse.is_empty(summary.table)
    )
    if not is_up_to_date:
        counts = summary.count(warehouse.read(CURRENT_RECORDS))
        warehouse.write(summary.table, counts, "overwrite", key)


def _upsert(
    warehouse: Warehouse,
    delivery: DataFrame,
    summaries: Sequence[Summary],
    built_from: Mapping[str, int],
) -> Snapshot:
    incoming = snapshot_with_id_stats(
        select_latest_versions(delivery).selectExpr("cicid", "version AS new")
    )
    existing_df = read_by_incoming_ids(warehouse, CURRENT_RECORDS, incoming)
    old_partition_expr = f"(old.arrival_year, old.arrival_month, {key_bucket('cicid')})"
    changes = create_snapshot(
        existing_df.selectExpr("cicid", "id", f"{version()} AS old")
        .join(incoming.frame, "cicid", "right")
        .filter("old IS NULL OR new > old")
        .selectExpr("*", "IF(old IS NULL, 'inserted', 'updated') AS action"),
        folders=f"collect_set(IF(old IS NULL, NULL, {old_partition_expr}))",
    )
    if not changes.rows and not built_from:
        return changes

    partitions = changes.measures["folders"]
    partition_filter = partition_filter_expr(CURRENT_RECORDS.folder_columns, partitions)
    unchanged_df = warehouse.read(CURRENT_RECORDS, where=partition_filter).join(
        changes.join_side("cicid"), "cicid", "left_anti"
    )
    added_df = changes.frame.selectExpr("id", "cicid", "new.*")
    removed_df = changes.frame.filter("old IS NOT NULL").selectExpr(
        "id", "cicid", "old.*"
    )
    # Unchanged rows are read partition by partition, so only the added rows need a shuffle.
    staged = warehouse.stage_rewrite(
        CURRENT_RECORDS, repartition_for_write(CURRENT_RECORDS, added_df), partitions
    )
    if partitions:
        unchanged_load = warehouse.stage_rewrite(
            CURRENT_RECORDS, unchanged_df, partitions
        )
        staged = replace(
            staged,
            rows=staged.rows + unchanged_load.rows,
            added=staged.added + unchanged_load.added,
        )
    load = warehouse.publish(replace(staged, built_from=built_from))
    for summary in summaries:
        counts = summary.adjust(warehouse.read(summary.table), removed_df, added_df)
        warehouse.write(summary.table, counts, "overwrite", key=load.load_id)
    return changes
