"""Queries on current records and changes from the next delivery. Merges use a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.sqltext import exprs, literal, sql
from landfall.operators.columns import cast_dates_to_string
from landfall.operators.snapshots import checkpoint
from landfall.plans.dataset import Dataset
from landfall.plans.records import merge, versions
from landfall.plans.records.merge import CURRENT_RECORDS
from landfall.plans.records.summaries import MONTHLY_SUMMARY
from landfall.sources.warehouse import Warehouse, create_scratch_warehouse


def current_immigration_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent and corrected rows, keeping the latest version of each record id."""
    return cast_dates_to_string(
        versions.current_records(Dataset(spark, data_dir).arrivals())
    )


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the next delivery would change each record, without applying it."""
    dataset = Dataset(spark, data_dir)
    return versions.classify_delivery_changes(dataset.arrivals(), dataset.updates())


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's destination, departure and allowed stay history from both deliveries."""
    dataset = Dataset(spark, data_dir)
    return cast_dates_to_string(
        versions.build_record_history(dataset.arrivals().union(dataset.updates()))
    )


def upsert_immigration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next delivery and return every stored record with its merge action."""
    dataset = Dataset(spark, data_dir)
    warehouse = _load_first_delivery(dataset)
    actions = merge.upsert_delivery(warehouse, dataset.updates()).join_side(
        "cicid", "action"
    )
    # All changed records are stored under the latest load id, so the rest can skip the join.
    load_id = literal(warehouse.latest_load(CURRENT_RECORDS).load_id)
    latest_load_df = warehouse.read(
        CURRENT_RECORDS, with_id=False, where=f"load_id = {load_id}"
    )
    other_loads_df = warehouse.read(
        CURRENT_RECORDS, with_id=False, where=f"load_id <> {load_id}"
    )
    merged_df = latest_load_df.join(actions, "cicid", "left").unionByName(
        other_loads_df, allowMissingColumns=True
    )
    return cast_dates_to_string(merged_df.na.fill("kept", ["action"]))


def insert_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only the next delivery's new records and return monthly row counts before and after."""
    dataset = Dataset(spark, data_dir)
    warehouse = _load_first_delivery(dataset)
    partition_columns = list(CURRENT_RECORDS.partitioned_by)

    def count_by_month(alias: str) -> DataFrame:
        return (
            warehouse.read(CURRENT_RECORDS)
            .groupBy(*partition_columns)
            .agg(*exprs(f"count(*) AS {alias}"))
        )

    counts_before = checkpoint(count_by_month("rows_before"))
    merge.insert_new_records(warehouse, dataset.updates())
    counts = (
        count_by_month("rows_after")
        .join(counts_before, partition_columns, "left")
        .na.fill(0, ["rows_before"])
    )
    return counts.selectExpr(
        *partition_columns,
        "rows_before",
        "rows_after - rows_before AS rows_added",
        "rows_after",
    )


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary counts by month and state before and after merging the next delivery."""
    dataset = Dataset(spark, data_dir)
    warehouse = _load_first_delivery(dataset)
    merge.refresh_summary(warehouse, MONTHLY_SUMMARY)
    summary_before = checkpoint(warehouse.read(MONTHLY_SUMMARY.table))
    merge.upsert_delivery(warehouse, dataset.updates(), [MONTHLY_SUMMARY])
    return sql(
        """
        SELECT month, addr_code, sum(earlier) AS records_before, sum(records) AS records_after,
               sum(departed) AS departed_after
        FROM (
            SELECT month, addr_code, 0 AS earlier, records, departed FROM {after}
            UNION ALL SELECT month, addr_code, records, 0, 0 FROM {before}
        )
        GROUP BY month, addr_code
        """,
        before=summary_before,
        after=warehouse.read(MONTHLY_SUMMARY.table),
    )


def _load_first_delivery(dataset: Dataset) -> Warehouse:
    warehouse = create_scratch_warehouse(dataset.spark)
    merge.insert_new_records(warehouse, dataset.arrivals())
    return warehouse
