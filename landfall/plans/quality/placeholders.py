"""Add placeholder rows to the label tables so that every code used by an arrival has a row."""

from functools import partial

from pyspark.sql import DataFrame

from landfall.concurrency import run_concurrently
from landfall.functions.sqltext import literal, sql
from landfall.operators.snapshots import checkpoint, create_snapshot
from landfall.plans.cleaning.labels import select_label_codes
from landfall.plans.loading.loads import read_stored_labels
from landfall.plans.quality.integrity import count_code_usage
from landfall.schemas import LABEL_TABLES, LabelTable
from landfall.sources.warehouse import Warehouse

PLACEHOLDER_LABEL = "Unknown"
# Placeholders sort after every sheet row, so a real label loaded later takes precedence.
PLACEHOLDER_ROW_NO = 2**63 - 1


def complete_label_tables(warehouse: Warehouse, arrivals: DataFrame) -> DataFrame:
    """Append a placeholder row for each code in use that is missing from its label table.

    Returns every code in the completed tables with its label, a placeholder flag and its usage
    count in the arrivals.
    """
    usage_counts = checkpoint(
        sql(
            "SELECT table_name, code, sum(uses) AS uses FROM {by_column} GROUP BY ALL",
            by_column=count_code_usage(arrivals),
        )
    )
    missing_codes = create_snapshot(
        usage_counts.join(
            read_stored_labels(warehouse), ["table_name", "code"], "left_anti"
        ).selectExpr("table_name", "code", f"{literal(PLACEHOLDER_LABEL)} AS label"),
        table_names="collect_set(table_name)",
    )

    def append_placeholders(table: LabelTable) -> None:
        placeholder_df = select_label_codes(
            missing_codes.frame, table, table.key, table.label
        )
        warehouse.write(
            table, placeholder_df.selectExpr("*", f"{PLACEHOLDER_ROW_NO} AS row_no")
        )

    incomplete_tables = [
        table
        for table in LABEL_TABLES
        if table.name in missing_codes.measures["table_names"]
    ]
    run_concurrently(
        warehouse.spark,
        [partial(append_placeholders, table) for table in incomplete_tables],
    )
    return sql(
        f"""
        SELECT table_name, code, first.label, first.row_no = {PLACEHOLDER_ROW_NO} AS placeholder,
               coalesce(uses, 0) AS uses
        FROM (
            SELECT table_name, code, min(struct(row_no, label)) AS first
            FROM {{labels}} GROUP BY ALL
        )
        LEFT JOIN {{uses}} USING (table_name, code)
        """,
        labels=read_stored_labels(warehouse),
        uses=usage_counts,
    )
