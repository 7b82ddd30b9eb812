"""Checks for the unique and foreign key constraints the warehouse declares but cannot enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from landfall.functions.sqltext import exprs, inline_table, literal, sql
from landfall.operators.columns import union_all
from landfall.plans.cleaning.labels import labels_in_force
from landfall.schemas import (
    FOREIGN_KEYS,
    IMMIGRATION,
    LABEL_KEYS,
    WAREHOUSE_TABLES,
    LabelTable,
)


def find_key_violations(
    tables: Mapping[str, DataFrame], labels: DataFrame
) -> DataFrame:
    """Return duplicate and null key values in the label tables and in `tables`."""
    grouped_tables = [labels.groupBy("table_name", *exprs("code AS key"))] + [
        tables[table.name].groupBy(
            *exprs(f"{literal(table.name)} AS table_name", f"{table.key} AS key")
        )
        for table in WAREHOUSE_TABLES
        if table.key and table.name in tables
    ]
    return union_all(
        grouped.count()
        .filter("count > 1 OR key IS NULL")
        .selectExpr("table_name", "string(key) AS key_value", "count AS row_count")
        for grouped in grouped_tables
    )


def count_code_usage(arrivals: DataFrame, *agg_exprs: str) -> DataFrame:
    """Count each non-null code per coded column, with its label table and any extra aggregates.

    All nine columns are unpivoted in a single pass, for batch or streaming input. Numeric codes
    are cast to strings only after aggregation.
    """
    stack_args = ", ".join(
        (
            f"{index}, {key.column}, NULL"
            if key.parent.code_type == "int"
            else f"{index}, NULL, {key.column}"
        )
        for index, key in enumerate(LABEL_KEYS)
    )
    name_pairs = ", ".join(
        f"({literal(key.column)}, {literal(key.parent.name)})" for key in LABEL_KEYS
    )
    return (
        arrivals.selectExpr(
            "*", f"stack({len(LABEL_KEYS)}, {stack_args}) AS (slot, number, text)"
        )
        .filter("number IS NOT NULL OR text IS NOT NULL")
        .groupBy("slot", "number", "text")
        .agg(*exprs("count(*) AS uses", *agg_exprs))
        .selectExpr(
            f"array({name_pairs})[slot].col1 AS column_name",
            f"array({name_pairs})[slot].col2 AS table_name",
            "coalesce(text, string(number)) AS code",
            "* EXCEPT (slot, number, text)",
        )
    )


def orphan_keys(tables: Mapping[str, DataFrame], labels: DataFrame) -> DataFrame:
    """Count the orphan rows and distinct orphan values for each foreign key.

    `tables` maps the names of the four non-label tables to their DataFrames. Both sides are
    reduced to distinct values before the join.
    """
    child_dfs = [
        count_code_usage(tables[IMMIGRATION.name]).selectExpr(
            "column_name", "code", "uses"
        ),
        *(
            tables[key.child.name]
            .filter(f"{key.column} IS NOT NULL")
            .groupBy(
                *exprs(f"{literal(key.column)} AS column_name", f"{key.column} AS code")
            )
            .agg(*exprs("count(*) AS uses"))
            for key in FOREIGN_KEYS
            if key.child is not IMMIGRATION
        ),
    ]
    parent_dfs = [
        labels.selectExpr("table_name AS parent_table", "code"),
        *(
            tables[key.parent.name].selectExpr(
                f"{literal(key.parent.name)} AS parent_table",
                f"{key.parent_column} AS code",
            )
            for key in FOREIGN_KEYS
            if not isinstance(key.parent, LabelTable)
        ),
    ]
    declared_keys = [(key.column, key.parent.name) for key in FOREIGN_KEYS]
    return sql(
        f"""
        SELECT column_name AS child_column, parent_table,
               coalesce(sum(uses), 0) AS checked_rows,
               coalesce(sum(uses) FILTER (WHERE has_parent IS NULL), 0) AS orphan_rows,
               count(code) FILTER (WHERE has_parent IS NULL) AS orphan_values
        FROM {inline_table(declared_keys, ["column_name", "parent_table"])}
        LEFT JOIN {{children}} USING (column_name)
        LEFT JOIN (SELECT DISTINCT *, true AS has_parent FROM {{parents}})
            USING (parent_table, code)
        GROUP BY column_name, parent_table
        """,
        children=union_all(child_dfs),
        parents=union_all(parent_dfs),
    )


def repairable_codes(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Return orphan codes that match exactly one label code after normalization.

    Normalization ignores case, padding and leading zeros. These orphans are formatting errors and
    can be mapped to the matching code; all others need a new label.
    """
    normalized_code = "trim(LEADING '0' FROM upper(trim(code)))"
    return sql(
        f"""
        WITH listed AS (
            SELECT table_name, {normalized_code} AS plain, min(code) AS listed_code, min(label) AS label
            FROM {{labels}} GROUP BY ALL HAVING count(*) = 1
        ), orphans AS (
            SELECT *, {normalized_code} AS plain
            FROM {{uses}} LEFT ANTI JOIN {{labels}} USING (table_name, code)
            WHERE trim(code) <> ''
        )
        SELECT column_name, code, listed_code, label, uses AS row_count
        FROM orphans JOIN listed USING (table_name, plain)
        """,
        labels=labels_in_force(labels),
        uses=count_code_usage(arrivals),
    )
