"""Audit how cleaning affects raw rows. Reuses the cleaning rules so the audit cannot drift."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from landfall import schemas
from landfall.functions.numbers import is_missing
from landfall.functions.sqltext import literal
from landfall.operators.columns import build_equality_predicate, union_all
from landfall.operators.profile import aggregate_columns
from landfall.plans.cleaning.airports import DEFAULT_AIRPORT_FILTERS
from landfall.plans.cleaning.immigration import (
    HAS_VALID_ID,
    RAW_COLUMN_NAMES,
    fact_column_exprs,
    parsed_value_expr,
)
from landfall.plans.cleaning.labels import read_labels
from landfall.plans.cleaning.temperatures import HAS_DATE_AND_CITY, DEFAULT_COUNTRY

OUTCOMES = ("missing", "invalid", "truncated", "intact")


def find_missing_departures(raw_df: DataFrame) -> DataFrame:
    """Return arrivals with no valid departure date; `cause` marks it missing or out of range."""
    return raw_df.filter(
        f"{HAS_VALID_ID} AND {parsed_value_expr('departure_date')} IS NULL"
    ).selectExpr(
        *fact_column_exprs(
            "cicid", "port_code", "arrival_date", "date_allowed_stay", "log_date"
        ),
        f"IF({is_missing('depdate')}, 'missing', 'out_of_range') AS cause",
    )


def audit_cleaning(raw_df: DataFrame) -> DataFrame:
    """Count missing, invalid, truncated and intact values in each integer and date column.

    The ID column is checked on all records, and other columns only on records with a valid ID.
    """
    audited_columns = [
        name
        for name, sql_type in schemas.IMMIGRATION.columns.items()
        if sql_type in ("int", "bigint", "date")
    ]
    # Pre-aggregate by outcome combination: low cardinality keeps the final aggregation cheap.
    outcomes = raw_df.selectExpr(
        *(f"{_outcome_index_expr(name)} AS {name}" for name in audited_columns)
    )
    outcome_counts = outcomes.groupBy(*audited_columns).count()

    def build_count_expr(predicate: str) -> str:
        return f"coalesce(sum(count) FILTER (WHERE {predicate}), 0)"

    return aggregate_columns(
        outcome_counts,
        {
            name: {"row_count": build_count_expr(f"{name} IS NOT NULL")}
            | {
                outcome: build_count_expr(f"{name} = {code}")
                for code, outcome in enumerate(OUTCOMES)
            }
            for name in audited_columns
        },
    )


def _outcome_index_expr(column: str) -> str:
    """Build the SQL expression for a value's index in `OUTCOMES`, or null if it is not audited."""
    raw_column = RAW_COLUMN_NAMES[column]
    is_numeric = schemas.RAW_IMMIGRATION.columns[raw_column] == "double"
    outcome_expr = f"""CASE WHEN {is_missing(raw_column) if is_numeric else f"{raw_column} IS NULL"} THEN 0
                       WHEN {parsed_value_expr(column)} IS NULL THEN 1
                       WHEN {f"{raw_column} <> rint({raw_column})" if is_numeric else "false"} THEN 2
                       ELSE 3 END"""
    return (
        outcome_expr
        if column == "cicid"
        else f"IF({HAS_VALID_ID}, {outcome_expr}, NULL)"
    )


def reconcile_loads(
    raw_dfs: Mapping[str, DataFrame],
    airport_filters: Mapping[str, object] = DEFAULT_AIRPORT_FILTERS,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Count rows read, filtered out, rejected and kept per source. `raw_dfs` is keyed by name."""
    labels = read_labels(raw_dfs[schemas.LABEL_SHEETS.name])

    def count_rows(
        table: schemas.RawTable, in_scope: str = "true", is_valid: str = "true"
    ) -> DataFrame:
        df = labels if table is schemas.LABEL_SHEETS else raw_dfs[table.name]
        return df.selectExpr(
            f"{literal(table.name)} AS source",
            "count(*) AS rows_read",
            f"count_if(({in_scope}) IS NOT TRUE) AS filtered_out",
            f"count_if(({in_scope}) AND ({is_valid}) IS NOT TRUE) AS rejected",
            f"count_if(({in_scope}) AND ({is_valid})) AS rows_kept",
        )

    return union_all(
        [
            count_rows(schemas.RAW_IMMIGRATION, is_valid=HAS_VALID_ID),
            count_rows(schemas.RAW_DEMOGRAPHIC),
            count_rows(
                schemas.RAW_AIRPORT, in_scope=build_equality_predicate(airport_filters)
            ),
            count_rows(
                schemas.RAW_TEMPERATURE,
                build_equality_predicate({"country": country}),
                HAS_DATE_AND_CITY,
            ),
            count_rows(
                schemas.LABEL_SHEETS, "table_name IS NOT NULL", "clean_code IS NOT NULL"
            ),
        ]
    )
