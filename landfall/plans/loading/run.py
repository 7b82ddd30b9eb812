"""Orchestrate the full warehouse load as a single resumable run."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from landfall.concurrency import run_concurrently
from landfall.errors import MissingSourceError
from landfall.functions.sqltext import exprs, inline_table, literal, literal_list
from landfall.operators.columns import union_all
from landfall.operators.snapshots import checkpoint
from landfall.plans.cleaning.airports import DEFAULT_AIRPORT_FILTERS
from landfall.plans.cleaning.labels import SHEET_TO_TABLE
from landfall.plans.cleaning.temperatures import DEFAULT_COUNTRY
from landfall.plans.loading import loads
from landfall.plans.loading.star import (
    STAR_TABLES,
    build_star_model,
    find_unloaded_tables,
)
from landfall.schemas import WAREHOUSE_TABLES, Table
from landfall.sources.readers import Source
from landfall.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Sources:
    """Input sources for a run. Omitting a source leaves its tables unchanged."""

    immigration: Source | None = None
    demographics: Source | None = None
    airports: Source | None = None
    temperatures: Source | None = None
    labels: Source | None = None


@dataclass(frozen=True)
class Choices:
    """Options controlling what is loaded from each source. See `loads` for details."""

    airport_filters: Mapping[str, object] = field(
        default_factory=DEFAULT_AIRPORT_FILTERS.copy
    )
    country: str = DEFAULT_COUNTRY
    split_into: str | None = None
    sheet_tables: Mapping[str, str] = field(default_factory=SHEET_TO_TABLE.copy)


@dataclass(frozen=True)
class RunReport:
    """Run summary: rows stored per written table and the result of the last SQL statement."""

    run_id: str
    rows_stored: dict[str, int]
    result: DataFrame | None


def create_tables(
    warehouse: Warehouse, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> None:
    """Create any missing tables in order, stopping at the first error."""
    for table in tables:
        warehouse.create(table)


def drop_tables(
    warehouse: Warehouse, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> None:
    """Drop only the given tables, including their data."""
    for table in tables:
        warehouse.drop(table)


def load_sources(
    warehouse: Warehouse,
    sources: Sources,
    mode: str,
    options: Choices,
    key: str | None = None,
) -> None:
    """Load the given sources concurrently. If one fails, the others still finish."""
    jobs = [
        partial(loader, warehouse, source, *loader_args, mode=mode, key=key)
        for source, loader, *loader_args in (
            (sources.immigration, loads.load_immigration),
            (sources.demographics, loads.load_demographics),
            (sources.airports, loads.load_airports, options.airport_filters),
            (
                sources.temperatures,
                loads.load_temperatures,
                options.country,
                options.split_into,
            ),
            (sources.labels, loads.load_labels, options.sheet_tables),
        )
        if source
    ]
    if not jobs:
        raise MissingSourceError("A run needs at least one source")
    run_concurrently(warehouse.spark, jobs)


def load_warehouse(
    warehouse: Warehouse,
    sources: Sources,
    mode: str,
    options: Choices = Choices(),
    statements: Sequence[str] = (),
    run_id: str | None = None,
) -> RunReport:
    """Create the tables, load one or more sources, refresh the star schema, then run SQL.

    If a load fails, the run aborts before refreshing the star schema. Retrying with the same
    `run_id` resumes the run and skips completed loads.
    """
    run_id = run_id or uuid.uuid4().hex
    logger.info("Run %s started; pass this id to resume it", run_id)
    create_tables(warehouse)
    load_sources(warehouse, sources, mode, options, run_id)
    if unloaded_tables := find_unloaded_tables(warehouse):
        logger.warning(
            "The star model waits for a first load of %s", ", ".join(unloaded_tables)
        )
    else:
        build_star_model(warehouse, run_id)
    rows_stored = {
        table.name: load.rows
        for table in (*WAREHOUSE_TABLES, *filter(warehouse.has_folder, STAR_TABLES))
        if (load := warehouse.completed(table, run_id))
    }
    return RunReport(run_id, rows_stored, run_statements(warehouse, statements))


def run_statements(warehouse: Warehouse, statements: Sequence[str]) -> DataFrame | None:
    """Run the non-blank SQL statements in order and return the last result.

    Queries are materialized eagerly so that errors fail the run instead of a downstream consumer.
    """
    result = None
    for statement in filter(str.strip, statements):
        result = warehouse.sql(statement)
        if result.columns:
            result = checkpoint(result)
    return result


def count_table_rows(
    warehouse: Warehouse, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Count rows and distinct generated IDs per table (null for tables without generated IDs)."""
    table_dfs = (
        warehouse.read(table).selectExpr(
            f"{literal(table.name)} AS table_name",
            "id" if table.generated_id else "NULL AS id",
            "1 AS n",
        )
        for table in tables
    )
    # Add a zero-count placeholder row per table so that empty tables appear in the result.
    placeholders = inline_table(
        [(table.name, None, 0) for table in tables], ["table_name", "id", "n"]
    )
    id_tables = (
        f"array({literal_list(table.name for table in tables if table.generated_id)})"
    )
    id_count_expr = (
        f"IF(array_contains({id_tables}, table_name), count(DISTINCT id), NULL)"
    )
    return (
        union_all([*table_dfs, warehouse.spark.sql(placeholders)])
        .groupBy("table_name")
        .agg(*exprs("sum(n) AS row_count", f"{id_count_expr} AS id_count"))
    )
