"""The five source loads. Each reads, validates, cleans and writes one source.

All of them take the warehouse's write `mode` and an optional idempotency `key`. A load whose key
has already completed is skipped without reading its source, which makes it safe to rerun.
"""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from landfall import schemas
from landfall.concurrency import run_concurrently
from landfall.errors import EmptySourceError
from landfall.functions.sqltext import literal
from landfall.operators.columns import union_all
from landfall.plans.cleaning.airports import DEFAULT_AIRPORT_FILTERS, clean_airports
from landfall.plans.cleaning.demographics import clean_demographics
from landfall.plans.cleaning.immigration import clean_immigration
from landfall.plans.cleaning.labels import SHEET_TO_TABLE, read_labels, require_sheets
from landfall.plans.cleaning.temperatures import DEFAULT_COUNTRY, clean_temperatures
from landfall.sources.country_folders import read_country, split_if_needed
from landfall.sources.deliveries import read_delivery
from landfall.sources.load_log import Load
from landfall.sources.readers import Source, read_source, ensure_parallelism
from landfall.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

REJECTED_LABELS = schemas.Table("rejected_labels", schemas.LABEL_SHEETS.columns)


def rejected_lines(raw: schemas.RawTable) -> schemas.Table:
    """Return the quarantine table for the rejected files and lines of a source's deliveries."""
    columns = {"file_path": "string", "reason": "string", "line_text": "string"}
    return schemas.Table(f"rejected_{raw.dataset}_lines", columns)


def load_immigration(
    warehouse: Warehouse, source: Source, mode: str = "append", key: str | None = None
) -> Load:
    """Load arrival records into the fact table."""

    def build_df() -> DataFrame:
        return clean_immigration(
            read_raw(warehouse, source, schemas.RAW_IMMIGRATION, mode, key)
        )

    return _write_table(warehouse, schemas.IMMIGRATION, build_df, mode, key)


def load_demographics(
    warehouse: Warehouse, source: Source, mode: str = "append", key: str | None = None
) -> Load:
    """Load the city demographics."""

    def build_df() -> DataFrame:
        return clean_demographics(
            read_raw(warehouse, source, schemas.RAW_DEMOGRAPHIC, mode, key)
        )

    return _write_table(warehouse, schemas.DEMOGRAPHIC, build_df, mode, key)


def load_airports(
    warehouse: Warehouse,
    source: Source,
    filters: Mapping[str, object] = DEFAULT_AIRPORT_FILTERS,
    mode: str = "append",
    key: str | None = None,
) -> Load:
    """Load the airports whose raw columns match all the equality `filters`."""

    def build_df() -> DataFrame:
        return clean_airports(
            read_raw(warehouse, source, schemas.RAW_AIRPORT, mode, key), filters
        )

    return _write_table(warehouse, schemas.AIRPORT_CODE, build_df, mode, key)


def load_temperatures(
    warehouse: Warehouse,
    source: Source,
    country: str = DEFAULT_COUNTRY,
    split_into: str | None = None,
    mode: str = "append",
    key: str | None = None,
) -> Load:
    """Load one country's temperatures.

    With `split_into`, the source is first partitioned by country under that new path for later
    loads to use; a rerun reuses those partitions. Only the requested country's partition is read.
    """

    def build_df() -> DataFrame:
        if split_into:
            split_if_needed(warehouse.spark, source, split_into)
            raw_df = read_country(
                warehouse.spark, Source(split_into, "folders"), country
            )
        elif source.format in ("folders", "delivery"):
            raw_df = read_country(warehouse.spark, source, country)
        else:
            raw_df = read_raw(warehouse, source, schemas.RAW_TEMPERATURE)
        return clean_temperatures(raw_df, country)

    return _write_table(warehouse, schemas.GLOBAL_TEMPERATURE, build_df, mode, key)


def load_labels(
    warehouse: Warehouse,
    source: Source,
    sheet_tables: Mapping[str, str] = SHEET_TO_TABLE,
    mode: str = "append",
    key: str | None = None,
) -> list[Load]:
    """Load each mapped sheet into its label table, and its invalid rows into `rejected_labels`."""
    tables = [
        table for table in schemas.LABEL_TABLES if table.name in sheet_tables.values()
    ]
    completed_loads = [
        warehouse.completed(table, key) for table in (*tables, REJECTED_LABELS)
    ]
    if all(completed_loads):
        return completed_loads[:-1]

    sheets_df = read_raw(warehouse, source, schemas.LABEL_SHEETS, mode, key)
    require_sheets(sheets_df, sheet_tables)
    mapped_df = read_labels(sheets_df, sheet_tables).filter("table_name IS NOT NULL")

    def write_labels(table: schemas.LabelTable) -> Load:
        df = mapped_df.filter(
            f"table_name = {literal(table.name)} AND clean_code IS NOT NULL"
        )
        df = df.selectExpr(
            f"clean_code AS {table.key}", f"label AS {table.label}", "row_no"
        )
        return warehouse.write(table, df, mode, key)

    def write_rejects() -> Load:
        df = mapped_df.filter("clean_code IS NULL").selectExpr(*REJECTED_LABELS.columns)
        return warehouse.write(REJECTED_LABELS, df, mode, key)

    jobs = [*(partial(write_labels, table) for table in tables), write_rejects]
    *loads, rejected = run_concurrently(warehouse.spark, jobs)
    if rejected.rows:
        logger.warning(
            "%d label rows have no usable code; see %s", rejected.rows, rejected.table
        )
    return loads


def read_stored_labels(warehouse: Warehouse) -> DataFrame:
    """Union the six label tables into one DataFrame of table_name, row_no, code and label."""
    return union_all(
        warehouse.read(table).selectExpr(
            f"{literal(table.name)} AS table_name",
            "row_no",
            f"string({table.key}) AS code",
            f"{table.label} AS label",
        )
        for table in schemas.LABEL_TABLES
    )


def read_raw(
    warehouse: Warehouse,
    source: Source,
    raw: schemas.RawTable,
    mode: str = "append",
    key: str | None = None,
) -> DataFrame:
    """Read a source for a load, quarantining a delivery's rejects in the warehouse."""
    if source.format != "delivery":
        return ensure_parallelism(read_source(warehouse.spark, source, raw))
    delivery = read_delivery(warehouse.spark, source.path, raw)
    rejected = warehouse.write(rejected_lines(raw), delivery.rejects(), mode, key)
    if rejected.rows:
        logger.warning(
            "%d files or lines were refused; see %s", rejected.rows, rejected.table
        )
    return delivery.rows()


def _write_table(
    warehouse: Warehouse,
    table: schemas.Table,
    build_df: Callable[[], DataFrame],
    mode: str,
    key: str | None,
) -> Load:
    if completed_load := warehouse.completed(table, key):
        logger.info("Load %s of %s is already complete", key, table.name)
        return completed_load
    load = warehouse.stage(table, build_df(), mode, key)
    if not load.rows:
        raise EmptySourceError(f"No row is left to load into {table.name}")
    return warehouse.publish(load)
