"""Trial loads: each runs a load into a new scratch warehouse and returns what was stored."""

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from landfall import schemas
from landfall.functions.sqltext import inline_table, identifier_list, sql
from landfall.operators.columns import cast_dates_to_string
from landfall.operators.snapshots import checkpoint
from landfall.plans.cleaning.immigration import clean_immigration
from landfall.plans.cleaning.labels import SHEET_TO_TABLE
from landfall.plans.dataset import Dataset
from landfall.plans.loading import loads, run, star
from landfall.plans.places.cities import with_city_temperature
from landfall.sources import database
from landfall.sources.compaction import TARGET_FILE_BYTES, compact
from landfall.sources.country_folders import read_country_folders
from landfall.sources.line_archive import unpack_delivery, unpack_temperatures
from landfall.sources.readers import Source, read_source
from landfall.sources.scratch import create_scratch_dir
from landfall.sources.warehouse import Warehouse, create_scratch_warehouse

ARRIVALS_BY_MONTH = replace(
    schemas.IMMIGRATION,
    partitioned_by=("arrival_year", "arrival_month"),
    bucketed=False,
)

STATE_SUMMARY_SQL = (
    """
    CREATE TABLE state_summary USING parquet AS
    SELECT addr_code, state, population, airport_count, arrivals, warmest_city_temperature
    FROM (
        SELECT addr_code, state, population, airport_count, count(*) AS arrivals
        FROM arrival_star GROUP BY ALL
    )
    LEFT JOIN (
        SELECT state_code AS addr_code, max(mean_temperature) AS warmest_city_temperature
        FROM city_star GROUP BY ALL
    ) USING (addr_code)
    """,
    "SELECT * FROM state_summary",
)


def load_immigration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw arrival records and load them into the fact table."""
    warehouse = create_scratch_warehouse(spark)
    loads.load_immigration(
        warehouse, Dataset(spark, data_dir).source(schemas.RAW_IMMIGRATION)
    )
    return _read_table(warehouse, schemas.IMMIGRATION)


def load_immigration_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table from delivered CSV files, mapping columns by each file's own header."""
    warehouse = create_scratch_warehouse(spark)
    loads.load_immigration(
        warehouse,
        _unpack_delivery_source(Dataset(spark, data_dir), schemas.RAW_IMMIGRATION),
    )
    return _read_table(warehouse, schemas.IMMIGRATION)


def load_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the city demographics with normalized names."""
    warehouse = create_scratch_warehouse(spark)
    loads.load_demographics(
        warehouse, Dataset(spark, data_dir).source(schemas.RAW_DEMOGRAPHIC)
    )
    return _read_table(warehouse, schemas.DEMOGRAPHIC)


def load_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the default country's airports, each with its state."""
    warehouse = create_scratch_warehouse(spark)
    loads.load_airports(warehouse, Dataset(spark, data_dir).source(schemas.RAW_AIRPORT))
    return _read_table(warehouse, schemas.AIRPORT_CODE)


def load_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the temperatures by country, then load the default country's partition."""
    warehouse = create_scratch_warehouse(spark)
    source = Dataset(spark, data_dir).source(schemas.RAW_TEMPERATURE)
    loads.load_temperatures(
        warehouse, source, split_into=f"{create_scratch_dir(spark)}/countries"
    )
    return _read_table(warehouse, schemas.GLOBAL_TEMPERATURE)


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbook's sheets into the six label tables."""
    warehouse = create_scratch_warehouse(spark)
    loads.load_labels(warehouse, Dataset(spark, data_dir).source(schemas.LABEL_SHEETS))
    return loads.read_stored_labels(warehouse)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, and count the rows and surrogate keys of each of the ten tables."""
    return run.count_table_rows(_build_loaded_warehouse(spark, data_dir))


def build_star_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, and return each arrival with its labels and state-level metrics."""
    return _read_decoded_arrivals(_build_loaded_warehouse(spark, data_dir))


def load_single_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only airports, then only arrivals, to a loaded warehouse; return decoded arrivals."""
    data = Dataset(spark, data_dir)
    warehouse = _build_loaded_warehouse(spark, data_dir)
    for sources in (
        run.Sources(airports=_unpack_delivery_source(data, schemas.RAW_AIRPORT)),
        run.Sources(immigration=data.source(schemas.RAW_IMMIGRATION_UPDATES)),
    ):
        run.load_warehouse(warehouse, sources, "append")
    return _read_decoded_arrivals(warehouse)


def run_configured_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two loads with different options, and return per-table metrics for each.

    The first loads the raw tables, partitioning the temperatures by country and omitting the flag
    labels. The second loads the delivered files and the flag labels.
    """
    data = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    flag_sheets = {
        s: table
        for s, table in SHEET_TO_TABLE.items()
        if table == schemas.FLAG_MEANING.name
    }
    initial_options = run.Choices(
        split_into=f"{create_scratch_dir(spark)}/countries",
        sheet_tables=dict(SHEET_TO_TABLE.items() - flag_sheets.items()),
    )
    delivered_sources = run.Sources(
        immigration=_unpack_delivery_source(data, schemas.RAW_IMMIGRATION),
        demographics=_unpack_delivery_source(data, schemas.RAW_DEMOGRAPHIC),
        airports=_unpack_delivery_source(data, schemas.RAW_AIRPORT),
        temperatures=_unpack_delivery_source(data, schemas.RAW_TEMPERATURE),
        labels=data.source(schemas.LABEL_SHEETS),
    )
    metrics_df = _run_and_count(
        1, warehouse, build_sources(data), initial_options
    ).union(
        _run_and_count(
            2, warehouse, delivered_sources, run.Choices(sheet_tables=flag_sheets)
        )
    )
    # The warehouse starts empty, and each later run starts from the previous run's row count.
    rows_before = "lag(row_count, 1, 0) OVER (PARTITION BY table_name ORDER BY run)"
    return sql(
        f"""
        SELECT run, table_name, row_count - {rows_before} AS rows_added,
               row_count, split_rows, flags_decoded
        FROM {{figures}}
        """,
        figures=metrics_df,
    )


def compact_fact_table(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a fact table of two loads; compare each month's rows and files before and after."""
    data = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    table = ARRIVALS_BY_MONTH
    warehouse.write(table, data.arrivals())
    warehouse.write(table, data.updates())
    partition_cols = identifier_list(table.partitioned_by)
    digest_expr = (
        f"unhex(md5(to_json(struct({identifier_list(table.columns)})))) AS digest"
    )

    def read_row_digests() -> DataFrame:
        return warehouse.read(table).selectExpr(
            *table.partitioned_by, "id", digest_expr
        )

    old_rows = checkpoint(read_row_digests())
    old_files = checkpoint(warehouse.files(table))
    compact(warehouse, table, target_bytes)
    return sql(
        f"""
        SELECT {partition_cols}, rows_before, rows_after, changed_rows, files_before, files_after,
               bytes_before
        FROM (
            SELECT {partition_cols}, count(old.digest) AS rows_before, count(new.digest) AS rows_after,
                   count_if(old.digest IS DISTINCT FROM new.digest) AS changed_rows
            FROM {{old_rows}} AS old FULL JOIN {{new_rows}} AS new USING ({partition_cols}, id) GROUP BY ALL
        )
        LEFT JOIN (
            SELECT {partition_cols}, count(*) AS files_before, sum(file_size) AS bytes_before
            FROM {{old_files}} GROUP BY ALL
        ) USING ({partition_cols})
        LEFT JOIN (
            SELECT {partition_cols}, count(*) AS files_after FROM {{new_files}} GROUP BY ALL
        ) USING ({partition_cols})
        """,
        old_rows=old_rows,
        new_rows=read_row_digests(),
        old_files=old_files,
        new_files=warehouse.files(table),
    )


def star_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema's arrivals, with all columns, from the raw tables without a load."""
    data = Dataset(spark, data_dir)
    df = star.arrival_star(
        data.arrivals(), data.labels(), data.demographics(), data.airports()
    )
    return cast_dates_to_string(df)


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the arrivals with the labels of their nine code columns."""
    data = Dataset(spark, data_dir)
    return cast_dates_to_string(star.decode_labels(data.arrivals(), data.labels()))


def join_state_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the arrivals with the city count and population of their destination state."""
    data = Dataset(spark, data_dir)
    return cast_dates_to_string(
        star.with_state_cities(data.arrivals(), data.demographics())
    )


def join_state_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the arrivals with the airport count of their destination state."""
    data = Dataset(spark, data_dir)
    return cast_dates_to_string(
        star.with_state_airports(data.arrivals(), data.airports())
    )


def join_city_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema's cities, with all columns, from the raw tables without a load."""
    data = Dataset(spark, data_dir)
    return with_city_temperature(data.demographics(), data.temperatures())


def run_star_sql(
    spark: SparkSession, data_dir: str, statements: Sequence[str] = STATE_SUMMARY_SQL
) -> DataFrame:
    """Run a full load and then post-load SQL, by default a summary of the star schema by state."""
    warehouse = create_scratch_warehouse(spark)
    sources = build_sources(Dataset(spark, data_dir))
    return run.load_warehouse(
        warehouse, sources, "overwrite", statements=statements
    ).result


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, drop and recreate the ten warehouse tables, reporting their state after each step."""
    warehouse = _build_loaded_warehouse(spark, data_dir)
    run.create_tables(Warehouse(spark, warehouse.root))
    before_df = checkpoint(
        run.count_table_rows(warehouse).selectExpr(
            "table_name", "row_count AS rows_before"
        )
    )
    run.drop_tables(warehouse)
    exists_flags = [
        (table.name, warehouse.exists(table)) for table in schemas.WAREHOUSE_TABLES
    ]
    dropped_df = spark.sql(
        inline_table(exists_flags, ["table_name", "exists_after_drop"])
    )
    run.create_tables(warehouse)
    after_df = run.count_table_rows(warehouse).selectExpr(
        "table_name", "row_count AS rows_after"
    )
    return before_df.join(dropped_df, "table_name").join(after_df, "table_name")


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the arrivals, then create the ten tables; arrivals are preserved, the rest are empty."""
    loaded_warehouse = create_scratch_warehouse(spark)
    loads.load_immigration(
        loaded_warehouse, Dataset(spark, data_dir).source(schemas.RAW_IMMIGRATION)
    )
    warehouse = Warehouse(spark, loaded_warehouse.root)
    run.create_tables(warehouse)
    return run.count_table_rows(warehouse)


def drop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, drop its ten tables and count rows in the remaining star tables."""
    warehouse = _build_loaded_warehouse(spark, data_dir)
    run.drop_tables(warehouse)
    tables = (*schemas.WAREHOUSE_TABLES, *star.STAR_TABLES)
    return run.count_table_rows(warehouse, list(filter(warehouse.exists, tables))).drop(
        "id_count"
    )


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the initial and incremental deliveries to the fact table, and return its rows."""
    return _read_table(_load_both_deliveries(spark, data_dir), schemas.IMMIGRATION)


def surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both deliveries to the fact table, and count its rows and distinct surrogate keys."""
    return run.count_table_rows(
        _load_both_deliveries(spark, data_dir), [schemas.IMMIGRATION]
    )


def append_jdbc(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Append the cleaned airports to a database table, by default a new one, and read it back."""
    return _round_trip_jdbc(
        Dataset(spark, data_dir).airports(), schemas.AIRPORT_CODE, table
    )


def append_to_database(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Append the cleaned arrivals to a database table, by default a new one, and read it back."""
    source = Dataset(spark, data_dir).source(schemas.RAW_IMMIGRATION)
    arrivals = clean_immigration(read_source(spark, source, schemas.RAW_IMMIGRATION))
    return _round_trip_jdbc(arrivals, schemas.IMMIGRATION, table)


def build_sources(data: Dataset) -> run.Sources:
    """Return the five load sources for a directory of raw tables."""
    return run.Sources(
        immigration=data.source(schemas.RAW_IMMIGRATION),
        demographics=data.source(schemas.RAW_DEMOGRAPHIC),
        airports=data.source(schemas.RAW_AIRPORT),
        temperatures=data.source(schemas.RAW_TEMPERATURE),
        labels=data.source(schemas.LABEL_SHEETS),
    )


def _build_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    run.load_warehouse(warehouse, build_sources(Dataset(spark, data_dir)), "overwrite")
    return warehouse


def _load_both_deliveries(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    for raw_table in (schemas.RAW_IMMIGRATION, schemas.RAW_IMMIGRATION_UPDATES):
        loads.load_immigration(warehouse, Dataset(spark, data_dir).source(raw_table))
    return warehouse


def _read_table(warehouse: Warehouse, table: schemas.Table) -> DataFrame:
    return cast_dates_to_string(warehouse.read(table, with_id=False))


def _read_decoded_arrivals(warehouse: Warehouse) -> DataFrame:
    columns = [
        "cicid",
        "arrival_date",
        "addr_code",
        *star.LABEL_COLUMNS,
        *star.STATE_COLUMNS,
    ]
    return cast_dates_to_string(warehouse.read(star.ARRIVAL_STAR).selectExpr(*columns))


def _unpack_delivery_source(data: Dataset, table: schemas.RawTable) -> Source:
    """Unpack a source's archived lines into the original delivery files and return their Source."""
    archive = data.raw(schemas.LINE_ARCHIVE)
    output_dir = f"{create_scratch_dir(data.spark)}/files"
    if table is schemas.RAW_TEMPERATURE:
        unpack_temperatures(archive, output_dir)
    else:
        unpack_delivery(archive, table, output_dir)
    return Source(output_dir, "delivery")


def _run_and_count(
    run_number: int, warehouse: Warehouse, sources: run.Sources, options: run.Choices
) -> DataFrame:
    run.load_warehouse(warehouse, sources, "append", options)
    split_count = (
        options.split_into
        and read_country_folders(warehouse.spark, options.split_into).count()
    )
    decoded_count = (
        warehouse.read(star.ARRIVAL_STAR)
        .filter("arrival_flag_meaning IS NOT NULL")
        .count()
    )
    metrics_df = sql(
        f"""
        SELECT {run_number} AS run, table_name, row_count,
               IF(table_name = 'global_temperature', {split_count or 0}L, NULL) AS split_rows,
               IF(table_name = 'immigration', {decoded_count}L, NULL) AS flags_decoded
        FROM {{counts}}
        """,
        counts=run.count_table_rows(warehouse),
    )
    return checkpoint(metrics_df)


def _make_temp_table_name(table: schemas.Table) -> str:
    return f"trial_{uuid.uuid4().hex[:12]}_{table.name}"


def _round_trip_jdbc(
    df: DataFrame, table: schemas.Table, table_name: str | None
) -> DataFrame:
    target_db = database.get_configured_database(df.sparkSession, or_trial=True)
    table_name = table_name or _make_temp_table_name(table)
    database.append_rows(df, target_db, table_name)
    stored_df = database.read_rows(df.sparkSession, target_db, table_name)
    return cast_dates_to_string(stored_df.selectExpr(*table.columns))
