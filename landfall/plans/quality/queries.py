"""Data quality reports on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from landfall import schemas
from landfall.functions.sqltext import literal
from landfall.operators import checks, profile
from landfall.operators.columns import cast_dates_to_string, union_all
from landfall.plans.cleaning.immigration import fact_column_exprs
from landfall.plans.cleaning.labels import clean_labels, require_sheets
from landfall.plans.climate.sites import aggregate_site_months
from landfall.plans.dataset import Dataset
from landfall.plans.loading.loads import load_labels
from landfall.plans.quality import (
    audit,
    contradictions,
    integrity,
    monitoring,
    placeholders,
    quarantine,
)
from landfall.sources.readers import read_source
from landfall.sources.warehouse import create_scratch_warehouse

RAW_SOURCES = (
    schemas.RAW_IMMIGRATION,
    schemas.RAW_DEMOGRAPHIC,
    schemas.RAW_AIRPORT,
    schemas.RAW_TEMPERATURE,
)


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three required demographics columns, failing if any is missing."""
    table = schemas.RAW_DEMOGRAPHIC
    raw_df = spark.read.parquet(Dataset(spark, data_dir).source(table).path)
    return checks.require_columns(raw_df, table.required, table.name).select(
        *table.required
    )


def require_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the four main tables after cleaning, failing if any is empty."""
    return union_all(
        checks.require_non_empty(df, name).selectExpr(
            f"{literal(name)} AS table_name", "count(*) AS row_count"
        )
        for name, df in _get_cleaned_tables(Dataset(spark, data_dir)).items()
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate and null values in the columns that the warehouse declares unique."""
    dataset = Dataset(spark, data_dir)
    tables = {
        schemas.IMMIGRATION.name: dataset.arrivals(),
        schemas.AIRPORT_CODE.name: dataset.airports(),
    }
    return integrity.find_key_violations(tables, dataset.labels())


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan rows and values for each of the twelve foreign keys."""
    dataset = Dataset(spark, data_dir)
    return integrity.orphan_keys(_get_cleaned_tables(dataset), dataset.labels())


def scan_label_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the six label tables from the workbook, failing if a sheet is missing or empty."""
    source = Dataset(spark, data_dir).source(schemas.LABEL_SHEETS)
    return clean_labels(
        require_sheets(read_source(spark, source, schemas.LABEL_SHEETS))
    )


def repairable_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan codes that differ from a label code only by case, padding or leading zeros."""
    dataset = Dataset(spark, data_dir)
    return integrity.repairable_codes(dataset.arrivals(), dataset.labels())


def complete_label_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, add placeholders for used codes that are missing, and return all codes."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    load_labels(warehouse, dataset.source(schemas.LABEL_SHEETS))
    return placeholders.complete_label_tables(warehouse, dataset.arrivals())


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in every column of the four raw sources."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        _with_table_name(table, profile.count_non_nulls(dataset.raw(table)))
        for table in RAW_SOURCES
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the four raw sources."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        _with_table_name(table, profile.row_count(dataset.raw(table)))
        for table in RAW_SOURCES
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cleaned arrivals with the lowest record ids."""
    arrivals = Dataset(spark, data_dir).arrivals()
    return cast_dates_to_string(profile.preview(arrivals, arrivals.columns))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per numeric raw arrival column."""
    return profile.describe_numeric(
        Dataset(spark, data_dir).raw(schemas.RAW_IMMIGRATION)
    )


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, min, max and approximate quartiles per numeric raw arrival column in one pass."""
    return profile.approx_describe_numeric(
        Dataset(spark, data_dir).raw(schemas.RAW_IMMIGRATION)
    )


def missing_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrivals that have no valid departure date, with the reason."""
    raw_df = Dataset(spark, data_dir).raw(schemas.RAW_IMMIGRATION)
    return cast_dates_to_string(audit.find_missing_departures(raw_df))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per arrival column that cleaning fills, replaces or truncates."""
    return audit.audit_cleaning(Dataset(spark, data_dir).raw(schemas.RAW_IMMIGRATION))


def reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that a warehouse load filters out, rejects or keeps."""
    dataset = Dataset(spark, data_dir)
    return audit.reconcile_loads(
        {
            table.name: dataset.raw(table)
            for table in (*RAW_SOURCES, schemas.LABEL_SHEETS)
        }
    )


def quarantine_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid arrivals and return the quarantined ones with all their rejection reasons."""
    dataset = Dataset(spark, data_dir)
    raw_df = read_source(
        spark, dataset.source(schemas.RAW_IMMIGRATION), schemas.RAW_IMMIGRATION
    )
    warehouse = create_scratch_warehouse(spark)
    quarantine.load_with_quarantine(warehouse, raw_df, dataset.labels())
    output_exprs = fact_column_exprs(
        "cicid", "port_code", "arrival_date", "departure_date"
    )
    return cast_dates_to_string(
        warehouse.read(quarantine.QUARANTINE).selectExpr(*output_exprs, "reasons")
    )


def code_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly distribution drift in five code columns; a spike suggests a bad delivery."""
    return monitoring.code_mix_drift(Dataset(spark, data_dir).arrivals())


def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute filing delay statistics for each port's arrival records."""
    return monitoring.compute_filing_delays(Dataset(spark, data_dir).arrivals())


def contradictory_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the arrivals per port with inconsistent dates, age or flags."""
    raw_df = Dataset(spark, data_dir).raw(schemas.RAW_IMMIGRATION)
    return contradictions.count_arrival_rule_violations(raw_df)


def conflicting_city_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics that differ between a city's rows, with their minimum and maximum."""
    return contradictions.find_conflicting_city_metrics(
        Dataset(spark, data_dir).demographics()
    )


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly temperatures that deviate from the site's same calendar month in other years."""
    site_months = aggregate_site_months(Dataset(spark, data_dir).temperatures(None))
    return contradictions.find_temperature_outliers(site_months)


def _get_cleaned_tables(dataset: Dataset) -> dict[str, DataFrame]:
    return {
        schemas.IMMIGRATION.name: dataset.arrivals(),
        schemas.DEMOGRAPHIC.name: dataset.demographics(),
        schemas.AIRPORT_CODE.name: dataset.airports(),
        schemas.GLOBAL_TEMPERATURE.name: dataset.temperatures(),
    }


def _with_table_name(table: schemas.RawTable, report: DataFrame) -> DataFrame:
    return report.selectExpr(f"{literal(table.name)} AS table_name", "*")
