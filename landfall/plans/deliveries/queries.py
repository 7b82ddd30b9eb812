"""Validate, read and write delivered files. All output goes to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from landfall.concurrency import run_concurrently
from landfall.functions.sqltext import exprs, literal, sql
from landfall.operators.checks import require_non_empty
from landfall.operators.columns import cast_dates_to_string, rename_columns, union_all
from landfall.plans.cleaning import demographics
from landfall.plans.cleaning.temperatures import DEFAULT_COUNTRY
from landfall.plans.dataset import Dataset
from landfall.plans.deliveries import inspection
from landfall.schemas import (
    DEMOGRAPHIC,
    LABEL_SHEETS,
    LINE_ARCHIVE,
    RAW_AIRPORT,
    RAW_DEMOGRAPHIC,
    RAW_IMMIGRATION,
    RAW_TEMPERATURE,
    RawTable,
)
from landfall.sources import country_folders, csv_files, line_archive, readers
from landfall.sources.deliveries import read_delivery
from landfall.sources.scratch import create_scratch_dir

SOURCES_WITH_HEADER = (RAW_IMMIGRATION, RAW_DEMOGRAPHIC, RAW_AIRPORT)


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw arrivals from Parquet as a load would, validating the 28-column schema."""
    return _read_validated_source(Dataset(spark, data_dir), RAW_IMMIGRATION)


def read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five sources as a load would and count their rows, failing if any is invalid."""
    data = Dataset(spark, data_dir)
    return union_all(
        _read_validated_source(data, table).selectExpr(
            f"{literal(table.name)} AS source", "count(*) AS row_count"
        )
        for table in (*SOURCES_WITH_HEADER, RAW_TEMPERATURE, LABEL_SHEETS)
    )


def check_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file for missing columns, missing data and field count mismatches."""
    archive = Dataset(spark, data_dir).raw(LINE_ARCHIVE)
    return union_all(
        inspection.check_files(line_archive.read_archived_delivery(archive, table))
        for table in SOURCES_WITH_HEADER
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the delivered files from all of its values."""
    archive = Dataset(spark, data_dir).raw(LINE_ARCHIVE)
    return union_all(
        inspection.infer_types(line_archive.read_archived_delivery(archive, table))
        for table in SOURCES_WITH_HEADER
    )


def read_demographic_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each delivered demographic file by its own header into typed warehouse columns."""
    df = _read_delivery_rows(Dataset(spark, data_dir), RAW_DEMOGRAPHIC)
    return rename_columns(df, demographics.COLUMN_RENAMES)


def read_airport_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each delivered airport file by its own header, preserving text values verbatim."""
    return _read_delivery_rows(Dataset(spark, data_dir), RAW_AIRPORT)


def read_temperature_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered temperature files by position, taking the country from the folder."""
    return country_folders.read_delivered_folders(
        spark, _unpack_temperature_archive(Dataset(spark, data_dir))
    )


def scan_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the default country's delivered temperatures as a load would, with a fixed schema."""
    root = _unpack_temperature_archive(Dataset(spark, data_dir))
    return country_folders.read_delivered_folders(spark, root, DEFAULT_COUNTRY)


def partition_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the worldwide temperatures as CSV partitioned by country, and read them all back."""
    return country_folders.read_country_folders(spark, _split(Dataset(spark, data_dir)))


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the worldwide temperatures by country, and count the rows in each partition."""
    stored_df = partition_temperatures(spark, data_dir)
    return stored_df.groupBy("country").agg(*exprs("count(*) AS row_count"))


def scan_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the temperatures by country, and read only the default country's partition."""
    root = _split(Dataset(spark, data_dir))
    return country_folders.read_country_folders(spark, root, DEFAULT_COUNTRY)


def inspect_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition temperatures by country, and return the default one's first five cleaned rows."""
    source = readers.Source(_split(Dataset(spark, data_dir)), "folders")
    return cast_dates_to_string(
        inspection.inspect_country(spark, source, DEFAULT_COUNTRY)
    )


def append_temperature_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered temperatures to the country partitions, and count the rows in each."""
    data = Dataset(spark, data_dir)
    root, delivered_df = run_concurrently(
        spark, [lambda: _split(data), lambda: read_temperature_folders(spark, data_dir)]
    )
    country_folders.write_country_folders(delivered_df, root, mode="append")
    return sql(
        """
        SELECT nullif(country, '') AS country,
               count_if(part = 'before') AS rows_before,
               count_if(part = 'added') AS rows_added,
               count_if(part = 'after') AS rows_after
        FROM (
            SELECT country, 'before' AS part FROM {before}
            UNION ALL SELECT country, 'added' FROM {added}
            UNION ALL SELECT country, 'after' FROM {after}
        )
        GROUP BY ALL
        """,
        before=data.raw(RAW_TEMPERATURE),
        added=delivered_df,
        after=country_folders.read_country_folders(spark, root),
    )


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw airports as CSV files with a header, and read them back."""
    output_dir = create_scratch_dir(spark)
    csv_files.write_csv(
        Dataset(spark, data_dir).raw(RAW_AIRPORT), output_dir, mode="overwrite"
    )
    return csv_files.read_written_csv(
        spark, output_dir, RAW_AIRPORT.columns, header=True
    )


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned demographics as semicolon-delimited CSV files, and read them back."""
    output_dir = f"{create_scratch_dir(spark)}/demographic"
    csv_files.write_csv(
        Dataset(spark, data_dir).demographics(), output_dir, separator=";"
    )
    return csv_files.read_written_csv(
        spark, output_dir, DEMOGRAPHIC.columns, ";", header=True
    )


def _read_validated_source(data: Dataset, table: RawTable) -> DataFrame:
    return readers.read_source(data.spark, data.source(table), table)


def _unpack_temperature_archive(data: Dataset) -> str:
    root = create_scratch_dir(data.spark)
    line_archive.unpack_temperatures(data.raw(LINE_ARCHIVE), root)
    return root


def _read_delivery_rows(data: Dataset, table: RawTable) -> DataFrame:
    scratch_dir = create_scratch_dir(data.spark)
    line_archive.unpack_delivery(data.raw(LINE_ARCHIVE), table, f"{scratch_dir}/files")
    delivery = read_delivery(data.spark, f"{scratch_dir}/files", table)
    delivery.rejects().write.parquet(f"{scratch_dir}/rejects")
    return require_non_empty(delivery.rows(), f"The {table.dataset} delivery")


def _split(data: Dataset) -> str:
    root = create_scratch_dir(data.spark)
    country_folders.split_by_country(
        data.spark, data.source(RAW_TEMPERATURE), root, "overwrite"
    )
    return root
