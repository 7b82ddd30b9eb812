"""Queries that run each cleaner or cleaning step in isolation to inspect its effect on raw data."""

from pyspark.sql import DataFrame, SparkSession

from landfall.functions import dates, text
from landfall.functions.sqltext import exprs
from landfall.operators import columns
from landfall.plans.cleaning import airports, immigration, temperatures
from landfall.plans.dataset import Dataset
from landfall.schemas import (
    IMMIGRATION,
    RAW_AIRPORT,
    RAW_DEMOGRAPHIC,
    RAW_IMMIGRATION,
    RAW_TEMPERATURE,
)

MIN_VALUES_PER_RECORD = 5
NUMERIC_CODE_TYPES = dict.fromkeys(["i94cit", "i94res", "i94mode", "i94visa"], "int")


def clean_immigration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals as they would be loaded: cast, renamed and filtered to valid IDs."""
    return columns.cast_dates_to_string(Dataset(spark, data_dir).arrivals())


def clean_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city demographics as they would be loaded, with normalized names."""
    return Dataset(spark, data_dir).demographics()


def clean_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default country's airports as they would be loaded, each with its state."""
    return Dataset(spark, data_dir).airports()


def clean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default country's temperature readings as they would be loaded."""
    return columns.cast_dates_to_string(Dataset(spark, data_dir).temperatures())


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the four raw arrival columns that are not in the warehouse schema."""
    raw_df = Dataset(spark, data_dir).raw(RAW_IMMIGRATION)
    return columns.drop_columns(raw_df, immigration.UNUSED_COLUMNS)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw airports for all countries with the warehouse column names."""
    raw_df = Dataset(spark, data_dir).raw(RAW_AIRPORT)
    return columns.rename_columns(raw_df, airports.COLUMN_RENAMES)


def cast_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all raw arrival code columns, including numeric ones, to strings, preserving nulls."""
    code_cols = [*NUMERIC_CODE_TYPES, *_get_raw_arrival_columns("string")]
    raw_df = Dataset(spark, data_dir).raw(RAW_IMMIGRATION).selectExpr(*code_cols)
    return columns.cast_to_string(
        columns.cast_to_integer(raw_df, NUMERIC_CODE_TYPES), code_cols
    )


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the ten integer columns of raw arrivals, truncating toward zero; null if invalid."""
    column_types = _get_raw_arrival_columns("int", "bigint")
    raw_df = Dataset(spark, data_dir).raw(RAW_IMMIGRATION)
    return columns.cast_to_integer(raw_df.selectExpr(*column_types), column_types)


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine non-key integer columns of raw arrivals, filling missing values with 0."""
    fill_cols = [
        name
        for name in _get_raw_arrival_columns("int", "bigint")
        if name != IMMIGRATION.key
    ]
    raw_df = Dataset(spark, data_dir).raw(RAW_IMMIGRATION)
    return columns.fill_nulls(raw_df.selectExpr(*fill_cols), fill_cols)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw arrivals whose record ID is null or NaN."""
    return columns.drop_null_keys(
        Dataset(spark, data_dir).raw(RAW_IMMIGRATION), ["cicid"]
    )


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep raw arrivals with at least five non-missing values, replacing NaN with null."""
    raw_df = Dataset(spark, data_dir).raw(RAW_IMMIGRATION)
    return columns.replace_nan_with_null(
        columns.drop_sparse_rows(raw_df, MIN_VALUES_PER_RECORD)
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw airports that match the default country filter."""
    return columns.filter_equals(
        Dataset(spark, data_dir).raw(RAW_AIRPORT), airports.DEFAULT_AIRPORT_FILTERS
    )


def filter_is_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw arrivals with no departure date."""
    return columns.filter_missing(
        Dataset(spark, data_dir).raw(RAW_IMMIGRATION), "depdate"
    )


def capitalize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw city name with its normalized form and row count."""
    raw_df = Dataset(spark, data_dir).raw(RAW_DEMOGRAPHIC)
    return _count_conversions(raw_df, "city", text.capitalize_words("city"))


def upper_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw state code with its uppercase form and row count."""
    raw_df = Dataset(spark, data_dir).raw(RAW_DEMOGRAPHIC)
    return _count_conversions(raw_df, "state_code", "upper(state_code)")


def region_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw airport region with its extracted state and row count."""
    raw_df = Dataset(spark, data_dir).raw(RAW_AIRPORT)
    return _count_conversions(raw_df, "iso_region", text.region_suffix("iso_region"))


def sas_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw SAS departure day number with its converted date and row count."""
    raw_df = Dataset(spark, data_dir).raw(RAW_IMMIGRATION)
    return _count_conversions(raw_df, "depdate", dates.sas_date("depdate"))


def allowed_stay_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw allowed-stay date string with its parsed date and row count."""
    raw_df = Dataset(spark, data_dir).raw(RAW_IMMIGRATION)
    return _count_conversions(
        raw_df, "dtaddto", immigration.filled_value_expr("date_allowed_stay")
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw temperature date string with its parsed date and row count."""
    raw_df = Dataset(spark, data_dir).raw(RAW_TEMPERATURE)
    return _count_conversions(
        raw_df, "dt", dates.parse_date("dt", temperatures.DATE_PATTERN)
    )


def _get_raw_arrival_columns(*sql_types: str) -> dict[str, str]:
    """Map raw column names to their warehouse types, restricted to `sql_types`."""
    return {
        immigration.RAW_COLUMN_NAMES[name]: sql_type
        for name, sql_type in IMMIGRATION.columns.items()
        if sql_type in sql_types
    }


def _count_conversions(
    raw_df: DataFrame, column: str, conversion_expr: str
) -> DataFrame:
    value_counts = raw_df.groupBy(column).agg(*exprs("count(*) AS row_count"))
    return value_counts.selectExpr(
        f"{column} AS delivered", f"string({conversion_expr}) AS cleaned", "row_count"
    )
