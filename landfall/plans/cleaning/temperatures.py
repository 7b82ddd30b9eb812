"""Clean monthly temperature readings."""

from pyspark.sql import DataFrame

from landfall.functions.dates import parse_date
from landfall.functions.text import capitalize_words
from landfall.operators.checks import require_columns
from landfall.operators.columns import filter_equals
from landfall.schemas import RAW_TEMPERATURE

DEFAULT_COUNTRY = "United States"
DATE_PATTERN = "yyyy-MM-dd"
HAS_DATE_AND_CITY = "dt <> '' AND city <> ''"


def clean_temperatures(
    raw_df: DataFrame, country: str | None = DEFAULT_COUNTRY
) -> DataFrame:
    """Return readings that have a date and city, for `country` or for all countries if None.

    Readings without a temperature are kept, and unparseable dates become the unknown-date sentinel.
    """
    require_columns(raw_df, RAW_TEMPERATURE.columns, "the temperatures")
    filtered_df = (
        raw_df if country is None else filter_equals(raw_df, {"country": country})
    )
    return filtered_df.filter(HAS_DATE_AND_CITY).selectExpr(
        f"{parse_date('dt', DATE_PATTERN)} AS date",
        "nanvl(average_temperature, NULL) AS avg",
        "nanvl(average_temperature_uncertainty, NULL) AS avg_uncertainty",
        f"{capitalize_words('city')} AS city",
        "nullif(country, '') AS country",
        "nullif(latitude, '') AS latitude",
        "nullif(longitude, '') AS longitude",
    )
