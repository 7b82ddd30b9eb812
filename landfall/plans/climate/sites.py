"""Aggregate cleaned temperature readings to one temperature per site and month."""

from pyspark.sql import DataFrame

from landfall.functions.dates import is_known_date, month_index, format_month_index
from landfall.functions.geo import parse_latitude, parse_longitude, point
from landfall.functions.numbers import is_finite
from landfall.functions.sqltext import exprs

SITE_KEY = ("country", "city", "latitude", "longitude")

_DEGREE_EXPRS = (
    f"{parse_latitude('latitude')} AS lat_deg",
    f"{parse_longitude('longitude')} AS lon_deg",
)


def aggregate_site_months(temperatures: DataFrame) -> DataFrame:
    """Average the distinct readings per site and `month_no`, so duplicate rows have no effect.

    The result has at most one row per site and month, which bounds the partition size of
    downstream windows over a site.
    """
    return (
        _filter_valid_readings(temperatures)
        .selectExpr(*SITE_KEY, f"{month_index('date')} AS month_no", "avg")
        .groupBy(*SITE_KEY, "month_no")
        .agg(
            *exprs(
                "mean(DISTINCT avg) AS temperature",
                "count(DISTINCT avg) AS value_count",
            )
        )
    )


def build_monthly_series(temperatures: DataFrame) -> DataFrame:
    """Return `aggregate_site_months` with the month as yyyy-MM and coordinates in degrees."""
    month_expr = f"{format_month_index('month_no')} AS month"
    return aggregate_site_months(temperatures).selectExpr(
        *SITE_KEY, month_expr, "temperature", "value_count", *_DEGREE_EXPRS
    )


def get_geolocated_sites(temperatures: DataFrame) -> DataFrame:
    """Return the sites with a valid reading and parsable coordinates, each with its `point`."""
    return (
        _filter_valid_readings(temperatures)
        .selectExpr(*SITE_KEY)
        .distinct()
        # The generator blocks predicate pushdown, so parsing runs per site, not per reading.
        .selectExpr("*", f"inline(array(struct({', '.join(_DEGREE_EXPRS)})))")
        .filter("lat_deg IS NOT NULL AND lon_deg IS NOT NULL")
        .selectExpr(*SITE_KEY, f"{point('lat_deg', 'lon_deg')} AS point")
    )


def _filter_valid_readings(temperatures: DataFrame) -> DataFrame:
    # Cleaning has already dropped the readings without a city.
    has_location = (
        "country IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    return temperatures.filter(
        f"{has_location} AND {is_finite('avg')} AND {is_known_date('date')}"
    )
