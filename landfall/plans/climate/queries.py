"""Climate queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from landfall.plans.climate import seasons, series, sites
from landfall.plans.dataset import Dataset


def site_month_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned monthly temperatures of all sites, with coordinates in degrees."""
    return sites.build_monthly_series(Dataset(spark, data_dir).temperatures(None))


def climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, stddev, min and max temperature per site and calendar month."""
    return series.climate_normals(_load_site_months(spark, data_dir))


def country_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's annual temperature anomaly and its ten-year rolling mean."""
    return series.compute_country_anomalies(_load_site_months(spark, data_dir))


def warming_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's warming trend in degrees per decade, fitted to its complete years."""
    return series.compute_warming_trends(_load_site_months(spark, data_dir))


def fill_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps of up to a year in each site's series, accounting for seasonality."""
    return series.fill_gaps(_load_site_months(spark, data_dir))


def arrivals_and_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival count and mean city temperature per state and calendar month."""
    data = Dataset(spark, data_dir)
    return seasons.arrivals_and_climate(
        data.arrivals(), data.demographics(), data.temperatures()
    )


def _load_site_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites.aggregate_site_months(Dataset(spark, data_dir).temperatures(None))
