"""Run the models on a directory of raw tables. Predictions are returned alongside actuals."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.plans.climate.sites import aggregate_site_months
from landfall.plans.dataset import Dataset
from landfall.plans.models import (
    allocation,
    clusters,
    destination,
    forecast,
    stay_length,
)

PREDICT_FROM = datetime.date(2016, 7, 1)
FORECAST_FROM = datetime.date(2016, 10, 1)


def allocate_incomplete_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrivals by citizenship and state, proportionally allocating rows missing one."""
    return allocation.allocate_incomplete_arrivals(Dataset(spark, data_dir).arrivals())


def predict_stay_length(
    spark: SparkSession, data_dir: str, from_date: datetime.date = PREDICT_FROM
) -> DataFrame:
    """Predict length of stay for arrivals on or after `from_date`, training on earlier ones."""
    return stay_length.predict_stay_length(
        Dataset(spark, data_dir).arrivals(), from_date
    )


def predict_destination_state(
    spark: SparkSession, data_dir: str, from_date: datetime.date = PREDICT_FROM
) -> DataFrame:
    """Predict the destination of arrivals on or after `from_date` or without a valid state."""
    dataset = Dataset(spark, data_dir)
    return destination.predict_destination_state(
        dataset.arrivals(), dataset.labels(), from_date
    )


def forecast_port_arrivals(
    spark: SparkSession, data_dir: str, first_month: datetime.date = FORECAST_FROM
) -> DataFrame:
    """Forecast three months of arrivals per port from its trend and seasonality."""
    return forecast.forecast_port_arrivals(
        Dataset(spark, data_dir).arrivals(), first_month
    )


def cluster_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cities to five clusters by age, household size, foreign-born and veteran shares."""
    return clusters.cluster_cities(Dataset(spark, data_dir).demographics())


def cluster_site_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster temperature sites worldwide into four climate zones by their monthly normals."""
    return clusters.cluster_site_climates(
        aggregate_site_months(Dataset(spark, data_dir).temperatures(None))
    )
