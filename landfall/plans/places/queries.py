"""Run the geographic reports on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from landfall.plans.dataset import Dataset
from landfall.plans.places import airfields, cities, ports
from landfall.schemas import RAW_AIRPORT


def state_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up city demographics to state level, counting each city once."""
    return cities.aggregate_state_demographics(Dataset(spark, data_dir).demographics())


def city_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each demographic row with the mean temperature of its city."""
    dataset = Dataset(spark, data_dir)
    joined = cities.with_city_temperature(
        dataset.demographics(), dataset.temperatures()
    )
    return joined.selectExpr(
        "city", "state_code", "race", "count", "readings", "mean_temperature"
    )


def city_race_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per city with its largest racial group and diversity index."""
    return cities.compute_city_race_mix(Dataset(spark, data_dir).demographics())


def state_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's arrivals per 1,000 city residents and per airport."""
    dataset = Dataset(spark, data_dir)
    return cities.state_arrival_profile(
        dataset.arrivals(), dataset.demographics(), dataset.airports(), dataset.labels()
    )


def match_ports_to_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each port to a city, ignoring case, and add the port's arrival count."""
    dataset = Dataset(spark, data_dir)
    return ports.match_ports_to_cities(
        dataset.arrivals(), dataset.demographics(), dataset.labels()
    )


def nearest_temperature_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest temperature site within 50 km of each airport worldwide."""
    dataset = Dataset(spark, data_dir)
    return airfields.nearest_temperature_site(
        dataset.raw(RAW_AIRPORT), dataset.temperatures(None)
    )


def resolve_city_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each city to its temperature site, using its airports to disambiguate shared names."""
    dataset = Dataset(spark, data_dir)
    return airfields.resolve_city_sites(
        dataset.demographics(), dataset.airports(), dataset.temperatures()
    )


def group_duplicate_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airport records that are close enough together to be treated as duplicates."""
    return airfields.group_duplicate_airports(Dataset(spark, data_dir).raw(RAW_AIRPORT))
