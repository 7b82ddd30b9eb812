"""City and state aggregates. Demographics has one row per city and race, repeating city metrics."""

from pyspark.sql import DataFrame

from landfall.functions.sqltext import exprs, sql
from landfall.operators.snapshots import lookup_side
from landfall.plans.cleaning.labels import (
    select_label_codes,
    labels_in_force,
    with_state_code,
)
from landfall.schemas import ADDRESS_CODE

CITY_METRICS = (
    "total_population",
    "number_veterans",
    "foreign_born",
    "median_age",
    "average_household_size",
)


def city_figures(demographics: DataFrame) -> DataFrame:
    """Deduplicate to one row per (state_code, city), taking the maximum of each metric."""
    return (
        demographics.filter("state_code IS NOT NULL AND city IS NOT NULL")
        .groupBy("state_code", "city")
        .agg(*exprs(*(f"max({name}) AS {name}" for name in CITY_METRICS)))
    )


def aggregate_state_demographics(demographics: DataFrame) -> DataFrame:
    """Aggregate city metrics by state, weighting median age by population."""
    return sql(
        """
        SELECT state_code, count(*) AS cities, sum(total_population) AS population,
               sum(number_veterans) AS veterans, sum(foreign_born) AS foreign_born,
               sum(median_age * weight) / sum(weight) AS weighted_age
        FROM (
            SELECT *, IF(median_age IS NOT NULL AND total_population > 0, total_population, NULL)
                          AS weight
            FROM {cities}
        )
        GROUP BY state_code
        """,
        cities=city_figures(demographics),
    )


def with_city_temperature(
    demographics: DataFrame, temperatures: DataFrame
) -> DataFrame:
    """Add the count and mean of temperature readings, joined on city name.

    Readings have no state column, so cities that share a name get the same values.
    """
    temperature_stats = temperatures.groupBy("city").agg(
        *exprs("count(avg) AS readings", "mean(avg) AS mean_temperature")
    )
    return demographics.join(lookup_side(temperature_stats), "city", "left").selectExpr(
        *demographics.columns, "coalesce(readings, 0) AS readings", "mean_temperature"
    )


def compute_city_race_mix(demographics: DataFrame) -> DataFrame:
    """Compute each city's largest racial group and Gini-Simpson diversity index.

    The index is the probability that two randomly chosen people belong to different groups.
    """
    return sql(
        """
        WITH groups AS (
            SELECT state_code, city, race, max(count) AS n
            FROM {demographics}
            WHERE state_code IS NOT NULL AND city IS NOT NULL AND race IS NOT NULL AND count > 0
            GROUP BY ALL
        )
        SELECT state_code, city, count(*) AS races,
               min_by(race, struct(-n, race)) AS largest_race,
               max(n) / sum(n) AS largest_share,
               1 - sum(pow(n, 2)) / pow(sum(n), 2) AS diversity
        FROM groups GROUP BY state_code, city
        """,
        demographics=demographics,
    )


def state_arrival_profile(
    arrivals: DataFrame, demographics: DataFrame, airports: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute arrivals per 1,000 city residents and per airport for each state in `labels`."""
    active_labels = labels_in_force(labels)
    return sql(
        """
        WITH arriving AS (
            SELECT state_code, sum(count) AS arrivals FROM {counts} GROUP BY state_code
        ), airfields AS (
            SELECT state AS state_code, count(DISTINCT identifier) AS airports
            FROM {airports} GROUP BY state
        ), figures AS (
            SELECT state_code, state, coalesce(arrivals, 0) AS arrivals, population,
                   coalesce(airports, 0) AS airports
            FROM {states}
            LEFT JOIN arriving USING (state_code)
            LEFT JOIN {residents} USING (state_code)
            LEFT JOIN airfields USING (state_code)
        )
        SELECT *,
               IF(population > 0, 1000 * arrivals / population, NULL) AS per_1000_residents,
               try_divide(arrivals, airports) AS per_airport
        FROM figures
        """,
        counts=with_state_code(arrivals.groupBy("addr_code").count(), active_labels),
        airports=airports,
        states=select_label_codes(active_labels, ADDRESS_CODE, "state_code", "state"),
        residents=aggregate_state_demographics(demographics),
    )
