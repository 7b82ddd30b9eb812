"""Correlate monthly arrivals with temperature for each state."""

from pyspark.sql import DataFrame

from landfall.functions.dates import is_known_date
from landfall.functions.sqltext import sql

# Means of equal readings can differ by floating-point error, so a series whose range is within
# this relative tolerance is treated as constant.
_ROUNDING_TOLERANCE = 1e-9


def arrivals_and_climate(
    arrivals: DataFrame, demographics: DataFrame, temperatures: DataFrame
) -> DataFrame:
    """Return the arrival count and mean city temperature per state and calendar month.

    `correlation` is the Pearson coefficient over the state's months. It is null if fewer than
    three months have a temperature, or if either series is constant.
    """
    return sql(
        f"""
        WITH cities AS (
            SELECT DISTINCT state_code, city FROM {{demographics}} WHERE state_code IS NOT NULL
        ), calendar AS (
            SELECT state_code, explode(sequence(1, 12)) AS month
            FROM (SELECT DISTINCT state_code FROM cities)
        ), city_months AS (
            SELECT city, month(date) AS month, mean(avg) AS temperature
            FROM {{temperatures}} WHERE {is_known_date("date")} GROUP BY ALL
        ), state_months AS (
            SELECT state_code, month, avg(temperature) AS mean_temperature
            FROM cities JOIN city_months USING (city) GROUP BY ALL
        ), counts AS (
            SELECT addr_code AS state_code, month(arrival_date) AS month, count(*) AS n
            FROM {{arrivals}} WHERE {is_known_date("arrival_date")} GROUP BY ALL
        ), series AS (
            SELECT state_code, month, coalesce(n, 0) AS arrivals, mean_temperature,
                   IF(mean_temperature IS NULL, NULL, coalesce(n, 0)) AS x, mean_temperature AS y
            FROM calendar
            LEFT JOIN counts USING (state_code, month)
            LEFT JOIN state_months USING (state_code, month)
        )
        SELECT state_code, month, arrivals, mean_temperature,
               IF(count(y) OVER state >= 3 AND (max(y) OVER state) - (min(y) OVER state)
                                               > {_ROUNDING_TOLERANCE} * greatest(max(abs(y)) OVER state, 1),
                  try_divide(covar_pop(x, y) OVER state,
                             stddev_pop(x) OVER state * stddev_pop(y) OVER state),
                  NULL) AS correlation
        FROM series
        WINDOW state AS (PARTITION BY state_code)
        """,
        demographics=demographics,
        temperatures=temperatures,
        arrivals=arrivals,
    )
