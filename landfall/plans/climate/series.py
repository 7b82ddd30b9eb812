"""Statistics over the monthly series produced by `sites.aggregate_site_months`.

A site's normal is its mean for one calendar month over all years, and an anomaly is the deviation
of a month's temperature from that normal.
"""

from pyspark.sql import DataFrame

from landfall.functions.dates import format_month_index
from landfall.functions.sqltext import identifier_list, sql
from landfall.plans.climate.sites import SITE_KEY

_SITE_KEY_SQL = identifier_list(SITE_KEY)


def climate_normals(site_months: DataFrame) -> DataFrame:
    """Compute the normal, standard deviation, min and max per site and calendar month."""
    return sql(
        f"""
        SELECT {_SITE_KEY_SQL}, month_no % 12 + 1 AS calendar_month, count(*) AS years,
               avg(temperature) AS normal, stddev_samp(temperature) AS stddev,
               min(temperature) AS coldest, max(temperature) AS warmest
        FROM {{months}} GROUP BY ALL
        """,
        months=site_months,
    )


def compute_country_anomalies(site_months: DataFrame) -> DataFrame:
    """Compute the mean anomaly per country and year, weighting all sites equally.

    Unlike absolute temperatures, anomalies stay comparable when warm or cold sites start or stop
    reporting.
    """
    return sql(
        f"""
        WITH anomalies AS (
            SELECT {_SITE_KEY_SQL}, int(month_no DIV 12) AS year,
                   temperature - avg(temperature) OVER (PARTITION BY {_SITE_KEY_SQL}, month_no % 12)
                       AS anomaly
            FROM {{months}}
        ), site_years AS (
            SELECT country, year, avg(anomaly) AS anomaly FROM anomalies GROUP BY {_SITE_KEY_SQL}, year
        )
        SELECT country, year, count(*) AS sites, avg(anomaly) AS anomaly,
               avg(avg(anomaly)) OVER (PARTITION BY country ORDER BY year RANGE 9 PRECEDING)
                   AS anomaly_10_years
        FROM site_years GROUP BY country, year
        """,
        # Repartition by site so the normals window and the site-year aggregation share one shuffle.
        months=site_months.repartition(*SITE_KEY),
    )


def compute_warming_trends(site_months: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares trend per site, excluding partial years because they would bias it."""
    return sql(
        f"""
        WITH years AS (
            SELECT {_SITE_KEY_SQL}, int(month_no DIV 12) AS year, avg(temperature) AS temperature
            FROM {{months}} GROUP BY ALL HAVING count(*) = 12
        )
        SELECT {_SITE_KEY_SQL}, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
               avg(temperature) AS mean_temperature,
               10 * regr_slope(temperature, year) AS degrees_per_decade
        FROM years GROUP BY {_SITE_KEY_SQL} HAVING count(*) >= {min_years}
        """,
        months=site_months,
    )


def fill_gaps(site_months: DataFrame, max_gap_months: int = 12) -> DataFrame:
    """Return estimates for the months missing within a site's series, up to `max_gap_months` long.

    The anomaly is interpolated rather than the temperature, which preserves seasonality.
    """
    normals_sql = ", ".join(
        f"avg(IF(month_no % 12 = {month}, temperature, NULL)) OVER site"
        for month in range(12)
    )
    return sql(
        f"""
        WITH series AS (
            SELECT {_SITE_KEY_SQL}, month_no, temperature, array({normals_sql}) AS normals,
                   lead(month_no) OVER timeline AS next_month_no,
                   lead(temperature) OVER timeline AS next_temperature
            FROM {{months}}
            WINDOW timeline AS (PARTITION BY {_SITE_KEY_SQL} ORDER BY month_no),
                   site AS (PARTITION BY {_SITE_KEY_SQL} ORDER BY month_no
                            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
        ), gaps AS (
            SELECT *, next_month_no - month_no - 1 AS gap_months,
                   temperature - normals[month_no % 12] AS anomaly_before,
                   next_temperature - normals[next_month_no % 12] AS anomaly_after
            FROM series
            WHERE next_month_no - month_no - 1 BETWEEN 1 AND {max_gap_months}
        )
        SELECT {_SITE_KEY_SQL}, {format_month_index("(month_no + step)")} AS month, gap_months,
               normals[(month_no + step) % 12] + anomaly_before
                   + (anomaly_after - anomaly_before) * step / (gap_months + 1) AS estimate
        FROM gaps LATERAL VIEW explode(sequence(1, gap_months)) AS step
        """,
        months=site_months,
    )
