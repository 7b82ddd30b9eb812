"""Forecast each port's monthly arrivals from its level, trend and seasonality."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame

from landfall.functions.dates import is_known_date, month_index, format_month_index
from landfall.functions.sqltext import sql
from landfall.operators.snapshots import checkpoint

# Shrinkage priors: arrival counts at which a port's own growth or seasonality gets 50% weight.
_GROWTH_PRIOR = 1000
_SEASON_PRIOR = 50

# The angle of `month_no` in the annual cycle, and the number of days in that month.
_SEASONAL_ANGLE_EXPR = "2 * pi() * (month_no % 12) / 12"
_DAYS_IN_MONTH_EXPR = "day(last_day(make_date(month_no DIV 12, month_no % 12 + 1, 1)))"


@dataclass(frozen=True)
class WeightingConfig:
    """Weighting of historical observations. Months are down-weighted rather than excluded.

    A month's weight halves every `half_life_years`. It also falls quadratically when the total
    across all ports is below `full_share` of a typical month, which indicates spurious records
    rather than low traffic. Daily counts are capped at `surge_factor` times the mean of the
    month's other days plus `surge_deviations` standard deviations, because spikes do not recur.
    """

    half_life_years: float = 3.0
    full_share: float = 0.1
    surge_factor: float = 1.5
    surge_deviations: float = 4.0


def forecast_port_arrivals(
    arrivals: DataFrame,
    first_month: datetime.date,
    horizon: int = 3,
    weighting: WeightingConfig = WeightingConfig(),
) -> DataFrame:
    """Forecast `horizon` months starting at `first_month` for each port with earlier arrivals.

    Actual and prior-year counts are included for comparison. A port's daily rate is modeled as
    an exponential trend times a single annual harmonic. Growth estimates for low-volume ports are
    shrunk toward the growth across all ports.
    """
    origin = first_month.year * 12 + first_month.month - 1
    port_months = checkpoint(_aggregate_port_months(arrivals, weighting))
    return sql(
        f"""
        WITH wanted AS (
            SELECT port_code, explode(sequence({origin}, {origin + horizon - 1})) AS month_no
            FROM (SELECT DISTINCT port_code FROM {{months}} WHERE month_no < {origin})
        ), year_later AS (
            SELECT port_code, month_no + 12 AS month_no, arrivals AS year_before FROM {{months}}
        )
        SELECT port_code, {format_month_index("month_no")} AS month,
               coalesce(arrivals, 0) AS actual,
               coalesce(year_before, 0) AS previous_year,
               greatest(0, (level + cosine * cos({_SEASONAL_ANGLE_EXPR}) + sine * sin({_SEASONAL_ANGLE_EXPR}))
                           * {_DAYS_IN_MONTH_EXPR} * pow(growth, (month_no - {origin}) / 12)) AS forecast
        FROM wanted
        LEFT JOIN {{fitted}} USING (port_code)
        LEFT JOIN {{months}} USING (port_code, month_no)
        LEFT JOIN year_later USING (port_code, month_no)
        """,
        months=port_months,
        fitted=_fit_port_models(
            port_months.filter(f"month_no < {origin}"), origin, weighting
        ),
    )


def _aggregate_port_months(
    arrivals: DataFrame, weighting: WeightingConfig
) -> DataFrame:
    """Count `arrivals` per port and month; `regular` is the count with daily spikes capped."""
    daily_cap = f"{weighting.surge_factor} * usual + {weighting.surge_deviations} * (sqrt(usual) + 0.5)"
    return sql(
        f"""
        WITH days AS (
            SELECT port_code, {month_index("arrival_date")} AS month_no, count(*) AS n
            FROM {{arrivals}}
            WHERE port_code IS NOT NULL AND {is_known_date("arrival_date")}
            GROUP BY port_code, arrival_date
        ), compared AS (
            SELECT *,
                   (sum(n) OVER (PARTITION BY port_code, month_no) - n) / ({_DAYS_IN_MONTH_EXPR} - 1) AS usual
            FROM days
        )
        SELECT port_code, month_no, sum(n) AS arrivals,
               sum(least(n, {daily_cap})) AS regular
        FROM compared GROUP BY port_code, month_no
        """,
        arrivals=arrivals,
    )


def _compute_month_weights(
    history: DataFrame, origin: int, weighting: WeightingConfig
) -> DataFrame:
    """Compute each month's `weight` for level and seasonality, and its weights for growth.

    Growth is measured year over year, so each month has an `as_later` and an `as_earlier` weight.
    Calendar months are weighted equally, and `season_coverage` is the lowest coverage of the
    twelve. `years_grown` is the exponent that projects a month to the forecast origin. It is
    scaled by coverage so that spurious records are not inflated by centuries of compounding.
    The unpartitioned windows process only one row per month.
    """
    return sql(
        f"""
        WITH totals AS (
            SELECT month_no, sum(regular) AS total,
                   pow(0.5, ({origin} - month_no) / {12 * weighting.half_life_years}D) AS recency
            FROM {{history}} GROUP BY month_no
        ), compared AS (
            SELECT *, sum(recency * total * total) OVER () / sum(recency * total) OVER () AS usual
            FROM totals WHERE recency > 0
        ), covered AS (
            SELECT *, pow(least(1, total / ({weighting.full_share} * usual)), 2) AS coverage
            FROM compared
        ), weighed AS (
            SELECT month_no, total, max(coverage) OVER season AS best_coverage,
                   coverage * ({origin} - month_no) / 12 AS years_grown,
                   try_divide(recency * coverage, sum(recency * coverage) OVER season) AS share,
                   recency * coverage * coalesce(sum(coverage) OVER year_before, 0) AS as_later,
                   coverage * coalesce(sum(recency * coverage) OVER year_after, 0) AS as_earlier
            FROM covered
            WINDOW season AS (PARTITION BY month_no % 12),
                   year_before AS (ORDER BY month_no RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING),
                   year_after AS (ORDER BY month_no RANGE BETWEEN 12 FOLLOWING AND 12 FOLLOWING)
        )
        SELECT month_no, years_grown, as_later, as_earlier,
               best_coverage * share / sum(best_coverage * share) OVER () AS weight,
               IF(round(sum(share) OVER ()) = 12, min(best_coverage) OVER (), 0) AS season_coverage,
               coalesce(try_divide(sum(as_later * total) OVER (),
                                   sum(as_earlier * total) OVER ()), 1) AS common_growth
        FROM weighed
        """,
        history=history,
    )


def _fit_port_models(
    history: DataFrame, origin: int, weighting: WeightingConfig
) -> DataFrame:
    """Fit each port's annual `growth` and its daily-rate terms `level`, `cosine` and `sine`."""
    return sql(
        f"""
        WITH grown AS (
            SELECT *,
                   (sum(as_later * regular) OVER port + {_GROWTH_PRIOR} * common_growth)
                       / (sum(as_earlier * regular) OVER port + {_GROWTH_PRIOR}) AS growth,
                   season_coverage / (1 + {_SEASON_PRIOR} / sum(regular) OVER port) AS trust
            FROM {{history}} JOIN {{calendar}} USING (month_no)
            WINDOW port AS (PARTITION BY port_code)
        ), rates AS (
            SELECT *, weight * regular / {_DAYS_IN_MONTH_EXPR} * pow(growth, years_grown) AS rate FROM grown
        )
        SELECT port_code, max(growth) AS growth, sum(rate) AS level,
               sum(2 * trust * rate * cos({_SEASONAL_ANGLE_EXPR})) AS cosine,
               sum(2 * trust * rate * sin({_SEASONAL_ANGLE_EXPR})) AS sine
        FROM rates GROUP BY port_code
        """,
        history=history,
        calendar=_compute_month_weights(history, origin, weighting),
    )
