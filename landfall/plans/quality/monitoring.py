"""Drift and latency metrics for detecting faulty or late supplier deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.functions.dates import is_known_date, month_index, format_month_index
from landfall.functions.sqltext import exprs, literal, sql
from landfall.operators.quantiles import cumulative_counts, nearest_rank_quantile

DRIFT_COLUMNS = ("port_code", "addr_code", "residence_code", "visatype", "airline")
LATE_AFTER_DAYS = 7


def code_mix_drift(
    arrivals: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Measure the month-over-month drift in each column's value distribution.

    `distance` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    stack_args = ", ".join(f"{literal(name)}, string({name})" for name in columns)
    return sql(
        f"""
        WITH counts AS (
            SELECT column_name, {month_index("arrival_date")} AS month, value, count(*) AS n
            FROM {{arrivals}} LATERAL VIEW stack({len(columns)}, {stack_args}) AS column_name, value
            WHERE {is_known_date("arrival_date")}
            GROUP BY ALL
        ), paired AS (
            SELECT column_name, month + shift AS month, value,
                   sum(IF(shift = 0, n, 0)) AS now, sum(IF(shift = 1, n, 0)) AS before
            FROM counts LATERAL VIEW explode(array(0, 1)) AS shift
            GROUP BY ALL
        ), totalled AS (
            SELECT *, sum(now) OVER months AS all_now, sum(before) OVER months AS all_before
            FROM paired
            WINDOW months AS (PARTITION BY column_name, month)
        )
        SELECT column_name, {format_month_index("month")} AS month, sum(now) AS arrivals,
               count_if(before = 0) AS new_values,
               least(sum(abs(now / all_now - before / all_before)) / 2, 1) AS distance
        FROM totalled
        WHERE all_now > 0 AND all_before > 0
        GROUP BY column_name, totalled.month
        """,
        arrivals=arrivals,
    )


def compute_filing_delays(
    arrivals: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Compute per-port statistics on the delay, in days, between arrival and record filing."""
    delays = arrivals.filter(
        f"{is_known_date('arrival_date')} AND {is_known_date('log_date')}"
    ).selectExpr("port_code", "datediff(log_date, arrival_date) AS delay")
    return (
        cumulative_counts(delays, ["port_code"], "delay")
        .groupBy("port_code")
        .agg(
            *exprs(
                "sum(frequency) AS records",
                f"sum(IF(delay > {late_after_days}, frequency, 0)) AS late_records",
                "sum(delay * frequency) / sum(frequency) AS mean_delay",
                f"{nearest_rank_quantile('delay', 0.95)} AS p95_delay",
            )
        )
    )
