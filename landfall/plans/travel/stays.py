"""Reports on visitor stays. Records are deduplicated to their current version."""

import datetime

from pyspark.sql import DataFrame

from landfall.functions.dates import is_known_date
from landfall.functions.sqltext import exprs, literal, sql
from landfall.operators.ordering import HOT_KEY_ROW_THRESHOLD, with_previous_row
from landfall.operators.quantiles import cumulative_counts, interpolated_quantile
from landfall.plans.cleaning.labels import build_label_lookup
from landfall.plans.records.versions import current_records
from landfall.schemas import COUNTRY_CODE

IS_COMPLETED_STAY = (
    f"{is_known_date('arrival_date')} AND {is_known_date('departure_date')} "
    "AND departure_date >= arrival_date"
)


def compute_stay_length_percentiles(arrivals: DataFrame) -> DataFrame:
    """Compute exact percentiles of completed stays, in days, by admission class and travel mode."""
    group_keys = ["visatype", "arrival_mode"]
    stays = (
        current_records(arrivals, [*group_keys, "arrival_date", "departure_date"])
        .filter(IS_COMPLETED_STAY)
        .selectExpr(*group_keys, "datediff(departure_date, arrival_date) AS days")
    )
    return (
        cumulative_counts(stays, group_keys, "days")
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "sum(frequency) AS stays",
                "sum(days * frequency) / sum(frequency) AS mean_days",
                f"{interpolated_quantile('days', 0.5)} AS p50",
                f"{interpolated_quantile('days', 0.9)} AS p90",
                f"{interpolated_quantile('days', 0.99)} AS p99",
                "max(days) AS max_days",
            )
        )
    )


def compute_departure_curves(
    arrivals: DataFrame, report_date: datetime.date
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of stay length for each admission class.

    `remaining` is the share of visitors not yet departed at each completed stay length. Stays still
    open on the report date are right-censored: they count as `at_risk` for their duration so far,
    which avoids the bias against long stays that comes from using only completed ones.
    """
    report_date_sql = literal(report_date)
    return sql(
        f"""
        WITH stays AS (
            SELECT visatype, {is_known_date("departure_date")} AND departure_date <= {report_date_sql} AS ended,
                   datediff(IF(ended, departure_date, {report_date_sql}), arrival_date) AS days
            FROM {{records}} WHERE {is_known_date("arrival_date")} AND arrival_date <= {report_date_sql}
        ), lengths AS (
            SELECT visatype, days, sum(count(*)) OVER longest_first AS at_risk,
                   count_if(ended) AS departed
            FROM stays WHERE days >= 0 GROUP BY visatype, days
            WINDOW longest_first AS (PARTITION BY visatype ORDER BY days DESC)
        )
        SELECT *, IF(departed = at_risk, 0, exp(sum(log1p(-departed / at_risk)) OVER so_far))
                      AS remaining
        FROM lengths WHERE departed > 0
        WINDOW so_far AS (PARTITION BY visatype ORDER BY days)
        """,
        records=current_records(
            arrivals, ["visatype", "arrival_date", "departure_date"]
        ),
    )


def compute_overstay_rates(
    arrivals: DataFrame, labels: DataFrame, report_date: datetime.date
) -> DataFrame:
    """Compute overstay rates per citizenship and visa category.

    An overstay is a departure that was due before `report_date` and is late or missing.
    """
    report_date_sql = literal(report_date)
    columns = ["citizenship_code", "visa_type", "departure_date", "date_allowed_stay"]
    return sql(
        f"""
        WITH due AS (
            SELECT *, {is_known_date("departure_date")} AND departure_date <= {report_date_sql} AS has_left
            FROM {{records}}
            WHERE {is_known_date("date_allowed_stay")} AND date_allowed_stay < {report_date_sql}
        ), counts AS (
            SELECT citizenship_code, visa_type, count(*) AS due,
                   count_if(has_left AND departure_date > date_allowed_stay) AS left_late,
                   count_if(NOT has_left) AS not_departed
            FROM due GROUP BY ALL
        )
        SELECT citizenship_code, visa_type, country, due, left_late, not_departed,
               (left_late + not_departed) / due AS overstay_rate
        FROM counts LEFT JOIN {{countries}} USING (citizenship_code)
        """,
        records=current_records(arrivals, columns),
        countries=build_label_lookup(
            labels, COUNTRY_CODE, "citizenship_code", "country"
        ),
    )


def visitors_present(arrivals: DataFrame) -> DataFrame:
    """Count visitors present per state at the end of each day a completed stay starts or ends.

    Each stay produces two events rather than a row per day, so cost is independent of stay length.
    """
    return sql(
        f"""
        WITH days AS (
            SELECT addr_code, day, count_if(begins) AS arrived, count_if(NOT begins) AS departed
            FROM {{records}}
            LATERAL VIEW stack(2, arrival_date, true, departure_date, false) AS day, begins
            WHERE addr_code IS NOT NULL AND {IS_COMPLETED_STAY}
            GROUP BY addr_code, day
        )
        SELECT *, sum(arrived - departed) OVER (PARTITION BY addr_code ORDER BY day) AS present
        FROM days
        """,
        records=current_records(
            arrivals, ["addr_code", "arrival_date", "departure_date"]
        ),
    )


def find_repeat_admissions(
    arrivals: DataFrame, hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Return each trip after the first per admission number, with days since the prior departure.

    `days_away` is negative if the stays overlap, and null if the previous stay has no departure.
    """
    trips = current_records(
        arrivals, ["admision_num", "arrival_date", "departure_date"]
    ).filter(f"admision_num > 0 AND {is_known_date('arrival_date')}")
    prev_departure = "previous.departure_date"
    return (
        with_previous_row(
            trips, "admision_num", ["arrival_date", "cicid"], hot_key_threshold
        )
        .filter("position > 1")
        .selectExpr(
            "cicid",
            "admision_num",
            "position AS visit_no",
            "previous.cicid AS previous_cicid",
            f"IF({is_known_date(prev_departure)}, datediff(arrival_date, {prev_departure}), NULL) AS days_away",
        )
    )
