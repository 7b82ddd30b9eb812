"""Arrival count reports. Rows are not deduplicated, so resent rows and all versions are counted.

Each report first aggregates arrivals by code and date. Label joins, shares, ranks and moving sums
run on those aggregates, so high-volume ports or states do not cause data skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.functions.dates import is_known_date, month_index, format_month_index
from landfall.functions.sqltext import exprs, identifier_list, sql
from landfall.plans.cleaning.immigration import HAS_VALID_ID, fact_column_exprs
from landfall.plans.cleaning.labels import (
    select_label_codes,
    labels_in_force,
    with_state_code,
)
from landfall.schemas import ADDRESS_CODE, COUNTRY_CODE, VISA_CATEGORY

SURGE_MIN_ARRIVALS = 5
SURGE_FACTOR = 3
MAX_VALID_AGE = 120

_LEVEL_WEIGHTS = {"arrival_year": 8, "addr_code": 4, "visa_type": 2, "arrival_mode": 1}

# Each of the cube's 16 grouping sets is a prefix of one of these sort orders.
_CUBE_SORT_ORDERS = (
    ("arrival_year", "addr_code", "visa_type", "arrival_mode"),
    ("addr_code", "visa_type", "arrival_mode"),
    ("visa_type", "arrival_mode", "arrival_year"),
    ("arrival_mode", "arrival_year", "addr_code"),
    ("arrival_year", "visa_type"),
    ("addr_code", "arrival_mode"),
)


def arrivals_by_state_and_visa(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute arrivals and the mean length of stays with known dates, per state and visa label."""
    has_known_dates = (
        f"{is_known_date('arrival_date')} AND {is_known_date('departure_date')}"
    )
    stay_days = f"IF({has_known_dates}, datediff(departure_date, arrival_date), NULL)"
    counts = arrivals.groupBy("addr_code", "visa_type").agg(
        *exprs(
            "count(*) AS arrivals",
            f"count({stay_days}) AS stays",
            f"sum({stay_days}) AS days",
        )
    )
    active_labels = labels_in_force(labels)
    return sql(
        """
        SELECT state, visa, sum(arrivals) AS arrivals, sum(stays) AS stays,
               try_divide(sum(days), sum(stays)) AS mean_stay_days
        FROM {counts} LEFT JOIN {states} USING (state_code) LEFT JOIN {visas} USING (visa_type)
        GROUP BY state, visa
        """,
        counts=with_state_code(counts, active_labels),
        states=select_label_codes(active_labels, ADDRESS_CODE, "state_code", "state"),
        visas=select_label_codes(active_labels, VISA_CATEGORY, "visa_type", "visa"),
    )


def arrivals_cube(arrivals: DataFrame) -> DataFrame:
    """Count arrivals and distinct admissions over a cube of year, state, visa and travel mode.

    `level` is a bitmask of the rolled-up columns: year 8, state 4, visa 2 and mode 1. Most
    admission numbers occur in a single cell, so their counts are additive. A number that spans
    cells is counted only in its first cell within each group. As a result, only per-cell
    aggregates are expanded to the 16 grouping sets, never individual admission numbers.
    """
    cells = sql(
        """
        WITH numbers AS (
            SELECT arrival_year, addr_code, visa_type, arrival_mode,
                   IF(admision_num > 0, admision_num, NULL) AS number, count(*) AS arrivals
            FROM {arrivals} GROUP BY ALL
        ), marked AS (
            SELECT *, count(*) OVER (PARTITION BY number) > 1 AS spans_cells FROM numbers
        )
        SELECT arrival_year, addr_code, visa_type, arrival_mode,
               IF(spans_cells, number, NULL) AS shared_number, sum(arrivals) AS arrivals,
               count(number) FILTER (WHERE NOT spans_cells) AS own_numbers
        FROM marked GROUP BY ALL
        """,
        arrivals=arrivals,
    )
    # Every cell has a row with a null `shared_number`; salt these to spread them across tasks.
    salt_expr = (
        f"IF(shared_number IS NULL, hash({identifier_list(_LEVEL_WEIGHTS)}), 0) AS salt"
    )
    cells = cells.selectExpr("*", salt_expr)
    is_first_by_level = {}
    for index, order in enumerate(_CUBE_SORT_ORDERS):
        cells = cells.selectExpr(
            "*", f"{_first_difference_expr(order)} AS differs_at_{index}"
        )
        for prefix_len in range(len(order) + 1):
            level = sum(
                w
                for name, w in _LEVEL_WEIGHTS.items()
                if name not in order[:prefix_len]
            )
            is_first_by_level[level] = f"differs_at_{index} <= {prefix_len}"
    shared_counts = ", ".join(
        f"count_if({cond}) AS shared_{level}"
        for level, cond in is_first_by_level.items()
    )
    level_cases = " ".join(
        f"WHEN {level} THEN shared_{level}" for level in is_first_by_level
    )
    return sql(
        f"""
        WITH sums AS (
            SELECT arrival_year, addr_code, visa_type, arrival_mode, sum(arrivals) AS arrivals,
                   sum(own_numbers) AS own_numbers, {shared_counts}
            FROM {{cells}} GROUP BY ALL
        )
        SELECT int(grouping_id()) AS level, arrival_year, addr_code, visa_type, arrival_mode,
               sum(arrivals) AS arrivals,
               sum(own_numbers + CASE grouping_id() {level_cases} END) AS admissions
        FROM sums
        GROUP BY CUBE (arrival_year, addr_code, visa_type, arrival_mode)
        """,
        cells=cells,
    )


def _first_difference_expr(sort_columns: Sequence[str]) -> str:
    """Build SQL for the 1-based index of the first sort column that differs from the previous row.

    Rows are compared within each `shared_number`. The result is 0 for the first row, and null if
    `shared_number` is null.
    """
    window_spec = (
        f"(PARTITION BY shared_number, salt ORDER BY {identifier_list(sort_columns)})"
    )
    when_clauses = " ".join(
        f"WHEN lag({name}) OVER {window_spec} IS DISTINCT FROM {name} THEN {position}"
        for position, name in enumerate(["shared_number", *sort_columns])
    )
    return f"CASE WHEN shared_number IS NULL THEN NULL {when_clauses} END"


def top_origins_per_state(
    arrivals: DataFrame, labels: DataFrame, top: int = 5
) -> DataFrame:
    """Return each state's top countries of residence by arrival count, with their shares."""
    counts = (
        arrivals.filter("addr_code IS NOT NULL AND residence_code <> 0")
        .groupBy("addr_code", "residence_code")
        .count()
    )
    active_labels = labels_in_force(labels)
    return sql(
        f"""
        WITH ranked AS (
            SELECT state_code, residence_code, sum(count) AS arrivals,
                   sum(count) / sum(sum(count)) OVER (PARTITION BY state_code) AS share,
                   row_number() OVER (
                       PARTITION BY state_code ORDER BY sum(count) DESC, residence_code
                   ) AS position
            FROM {{counts}} GROUP BY state_code, residence_code
        )
        SELECT state_code, position, residence_code, country, arrivals, share
        FROM ranked LEFT JOIN {{countries}} USING (residence_code)
        WHERE position <= {top}
        """,
        counts=with_state_code(counts, active_labels),
        countries=select_label_codes(
            active_labels, COUNTRY_CODE, "residence_code", "country"
        ),
    )


def compute_port_state_flows(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Count arrivals per port and state, with their share of the port and state totals."""
    counts = (
        arrivals.filter("port_code IS NOT NULL AND addr_code IS NOT NULL")
        .groupBy("port_code", "addr_code")
        .count()
    )
    return sql(
        """
        SELECT port_code, state_code, sum(count) AS arrivals,
               sum(count) / sum(sum(count)) OVER (PARTITION BY port_code) AS port_share,
               sum(count) / sum(sum(count)) OVER (PARTITION BY state_code) AS state_share
        FROM {counts} GROUP BY port_code, state_code
        """,
        counts=with_state_code(counts, labels_in_force(labels)),
    )


def compute_monthly_growth_by_residence(arrivals: DataFrame) -> DataFrame:
    """Compare monthly arrivals per country of residence with those one and 12 months earlier."""
    return sql(
        f"""
        WITH counts AS (
            SELECT residence_code, {month_index("arrival_date")} AS month_no, count(*) AS arrivals
            FROM {{arrivals}} WHERE {is_known_date("arrival_date")} GROUP BY ALL
        ), compared AS (
            SELECT *,
                   sum(arrivals) OVER (PARTITION BY residence_code ORDER BY month_no
                                       RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS month_before,
                   sum(arrivals) OVER (PARTITION BY residence_code ORDER BY month_no
                                       RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING) AS year_before,
                   sum(arrivals) OVER (PARTITION BY residence_code, month_no DIV 12
                                       ORDER BY month_no) AS year_to_date
            FROM counts
        )
        SELECT residence_code, {format_month_index("month_no")} AS month, arrivals,
               coalesce(month_before, 0) AS previous_month,
               coalesce(year_before, 0) AS previous_year,
               (arrivals - year_before) / year_before AS yearly_growth,
               year_to_date
        FROM compared
        """,
        arrivals=arrivals,
    )


def daily_port_traffic(arrivals: DataFrame) -> DataFrame:
    """Compute daily arrivals per port with a seven-day moving average; missing days count as 0.

    A day is flagged as a surge if it has at least `SURGE_MIN_ARRIVALS` arrivals and exceeds
    `SURGE_FACTOR` times the mean of the previous 28 days.
    """
    return sql(
        f"""
        WITH days AS (
            SELECT port_code, arrival_date, count(*) AS arrivals,
                   sum(count(*)) OVER (PARTITION BY port_code ORDER BY arrival_date
                                       RANGE 6 PRECEDING) / 7 AS mean_7_days,
                   coalesce(sum(count(*)) OVER (PARTITION BY port_code ORDER BY arrival_date
                                                RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING), 0)
                       AS prior_28_days
            FROM {{arrivals}}
            WHERE port_code IS NOT NULL AND {is_known_date("arrival_date")}
            GROUP BY port_code, arrival_date
        )
        SELECT *, arrivals >= {SURGE_MIN_ARRIVALS}
                  AND 28 * arrivals > {SURGE_FACTOR} * prior_28_days AS surge
        FROM days
        """,
        arrivals=arrivals,
    )


def compute_airline_shares_by_port(arrivals: DataFrame) -> DataFrame:
    """Compute air arrivals, flight counts and the top airline for each port.

    `concentration` is the Herfindahl-Hirschman index: the sum of squared airline shares, which is
    1 for a monopoly.
    """
    return sql(
        f"""
        WITH flights AS (
            SELECT port_code, airline, arrival_date, trim(LEADING '0' FROM flight_num) AS flight,
                   count(*) AS n
            FROM {{arrivals}}
            WHERE arrival_mode = 1 AND port_code IS NOT NULL AND airline IS NOT NULL
            GROUP BY ALL
        ), airlines AS (
            SELECT port_code, airline, sum(n) AS n,
                   count(flight) FILTER (WHERE {is_known_date("arrival_date")}) AS flights
            FROM flights GROUP BY ALL
        )
        SELECT port_code, sum(n) AS arrivals, count(*) AS airlines, sum(flights) AS flights,
               min_by(airline, struct(-n, airline)) AS top_airline,
               max(n) / sum(n) AS top_share,
               sum(pow(n, 2)) / pow(sum(n), 2) AS concentration
        FROM airlines GROUP BY port_code
        """,
        arrivals=arrivals,
    )


def compute_age_gender_profile(raw_df: DataFrame) -> DataFrame:
    """Count arrivals by visa category, ten-year age band and gender.

    Takes raw records because cleaning makes a missing age indistinguishable from age 0.
    """
    people = raw_df.filter(HAS_VALID_ID).selectExpr(
        *fact_column_exprs("visa_type"),
        f"IF(i94bir BETWEEN 0 AND {MAX_VALID_AGE}, int(i94bir) - int(i94bir) % 10, NULL) AS age_band",
        "trim(gender) AS gender",
    )
    return sql(
        """
        SELECT visa_type, age_band,
               count_if(gender IN ('F', 'f')) AS female,
               count_if(gender IN ('M', 'm')) AS male,
               count(*) - count_if(gender IN ('F', 'f', 'M', 'm')) AS other_gender,
               count(*) AS arrivals,
               count(*) / sum(count(*)) OVER (PARTITION BY visa_type) AS share
        FROM {people} GROUP BY visa_type, age_band
        """,
        people=people,
    )
