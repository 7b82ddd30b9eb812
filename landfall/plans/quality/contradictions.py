"""Consistency checks for individually valid values that conflict. Loads do not reject these."""

from pyspark.sql import DataFrame

from landfall.functions.dates import format_month_index
from landfall.functions.sqltext import exprs, identifier_list, literal, sql
from landfall.plans.cleaning.immigration import HAS_VALID_ID, parsed_value_expr
from landfall.plans.climate.sites import SITE_KEY
from landfall.plans.places.cities import CITY_METRICS
from landfall.schemas import IMMIGRATION

# Each predicate is true if a record violates the rule, and null if a required value is missing.
ARRIVAL_RULES = {
    "month_contradicts_date": (
        "arrival_year <> year(arrival_date) OR arrival_month <> month(arrival_date)"
    ),
    "age_contradicts_birth_year": "bigint(year(arrival_date)) - birth_year - age NOT IN (0, 1)",
    "left_before_arrival": "departure_date < arrival_date",
    "filed_before_arrival": "log_date < arrival_date",
    "expired_before_arrival": "date_allowed_stay < arrival_date",
    "matched_without_departure": "IF(match_flag <> '', departure_date IS NULL, NULL)",
}

# Floor on the standard deviation, in degrees, so low-variance sites do not flag small changes.
_MIN_STDDEV = 0.1


def count_arrival_rule_violations(raw_df: DataFrame) -> DataFrame:
    """Count tested and failed arrivals for each port and violated rule.

    A rule is evaluated only for arrivals that have the values it needs. This requires raw records,
    because after cleaning a missing age is indistinguishable from an infant's age.
    """
    rule_structs = ", ".join(
        f"struct({literal(rule)} AS rule, count({predicate}) AS tested, count_if({predicate}) AS failed)"
        for rule, predicate in ARRIVAL_RULES.items()
    )
    return (
        raw_df.filter(HAS_VALID_ID)
        .selectExpr(
            *(f"{parsed_value_expr(name)} AS {name}" for name in IMMIGRATION.columns)
        )
        .groupBy("port_code")
        .agg(*exprs(f"array({rule_structs}) AS rules"))
        .selectExpr("port_code", "inline(rules)")
        .filter("failed > 0")
        .selectExpr("*", "failed / tested AS failure_rate")
    )


def find_conflicting_city_metrics(demographics: DataFrame) -> DataFrame:
    """Return the metrics that differ between a city's rows. Reports silently use the maximum."""
    range_structs = ", ".join(
        f"""struct({literal(name)} AS figure,
                   double(min({name})) AS lowest, double(max({name})) AS highest)"""
        for name in CITY_METRICS
    )
    return (
        demographics.filter("state_code IS NOT NULL AND city IS NOT NULL")
        .groupBy("state_code", "city")
        .agg(*exprs(f"array({range_structs}) AS figures"))
        .selectExpr("state_code", "city", "inline(figures)")
        .filter("lowest < highest")
    )


def find_temperature_outliers(
    site_months: DataFrame, z_threshold: float = 3, min_years: int = 10
) -> DataFrame:
    """Return monthly temperatures that deviate from the site's same calendar month in other years.

    `score` is a leave-one-out z-score: each month is excluded from its own baseline, because an
    extreme value would inflate the variance enough to mask itself. With fewer than `min_years`
    other years, the variance estimate is supplemented with the pooled variance of the site's other
    calendar months. `status` is `outlier`, or `untestable` if the month has no other year or no
    variance can be estimated for its site; untestable months are returned with a null score.
    """
    return sql(
        f"""
        WITH compared AS (
            SELECT *, (count(*) OVER years) - 1 AS others,
                   temperature - avg(temperature) OVER years AS anomaly
            FROM {{months}}
            WINDOW years AS (PARTITION BY {identifier_list(SITE_KEY)}, month_no % 12)
        ), left_out AS (
            SELECT *, try_divide((others + 1) * anomaly, others) AS distance,
                   sum(anomaly * anomaly) OVER years AS squares,
                   try_divide(
                       (sum(anomaly * anomaly) OVER site) - (sum(anomaly * anomaly) OVER years),
                       round(sum(others / (others + 1)) OVER site) - others
                   ) AS pooled_variance
            FROM compared
            WINDOW site AS (PARTITION BY {identifier_list(SITE_KEY)}),
                   years AS (PARTITION BY {identifier_list(SITE_KEY)}, month_no % 12)
        ), spreads AS (
            SELECT *, IF(pooled_variance IS NULL, 0, greatest(0, {min_years} - others)) AS borrowed,
                   try_divide(
                       greatest(0, squares - anomaly * distance
                                   + borrowed * coalesce(pooled_variance, 0)),
                       others - 1 + borrowed
                   ) AS variance
            FROM left_out
        ), scored AS (
            SELECT {identifier_list(SITE_KEY)}, {format_month_index("month_no")} AS month, temperature,
                   temperature - distance AS expected,
                   IF(variance IS NULL, NULL,
                      distance / greatest(sqrt(variance), {literal(_MIN_STDDEV)})) AS score
            FROM spreads
        )
        SELECT *, IF(score IS NULL, 'untestable', 'outlier') AS status
        FROM scored WHERE score IS NULL OR abs(score) > {z_threshold}
        """,
        months=site_months.repartition(*SITE_KEY),
    )
