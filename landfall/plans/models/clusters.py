"""Cluster cities by demographics and temperature sites by climate."""

from pyspark.sql import DataFrame

from landfall.functions.numbers import is_finite
from landfall.functions.sqltext import exprs, literal
from landfall.operators.clustering import cluster_rows
from landfall.operators.snapshots import create_snapshot
from landfall.plans.climate.sites import SITE_KEY
from landfall.plans.places.cities import city_figures

CITY_FEATURES = {
    "age": "median_age",
    "household_size": "average_household_size",
    "foreign_born_share": "try_divide(foreign_born, total_population)",
    "veteran_share": "try_divide(number_veterans, total_population)",
}


def cluster_cities(demographics: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster cities that have all four features, standardized so that each has equal weight."""
    cities = create_snapshot(
        city_figures(demographics)
        .filter("total_population > 0")
        .selectExpr(
            "state_code",
            "city",
            *(f"{expr} AS {name}" for name, expr in CITY_FEATURES.items()),
        )
        .filter(" AND ".join(map(is_finite, CITY_FEATURES))),
        **{name: f"array(avg({name}), stddev_samp({name}))" for name in CITY_FEATURES},
    )
    z_scores = (
        f"({name} - {literal(mean)}) / {literal(stddev)}" if stddev else "0D"
        for name, (mean, stddev) in cities.measures.items()
    )
    features = cities.frame.selectExpr(
        "state_code", "city", f"array({', '.join(z_scores)}) AS features"
    )
    return cluster_rows(features, num_clusters).selectExpr(
        "state_code", "city", "cluster", "distance"
    )


def cluster_site_climates(site_months: DataFrame, num_zones: int = 4) -> DataFrame:
    """Cluster sites by monthly temperature normals, requiring all twelve. Zone 0 is the coldest."""
    normals = (
        f"avg(temperature) FILTER (WHERE month_no % 12 = {month})"
        for month in range(12)
    )
    profiles = (
        site_months.groupBy(*SITE_KEY)
        .agg(*exprs(f"array({', '.join(normals)}) AS features"))
        .filter("forall(features, normal -> normal IS NOT NULL)")
    )
    return cluster_rows(profiles, num_zones).selectExpr(
        *SITE_KEY, "cluster AS zone", "distance"
    )
