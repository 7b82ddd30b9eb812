"""Spatial joins that match airports to temperature sites and to each other."""

from pyspark.sql import DataFrame

from landfall.functions.geo import parse_coordinates
from landfall.functions.sqltext import sql
from landfall.functions.text import capitalize_words
from landfall.operators.components import connected_components
from landfall.operators.snapshots import checkpoint
from landfall.operators.spatial import join_nearest_target, build_proximity_edges
from landfall.plans.climate.sites import SITE_KEY, get_geolocated_sites
from landfall.plans.places.cities import city_figures

_POINT_EXPR = f"{parse_coordinates('coordinates')} AS point"


def nearest_temperature_site(
    raw_airports: DataFrame, temperatures: DataFrame, radius_km: float = 50
) -> DataFrame:
    """Find the nearest site within `radius_km` for each airport ident and valid coordinate pair.

    The site columns are null when no site is in range.
    """
    airports = (
        raw_airports.filter("ident <> ''")
        .selectExpr("ident", "coordinates", _POINT_EXPR)
        .filter("point IS NOT NULL")
    )
    nearest_sites = join_nearest_target(
        airports, get_geolocated_sites(temperatures), radius_km
    )
    return (
        airports.drop("point")
        .distinct()
        .join(nearest_sites, ["ident", "coordinates"], "left")
        .selectExpr("ident", "coordinates", *SITE_KEY, "distance_km")
    )


def resolve_city_sites(
    demographics: DataFrame,
    airports: DataFrame,
    temperatures: DataFrame,
    radius_km: float = 100,
) -> DataFrame:
    """Match each city to the temperature site of the same name nearest to one of its airports.

    Sites have no state column, so airport locations disambiguate cities that share a name.
    """
    sites = checkpoint(get_geolocated_sites(temperatures).drop("country"))
    city_airports = airports.selectExpr(
        "state AS state_code",
        f"{capitalize_words('municipality')} AS city",
        _POINT_EXPR,
    ).filter("point IS NOT NULL")
    return sql(
        """
        SELECT state_code, city, coalesce(count, 0) AS candidates, latitude, longitude, distance_km
        FROM {cities}
        LEFT JOIN {namesakes} USING (city)
        LEFT JOIN {nearest} USING (state_code, city)
        """,
        cities=city_figures(demographics),
        namesakes=sites.groupBy("city").count(),
        nearest=join_nearest_target(city_airports, sites, radius_km, on=["city"]),
    )


def group_duplicate_airports(
    raw_airports: DataFrame, radius_km: float = 0.5
) -> DataFrame:
    """Assign each ident to a duplicate group: its connected component in the proximity graph."""
    airports = raw_airports.filter("ident <> ''")
    points = airports.selectExpr("ident AS name", _POINT_EXPR).filter(
        "point IS NOT NULL"
    )
    components = connected_components(build_proximity_edges(points, radius_km))
    return (
        airports.selectExpr("ident")
        .distinct()
        .join(components.withColumnRenamed("node", "ident"), "ident", "left")
        .selectExpr(
            "ident",
            "coalesce(first_node, ident) AS group_ident",
            "coalesce(node_count, 1) AS group_size",
        )
    )
