"""Match ports of entry to cities using the town and state parsed from their labels."""

from pyspark.sql import DataFrame

from landfall.functions.sqltext import sql
from landfall.operators.fuzzy import join_within_one_edit
from landfall.plans.cleaning.labels import build_label_lookup
from landfall.plans.places.cities import city_figures
from landfall.schemas import PORT_CODE


def match_ports_to_cities(
    arrivals: DataFrame, demographics: DataFrame, labels: DataFrame
) -> DataFrame:
    """Fuzzy-match each port in `labels` to a city in its state and add the port's arrival count.

    The closest city name within an edit distance of 1 is selected.
    """
    state_expr = "IF(contains(label, ','), substring_index(label, ',', -1), NULL)"
    ports = build_label_lookup(labels, PORT_CODE, "port_code").selectExpr(
        "port_code",
        f"upper(trim({state_expr})) AS state_code",
        f"upper(trim(left(label, length(label) - length({state_expr}) - 1))) AS town",
    )
    cities = city_figures(demographics).selectExpr(
        "state_code", "city", "upper(city) AS name", "total_population AS population"
    )
    return sql(
        """
        SELECT port_code, state_code, best.city, best.edits, best.population,
               coalesce(count, 0) AS arrivals
        FROM {ports}
        LEFT JOIN (
            SELECT port_code, min(struct(edits, city, population)) AS best
            FROM {candidates} GROUP BY port_code
        ) USING (port_code)
        LEFT JOIN {counts} USING (port_code)
        """,
        ports=ports,
        candidates=join_within_one_edit(
            ports, cities, "town", "name", on=["state_code"]
        ),
        counts=arrivals.groupBy("port_code").count(),
    )
