"""Build the star schema tables: arrivals and cities denormalized with their dimensions.

Each dimension is first reduced to one row per join key, so the joins preserve row counts.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from landfall.concurrency import run_concurrently
from landfall.errors import LoadError
from landfall.functions.sqltext import exprs, identifier_list, literal, sql
from landfall.operators.snapshots import lookup_side
from landfall.plans.cleaning.labels import labels_in_force, with_state_code
from landfall.plans.loading.loads import read_stored_labels
from landfall.plans.places.cities import (
    aggregate_state_demographics,
    with_city_temperature,
)
from landfall.schemas import (
    ADDRESS_CODE,
    AIRPORT_CODE,
    DEMOGRAPHIC,
    GLOBAL_TEMPERATURE,
    IMMIGRATION,
    LABEL_KEYS,
    LABEL_TABLES,
    ForeignKey,
    Table,
)
from landfall.sources.warehouse import Warehouse

LABEL_COLUMNS = {key.decoded_as: "string" for key in LABEL_KEYS}
STATE_COLUMNS = {
    "city_count": "bigint",
    "population": "bigint",
    "airport_count": "bigint",
}

ARRIVAL_STAR = Table(
    "arrival_star", {**IMMIGRATION.stored_columns, **LABEL_COLUMNS, **STATE_COLUMNS}
)
CITY_STAR = Table(
    "city_star",
    {**DEMOGRAPHIC.stored_columns, "readings": "bigint", "mean_temperature": "double"},
)
STAR_TABLES = (ARRIVAL_STAR, CITY_STAR)


def decode_labels(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a label column for each of the nine arrival code columns.

    Unmatched address codes fall back to the "other states" label; other unmatched codes get null.
    """
    return _join_labels(arrivals, lookup_side(labels_in_force(labels)))


def with_state_cities(arrivals: DataFrame, demographics: DataFrame) -> DataFrame:
    """Add the destination state's `city_count` and the `population` of those cities."""
    return _join_state_metrics(
        arrivals, lookup_side(_aggregate_state_cities(demographics))
    )


def with_state_airports(arrivals: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the destination state's `airport_count`."""
    return _join_state_metrics(arrivals, lookup_side(_count_state_airports(airports)))


def arrival_star(
    arrivals: DataFrame, labels: DataFrame, demographics: DataFrame, airports: DataFrame
) -> DataFrame:
    """Enrich arrivals with labels and the destination state's city and airport metrics."""
    state_metrics = _aggregate_state_cities(demographics).join(
        _count_state_airports(airports), "addr_code", "full"
    )
    lookup_jobs = [
        partial(lookup_side, df) for df in (labels_in_force(labels), state_metrics)
    ]
    active_labels, state_metrics = run_concurrently(arrivals.sparkSession, lookup_jobs)
    return _join_state_metrics(_join_labels(arrivals, active_labels), state_metrics)


def find_unloaded_tables(warehouse: Warehouse) -> list[str]:
    """Return the names of required tables with no completed load. Label tables are optional."""
    required_tables = (IMMIGRATION, DEMOGRAPHIC, AIRPORT_CODE, GLOBAL_TEMPERATURE)
    return [table.name for table in required_tables if not warehouse.latest_load(table)]


def build_star_model(warehouse: Warehouse, key: str | None = None) -> None:
    """Refresh `arrival_star` and `city_star` from the ten warehouse tables.

    A star table is skipped if its upstream tables are unchanged. If the only change is appended
    arrivals, they are decoded and appended incrementally. Any other change triggers a full rebuild.
    """
    if unloaded_tables := find_unloaded_tables(warehouse):
        raise LoadError(
            f"The star model needs a completed load of {', '.join(unloaded_tables)}"
        )
    refresh_fns = (_refresh_arrivals, _refresh_cities)
    run_concurrently(
        warehouse.spark, [partial(refresh, warehouse, key) for refresh in refresh_fns]
    )


def _get_table_versions(
    warehouse: Warehouse, tables: Sequence[Table]
) -> dict[str, int]:
    return {table.name: warehouse.version(table) for table in tables}


def _refresh_arrivals(warehouse: Warehouse, key: str | None) -> None:
    dim_versions = _get_table_versions(
        warehouse, [DEMOGRAPHIC, AIRPORT_CODE, *LABEL_TABLES]
    )
    versions = dim_versions | _get_table_versions(warehouse, [IMMIGRATION])
    last_built_versions = warehouse.built_from(ARRIVAL_STAR)
    if last_built_versions == versions:
        return
    appended = None
    if dim_versions.items() <= last_built_versions.items():
        appended = warehouse.appended_since(
            IMMIGRATION, last_built_versions[IMMIGRATION.name]
        )
    star_df = arrival_star(
        warehouse.read(IMMIGRATION) if appended is None else appended,
        read_stored_labels(warehouse),
        warehouse.read(DEMOGRAPHIC),
        warehouse.read(AIRPORT_CODE),
    )
    staged = warehouse.stage(
        ARRIVAL_STAR, star_df, "overwrite" if appended is None else "append", key
    )
    warehouse.publish(replace(staged, built_from=versions))


def _refresh_cities(warehouse: Warehouse, key: str | None) -> None:
    versions = _get_table_versions(warehouse, [DEMOGRAPHIC, GLOBAL_TEMPERATURE])
    if warehouse.built_from(CITY_STAR) == versions:
        return
    star_df = with_city_temperature(
        warehouse.read(DEMOGRAPHIC), warehouse.read(GLOBAL_TEMPERATURE)
    )
    staged = warehouse.stage(CITY_STAR, star_df, "overwrite", key)
    warehouse.publish(replace(staged, built_from=versions))


def _join_labels(arrivals: DataFrame, active_labels: DataFrame) -> DataFrame:
    def build_join_clause(key: ForeignKey) -> str:
        join_key = "state_code" if key.parent is ADDRESS_CODE else key.column
        return f"""LEFT JOIN (
            SELECT try_cast(code AS {key.parent.code_type}) AS code, label AS {key.decoded_as}
            FROM {{labels}} WHERE table_name = {literal(key.parent.name)}
        ) AS of_{join_key} ON of_{join_key}.code = {join_key}"""

    return sql(
        f"""SELECT {identifier_list([*arrivals.columns, *LABEL_COLUMNS])}
            FROM {{arrivals}} {" ".join(map(build_join_clause, LABEL_KEYS))}""",
        arrivals=with_state_code(arrivals, active_labels),
        labels=active_labels,
    )


def _aggregate_state_cities(demographics: DataFrame) -> DataFrame:
    return aggregate_state_demographics(demographics).selectExpr(
        "state_code AS addr_code", "cities AS city_count", "population"
    )


def _count_state_airports(airports: DataFrame) -> DataFrame:
    return airports.groupBy(*exprs("state AS addr_code")).agg(
        *exprs("count(*) AS airport_count")
    )


def _join_state_metrics(arrivals: DataFrame, state_metrics: DataFrame) -> DataFrame:
    return sql(
        """SELECT arrival.*, figures.* EXCEPT (addr_code)
           FROM {arrivals} AS arrival
           LEFT JOIN {states} AS figures ON figures.addr_code = arrival.addr_code""",
        arrivals=arrivals,
        states=state_metrics,
    )
