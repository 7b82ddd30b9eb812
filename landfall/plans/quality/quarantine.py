"""A strict arrivals load that quarantines invalid records instead of repairing them."""

from pyspark.sql import DataFrame, Observation

from landfall.concurrency import run_concurrently
from landfall.errors import LoadError
from landfall.functions.dates import is_known_date
from landfall.functions.sqltext import exprs, literal
from landfall.operators.snapshots import lookup_side
from landfall.plans.cleaning.immigration import clean_immigration, filled_value_expr
from landfall.plans.cleaning.labels import build_label_lookup
from landfall.schemas import IMMIGRATION, PORT_CODE, RAW_IMMIGRATION, Table
from landfall.sources.load_log import Load
from landfall.sources.scratch import create_scratch_dir
from landfall.sources.warehouse import Warehouse

QUARANTINE = Table(
    "immigration_quarantine", {**RAW_IMMIGRATION.columns, "reasons": "string"}
)

_ARRIVAL_DATE_EXPR = filled_value_expr("arrival_date")
_DEPARTURE_DATE_EXPR = filled_value_expr("departure_date")

# The unknown-date sentinel precedes every real departure, so it never counts as a later arrival.
REJECTION_RULES = {
    "no_id": f"{filled_value_expr('cicid')} IS NULL",
    "no_arrival_date": f"NOT {is_known_date(_ARRIVAL_DATE_EXPR)}",
    "departure_before_arrival": f"{is_known_date(_DEPARTURE_DATE_EXPR)} AND {_DEPARTURE_DATE_EXPR} < {_ARRIVAL_DATE_EXPR}",
    "unknown_port": "port_is_listed IS NULL",
}


def with_rejection_reasons(raw_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a `reasons` column listing the rules each raw record fails, or an empty string if valid."""
    ports = build_label_lookup(labels, PORT_CODE, "i94port")
    port_lookup = lookup_side(ports.selectExpr("i94port", "true AS port_is_listed"))
    reason_exprs = ", ".join(
        f"IF({predicate}, {literal(name)}, NULL)"
        for name, predicate in REJECTION_RULES.items()
    )
    return raw_df.join(port_lookup, "i94port", "left").selectExpr(
        *RAW_IMMIGRATION.columns, f"concat_ws(',', {reason_exprs}) AS reasons"
    )


def load_with_quarantine(
    warehouse: Warehouse, raw_df: DataFrame, labels: DataFrame, key: str | None = None
) -> list[Load]:
    """Append valid records to the fact table and invalid ones, uncleaned, to the quarantine table.

    The source is read and validated once, into a scratch directory partitioned by validity.
    Neither load is published unless their row counts add up to the input row count.
    """
    scratch_path = f"{create_scratch_dir(warehouse.spark)}/judged"
    observation = Observation()
    flagged_df = with_rejection_reasons(
        raw_df.observe(observation, *exprs("count(*) AS row_count")), labels
    )
    flagged_df = flagged_df.selectExpr("*", "reasons = '' AS is_sound")
    flagged_df.write.partitionBy("is_sound").parquet(scratch_path)
    materialized_df = warehouse.spark.read.schema(flagged_df.schema).parquet(
        scratch_path
    )
    input_count = observation.get["row_count"]

    def stage_if_needed(table: Table, df: DataFrame) -> Load:
        return warehouse.completed(table, key) or warehouse.stage(table, df, key=key)

    valid_load, quarantine_load = run_concurrently(
        warehouse.spark,
        [
            lambda: stage_if_needed(
                IMMIGRATION, clean_immigration(materialized_df.filter("is_sound"))
            ),
            lambda: stage_if_needed(
                QUARANTINE, materialized_df.filter("NOT is_sound").drop("is_sound")
            ),
        ],
    )
    if valid_load.rows + quarantine_load.rows != input_count:
        raise LoadError(
            f"{valid_load.rows} accepted and {quarantine_load.rows} refused are not {input_count}"
        )
    return [
        warehouse.completed(table, key) or warehouse.publish(load)
        for table, load in ((IMMIGRATION, valid_load), (QUARANTINE, quarantine_load))
    ]
