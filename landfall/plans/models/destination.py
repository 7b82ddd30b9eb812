"""Predict an arrival's destination state from its port and country of residence."""

import datetime

from pyspark.sql import DataFrame

from landfall.functions.dates import is_known_date
from landfall.functions.sqltext import exprs, literal, sql
from landfall.operators.snapshots import checkpoint, lookup_side
from landfall.plans.cleaning.labels import (
    OTHER_STATE_CODE,
    labels_in_force,
    with_state_code,
)
from landfall.plans.records.versions import current_records

# Weight of the port-level prior, as a pseudo-count of arrivals per (port, country) pair.
_PORT_PRIOR_WEIGHT = 30


def predict_destination_state(
    arrivals: DataFrame, labels: DataFrame, from_date: datetime.date
) -> DataFrame:
    """Predict the state for records dated on or after `from_date` or without a valid state.

    Earlier records with a valid state form the training set. The prediction is the most frequent
    state for the (port, country) pair, with sparse counts smoothed toward the port's distribution.
    Unseen pairs fall back to the port's most frequent state, and unseen ports to the global one.
    """
    columns = ["port_code", "residence_code", "addr_code", "arrival_date"]
    dated_records = current_records(arrivals, columns).filter(
        is_known_date("arrival_date")
    )
    actual_expr = f"nullif(state_code, {literal(OTHER_STATE_CODE)})"
    records = checkpoint(
        with_state_code(dated_records, lookup_side(labels_in_force(labels))).selectExpr(
            "cicid",
            "port_code",
            "residence_code",
            f"{actual_expr} AS actual_state",
            f"{actual_expr} IS NOT NULL AND arrival_date < {literal(from_date)} AS is_training",
        )
    )
    counts = checkpoint(
        records.filter("is_training")
        .groupBy("port_code", "residence_code", *exprs("actual_state AS state"))
        .count()
    )
    ranked_states = sql(
        "SELECT state FROM {c} GROUP BY state ORDER BY sum(count) DESC, state", c=counts
    )
    fallback_state = next((row.state for row in ranked_states.take(1)), None)

    port_shares = sql(
        """
        SELECT port_code, state, sum(count) / sum(sum(count)) OVER (PARTITION BY port_code) AS share
        FROM {counts} GROUP BY port_code, state
        """,
        counts=counts,
    )
    top_state_by_port = lookup_side(
        port_shares.groupBy("port_code").agg(
            *exprs("max(struct(share, state)) AS usual")
        )
    )
    # A state never observed for a pair can only score highest if it is the port's top state.
    pair_overrides = sql(
        f"""
        SELECT port_code, residence_code, best.state AS pair_state
        FROM (
            SELECT port_code, residence_code,
                   max(struct(count + {_PORT_PRIOR_WEIGHT} * share AS score, state)) AS best
            FROM {{counts}} JOIN {{shares}} USING (port_code, state) GROUP BY ALL
        )
        JOIN {{by_port}} USING (port_code)
        WHERE best.state <> usual.state AND best.score > {_PORT_PRIOR_WEIGHT} * usual.share
        """,
        counts=counts,
        shares=port_shares,
        by_port=top_state_by_port,
    )
    return (
        records.filter("NOT is_training")
        .join(top_state_by_port, "port_code", "left")
        .join(lookup_side(pair_overrides), ["port_code", "residence_code"], "left")
        .selectExpr(
            "cicid",
            "actual_state",
            f"coalesce(pair_state, usual.state, {literal(fallback_state)}) AS predicted_state",
        )
    )
