"""Estimate a two-way contingency table when some rows are missing one of the two codes."""

from pyspark.sql import DataFrame

from landfall.functions.sqltext import sql
from landfall.operators.snapshots import checkpoint

_ITERATIONS_PER_CHECKPOINT = 5


def allocate_incomplete_arrivals(
    arrivals: DataFrame, iterations: int = 20
) -> DataFrame:
    """Return observed and estimated arrivals per citizenship and state.

    Uses expectation-maximization (EM): arrivals with a missing state are allocated across their
    citizenship's cells in proportion to the current estimates, and likewise for those with a
    missing citizenship. Arrivals are scanned once; iterations run on the aggregated cells.
    """
    estimates = sql(
        """
        WITH counts AS (
            SELECT citizenship_code, addr_code, count(*) AS observed FROM {arrivals} GROUP BY ALL
        ), margins AS (
            SELECT *,
                   sum(IF(addr_code IS NULL, observed, 0)) OVER (PARTITION BY citizenship_code)
                       AS lacking_state,
                   sum(IF(citizenship_code = 0, observed, 0)) OVER (PARTITION BY addr_code)
                       AS lacking_citizenship
            FROM counts
        )
        SELECT *, double(observed) AS estimate
        FROM margins WHERE citizenship_code <> 0 AND addr_code IS NOT NULL
        """,
        arrivals=arrivals,
    )
    for iteration in range(iterations):
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            estimates = checkpoint(estimates)
        estimates = estimates.selectExpr(
            "* EXCEPT (estimate)",
            """observed
               + lacking_state * estimate / sum(estimate) OVER (PARTITION BY citizenship_code)
               + lacking_citizenship * estimate / sum(estimate) OVER (PARTITION BY addr_code)
               AS estimate""",
        )
    return estimates.selectExpr("citizenship_code", "addr_code", "observed", "estimate")
