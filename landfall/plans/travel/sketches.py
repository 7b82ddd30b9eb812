"""Approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame

from landfall.functions.sqltext import exprs, sql
from landfall.schemas import Table

ADMISSION_SKETCHES = Table(
    "admission_sketches",
    {
        "port_code": "string",
        "arrival_year": "int",
        "arrivals": "bigint",
        "sketch": "binary",
    },
)

# 2^13 registers take at most 8 kB and give a standard error of about 1.1 percent.
HLL_PRECISION_BITS = 13
_SKETCHES_PER_MERGE = 256


def sketch_admissions(arrivals: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of admission numbers per port and year for `ADMISSION_SKETCHES`.

    Sketches are mergeable, so those from later batches can be appended to that table.
    """
    sketch_expr = f"hll_sketch_agg(admision_num, {HLL_PRECISION_BITS})"
    return (
        arrivals.filter("port_code IS NOT NULL AND admision_num > 0")
        .groupBy("port_code", "arrival_year")
        .agg(*exprs("count(*) AS arrivals", f"{sketch_expr} AS sketch"))
    )


def estimate_distinct_admissions(sketches: DataFrame) -> DataFrame:
    """Estimate distinct admissions per port and year. Rolled-up dimensions are null."""
    return sketches.cube("port_code", "arrival_year").agg(
        *exprs(
            "sum(arrivals) AS arrivals",
            "hll_sketch_estimate(hll_union_agg(sketch)) AS admissions",
        )
    )


def find_frequent_routes(
    arrivals: DataFrame, min_share: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Find the (country, port, state) routes that account for at least `min_share` of arrivals.

    Counts are never underestimated, so there are no false negatives, and are overestimated by at
    most `max_error` of the total. Sketches are merged in two stages, so no task fetches them all.
    """
    # A frequent-items sketch has an error of up to 3.5 / size and a maximum load factor of 0.75.
    max_items_tracked = math.ceil(0.75 * 3.5 / max_error)
    max_routes = math.ceil(1 / (min_share - max_error))
    routes = arrivals.filter(
        "residence_code <> 0 AND port_code IS NOT NULL AND addr_code IS NOT NULL"
    ).selectExpr(
        "concat_ws(':', residence_code, hex(port_code), hex(addr_code)) AS route",
        f"spark_partition_id() DIV {_SKETCHES_PER_MERGE} AS part",
    )
    return sql(
        f"""
        WITH parts AS (
            SELECT count(*) AS total, approx_top_k_accumulate(route, {max_items_tracked}) AS sketch
            FROM {{routes}} GROUP BY part
        ), merged AS (
            -- A single group that, unlike a global aggregate, is absent when there are no routes.
            SELECT sum(total) AS total, approx_top_k_combine(sketch, {max_items_tracked}) AS sketch
            FROM parts GROUP BY total > 0
        )
        SELECT int(split_part(item, ':', 1)) AS residence_code,
               string(unhex(split_part(item, ':', 2))) AS port_code,
               string(unhex(split_part(item, ':', 3))) AS addr_code,
               arrivals, total
        FROM merged
        LATERAL VIEW inline(approx_top_k_estimate(sketch, {max_routes})) AS item, arrivals
        WHERE arrivals >= {min_share}BD * total
        """,
        routes=routes,
    )
