"""Entity resolution and cohort analysis for travellers."""

from pyspark.sql import DataFrame

from landfall.functions.dates import is_known_date, month_index, format_month_index
from landfall.functions.sqltext import exprs, sql
from landfall.operators.components import connected_components
from landfall.operators.snapshots import checkpoint, lookup_side
from landfall.plans.cleaning.immigration import HAS_VALID_ID, fact_column_exprs
from landfall.plans.records.versions import current_records


def link_traveller_records(raw_df: DataFrame) -> DataFrame:
    """Group records into travellers using connected components over admission and file numbers.

    `traveller_id` is the smallest record id in the component. Takes raw records because the
    warehouse does not store the file number.
    """
    records = checkpoint(
        raw_df.filter(HAS_VALID_ID).selectExpr(
            *fact_column_exprs("cicid", "admision_num"), "insnum"
        )
    )
    match_keys = records.selectExpr(
        "cicid",
        """explode(array(IF(admision_num > 0, 'A' || admision_num, NULL),
                         IF(trim(insnum) <> '', 'F' || insnum, NULL))) AS number""",
    ).filter("number IS NOT NULL")
    # Link each record to the smallest id with the same key to avoid generating all pairwise edges.
    shared_keys = (
        match_keys.groupBy("number")
        .agg(*exprs("min(cicid) AS dst", "max(cicid) AS last"))
        .filter("dst < last")
        .drop("last")
    )
    edges = match_keys.join(lookup_side(shared_keys), "number").selectExpr(
        "cicid AS src", "dst"
    )
    components = connected_components(edges).withColumnRenamed("node", "cicid")
    return (
        records.selectExpr("cicid")
        .distinct()
        .join(components, "cicid", "left")
        .selectExpr(
            "cicid",
            "coalesce(first_node, cicid) AS traveller_id",
            "coalesce(node_count, 1) AS records",
        )
    )


def compute_traveller_cohorts(arrivals: DataFrame, links: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of travellers grouped by first arrival month.

    `links` is the output of `link_traveller_records`. Month 0 contains the entire cohort.
    """
    return sql(
        f"""
        WITH visits AS (
            SELECT DISTINCT traveller_id, {month_index("arrival_date")} AS month_no
            FROM {{records}} JOIN {{links}} USING (cicid)
            WHERE {is_known_date("arrival_date")}
        ), cohorts AS (
            SELECT month_no, min(month_no) OVER (PARTITION BY traveller_id) AS first_month_no
            FROM visits
        )
        SELECT {format_month_index("first_month_no")} AS first_month,
               month_no - first_month_no AS months_later,
               count(*) AS travellers,
               count(*) / max(count(*)) OVER (PARTITION BY first_month_no) AS share
        FROM cohorts GROUP BY first_month_no, month_no
        """,
        records=current_records(arrivals, ["arrival_date"]),
        links=links,
    )
