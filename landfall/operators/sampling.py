"""Stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.functions.sqltext import identifier_list, quoted, sql
from landfall.operators.snapshots import checkpoint, lookup_side

_SAMPLING_HASH_BITS = 52


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, fraction: float, seed: int
) -> DataFrame:
    """Sample `fraction` of each stratum, rounded up, and add each row's sampling `weight`.

    Each row's unique `key` is hashed with the seed and the lowest hashes are selected, so the
    result is independent of input order. To avoid sorting whole strata, hashes are counted in
    log-scale bands that narrow toward the expected cutoff, and only the band containing the actual
    cutoff is ranked. That band's row count is roughly the square root of the sample size.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    expected_cutoff = int(fraction * 2**_SAMPLING_HASH_BITS)
    hash_expr = f"shiftrightunsigned(xxhash64({int(seed)}L, {quoted(key)}), {64 - _SAMPLING_HASH_BITS})"
    banded_df = (
        checkpoint(df)
        .selectExpr(
            "*",
            f"struct({identifier_list(strata)}) AS stratum",
            f"{hash_expr} - {expected_cutoff} AS ticket",
        )
        .selectExpr("*", "int(signum(ticket) * log2(abs(ticket) + 1)) AS band")
    )

    selected_bands = sql(
        f"""
        WITH bands AS (
            SELECT stratum, band, count(*) AS band_rows,
                   sum(count(*)) OVER (PARTITION BY stratum ORDER BY band) - count(*) AS below,
                   sum(count(*)) OVER (PARTITION BY stratum) AS total
            FROM {{banded}} GROUP BY stratum, band
        )
        SELECT stratum, band, band_rows, drawn - below AS places, total / double(drawn) AS weight
        FROM (SELECT *, bigint(ceil({fraction}BD * total)) AS drawn FROM bands)
        WHERE below < drawn
        """,
        banded=banded_df,
    )
    # Fully selected bands are also partitioned by hash, which spreads their rows across all tasks.
    partition_by = "stratum, band, IF(band_rows <= places, ticket, 0)"
    rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY ticket, {quoted(key)})"
    return (
        banded_df.join(lookup_side(selected_bands), ["stratum", "band"])
        .selectExpr("*", f"{rank_expr} AS rank")
        .filter("rank <= places")
        .selectExpr(*map(quoted, df.columns), "weight")
    )
