"""Join group aggregates back to their rows, using salting to handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.functions.sqltext import exprs


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: str,
    having: str = "true",
    spread_by: str = "doc_id",
) -> DataFrame:
    """Add `group_size` and `aggregates` to each row, keeping only groups that satisfy `having`.

    Unlike a window function, this does not shuffle a whole group into one task. Rows are salted by
    `spread_by` and pre-aggregated, and each group's aggregates are replicated only to the salts
    that occur in it. The input is read twice, and the keys must not be null.
    """
    salt_expr = f"pmod(hash({spread_by}), {get_shuffle_partitions(df)}) AS salt"
    salted_df = df.selectExpr("*", salt_expr)
    aggregates_df = (
        salted_df.groupBy(*keys)
        .agg(
            *exprs("count(*) AS group_size", *aggregates, "collect_set(salt) AS salts")
        )
        .filter(having)
        .selectExpr("* EXCEPT (salts)", "explode(salts) AS salt")
    )
    return salted_df.join(aggregates_df, [*keys, "salt"]).drop("salt")
