"""Repartitioning helpers that balance rows across tasks despite key skew."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from landfall.functions.sqltext import literal_list, quoted
from landfall.operators.snapshots import checkpoint

MIN_RANGE_ROWS = 65_536

# Keep ranges small: a task that aggregates and writes a range sorts it twice, and a hot key can
# double a range's size.
_RANGES_PER_PARTITION = 4


def rebalance_for_write(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance rows for a partitioned write, evaluating the input only once.

    Small partitions get a single file, and adaptive query execution (AQE) splits large ones
    across tasks.
    """
    return rows.hint("rebalance", *map(quoted, partition_cols))


def assign_range_slices(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows by `order` into similar-sized slices, adding an ascending `slice` ID.

    The boundaries are sampled, so the result is checkpointed to keep them stable across reads.
    """
    partitioned_df = rows.repartitionByRange(*map(quoted, order))
    return checkpoint(partitioned_df.selectExpr("*", "spark_partition_id() AS slice"))


def compute_range_boundaries(rows: DataFrame, key: str) -> list[float]:
    """Return the lower bounds of similar-sized ranges of a numeric key, scanning only that column.

    The number of ranges scales with `spark.sql.shuffle.partitions` and is reduced for small
    inputs. A hot key that spans several ranges appears several times.
    """
    max_ranges = _RANGES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fractions = literal_list(i / max_ranges for i in range(max_ranges))
    row_count, boundaries = rows.selectExpr(
        "count(*)",
        f"percentile_approx(double({quoted(key)}), array({fractions}), {10 * max_ranges})",
    ).first()
    return (
        boundaries[:: math.ceil(max_ranges * MIN_RANGE_ROWS / row_count)]
        if boundaries
        else [0.0]
    )


def repartition_by_boundaries(
    rows: DataFrame, key: str, boundaries: Sequence[float]
) -> DataFrame:
    """Shuffle each key range into its own partition and add the range index as `key_range`.

    Grouping by `key_range` and any other columns needs no further shuffle.
    """
    splits = sorted(set(boundaries))
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol=key, outputCol="key_range"
    )
    bucketed_df = bucketizer.transform(rows).selectExpr(
        "* EXCEPT (key_range)", "int(key_range) AS key_range"
    )
    return bucketed_df.repartitionById(len(splits), "key_range")
