"""Compact the small files left in a warehouse table by repeated appends."""

import math

from pyspark.sql import functions as F

from landfall.functions.sqltext import exprs, inline_table, identifier_list
from landfall.operators.snapshots import lookup_side
from landfall.schemas import KEY_BUCKET, Table, key_bucket
from landfall.sources.catalog_table import partition_key_expr, partition_filter_expr
from landfall.sources.load_log import Load
from landfall.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 * 2**20


def compact(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> Load | None:
    """Rewrite partitions whose files average under half the target size, preserving rows and ids.

    Returns None if no partition needs compaction. The new files replace the old ones atomically in
    a single load, so an interrupted run changes nothing. Only one row per rewritten partition is
    collected to the driver.
    """
    partition_cols = table.folder_columns
    fragmented_partitions = (
        warehouse.files(table)
        .groupBy(*partition_cols)
        .agg(*exprs("count(*) AS file_count", "sum(file_size) AS bytes"))
        .filter(f"file_count > ceil(2 * bytes / {target_bytes})")
        .selectExpr(
            f"{partition_key_expr(partition_cols)} AS name", "bytes", *partition_cols
        )
        .collect()
    )
    if not fragmented_partitions:
        return None

    file_ranges, num_files = [], 0
    for partition_key, size_bytes, *_ in fragmented_partitions:
        file_ranges.append(
            (partition_key, num_files, math.ceil(size_bytes / target_bytes))
        )
        num_files += file_ranges[-1][-1]
    ranges_df = warehouse.spark.sql(
        inline_table(file_ranges, ["_folder", "_first_file", "_files"])
    )
    partition_values = [row[2:] for row in fragmented_partitions]
    df = warehouse.read(
        table, where=partition_filter_expr(partition_cols, partition_values)
    )
    if table.bucketed:
        df = df.selectExpr("*", f"{key_bucket(table.key)} AS {KEY_BUCKET}")
    file_id_expr = (
        f"_first_file + pmod(hash({identifier_list(table.stored_columns)}), _files)"
    )
    repartitioned_df = (
        df.selectExpr("*", f"{partition_key_expr(partition_cols)} AS _folder")
        .join(lookup_side(ranges_df), "_folder")
        .repartitionById(num_files, F.expr(file_id_expr))
        .select(*table.stored_columns)
    )
    load = warehouse.publish(
        warehouse.stage_rewrite(table, repartitioned_df, partition_values)
    )
    warehouse.remove_unused(table)
    return load
