"""Text deliveries archived as a table with one row per line: file_path, line_no and line_text."""

from pyspark.sql import DataFrame

from landfall.functions.sqltext import literal, sql
from landfall.functions.text import percent_decode
from landfall.operators.partitioning import rebalance_for_write
from landfall.schemas import RAW_TEMPERATURE, RawTable
from landfall.sources.country_folders import PARTITION_COLUMN
from landfall.sources.deliveries import Delivery

LINES_PER_FILE = 100_000


def read_archived_delivery(archive_df: DataFrame, table: RawTable) -> Delivery:
    """Read one source's archived files as a `Delivery` without extracting them."""
    lines_df = _filter_source_lines(archive_df, table)
    return Delivery(
        table,
        headers=lines_df.filter("line_no = 1").selectExpr(
            "file_path", "line_text AS header"
        ),
        lines=lines_df.filter("line_no > 1").selectExpr("file_path", "line_text"),
    )


def unpack_delivery(
    archive_df: DataFrame,
    table: RawTable,
    folder: str,
    lines_per_file: int = LINES_PER_FILE,
) -> None:
    """Extract one source's archived files into a new folder.

    Large files are split into chunks that each start with the header, so that no single task
    has to write the whole file.
    """
    lines_df = sql(
        f"""
        WITH lines AS (
            SELECT file_path AS file, line_no DIV {lines_per_file} AS piece, line_no, line_text
            FROM {{lines}}
        ), headers AS (
            SELECT file, explode(collect_set(piece)) AS piece, 1 AS line_no,
                   coalesce(max(IF(line_no = 1, line_text, NULL)), '') AS line_text
            FROM lines GROUP BY file
        )
        SELECT * FROM headers UNION ALL SELECT * FROM lines WHERE line_no > 1
        """,
        lines=_filter_source_lines(archive_df, table),
    )
    sorted_df = lines_df.repartition("file", "piece").sortWithinPartitions(
        "file", "piece", "line_no"
    )
    writer = sorted_df.drop("line_no").write.option("maxRecordsPerFile", 0)
    writer.partitionBy("file", "piece").text(folder)


def unpack_temperatures(archive_df: DataFrame, root: str) -> None:
    """Append the archived, headerless temperature lines to their country partitions."""
    partition_pattern = literal(
        f"^{RAW_TEMPERATURE.dataset}/{PARTITION_COLUMN}=([^/]*)/"
    )
    lines_df = (
        _filter_source_lines(archive_df, RAW_TEMPERATURE)
        .filter(f"file_path RLIKE {partition_pattern}")
        .selectExpr(
            f"regexp_extract(file_path, {partition_pattern}, 1) AS name", "line_text"
        )
        .selectExpr(f"{percent_decode('name')} AS {PARTITION_COLUMN}", "line_text")
    )
    rebalance_for_write(lines_df, [PARTITION_COLUMN]).write.partitionBy(
        PARTITION_COLUMN
    ).mode("append").text(root)


def _filter_source_lines(archive_df: DataFrame, table: RawTable) -> DataFrame:
    return archive_df.filter(f"startswith(file_path, {literal(table.dataset + '/')})")
