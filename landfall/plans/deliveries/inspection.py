"""Validate and profile delivered files before they are loaded.

Lines are pre-aggregated to a few counts per file before the join with the headers, so a very
large file is still distributed across tasks and does not skew the join.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.numbers import is_bigint_string, is_decimal_string
from landfall.functions.sqltext import literal, sql
from landfall.operators import profile
from landfall.plans.cleaning.temperatures import clean_temperatures
from landfall.sources.country_folders import read_country
from landfall.sources.deliveries import Delivery
from landfall.sources.readers import Source

logger = logging.getLogger(__name__)

PREVIEW_ORDER = ("date", "city", "latitude", "longitude", "avg", "avg_uncertainty")


def check_files(delivery: Delivery) -> DataFrame:
    """Report each file's validation status and its counts of lines with too few or many fields."""
    required_headers = literal(",".join(delivery.table.required_headers))
    report_df = sql(
        f"""
        WITH widths AS (
            SELECT file_path, size({delivery.fields}) AS width,
                   count_if(line_text <> '') AS line_count
            FROM {{lines}} GROUP BY ALL
        ), files AS (
            SELECT file_path,
                   coalesce(array_join(missing, ','), {required_headers}) AS missing_columns,
                   coalesce(sum(line_count), 0) AS data_lines,
                   sum(IF(width < array_size(names), line_count, 0)) AS short_lines,
                   sum(IF(width > coalesce(array_size(names), 0), line_count, 0)) AS long_lines
            FROM widths FULL JOIN {{columns}} USING (file_path)
            GROUP BY ALL
        )
        SELECT file_path,
               CASE WHEN missing_columns <> '' THEN 'missing_columns'
                    WHEN data_lines = 0 THEN 'empty'
                    ELSE 'ok' END AS status,
               missing_columns, data_lines, short_lines, long_lines
        FROM files
        """,
        lines=delivery.lines,
        columns=delivery.columns(),
    )
    if delivery.unread is None:
        return report_df
    return report_df.union(
        delivery.unread.selectExpr("file_path", "reason", "''", "0", "0", "0")
    )


def infer_types(delivery: Delivery) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values of each column.

    All values are scanned, because a type inferred from the first lines can fail on later ones.
    """
    return sql(
        f"""
        WITH split AS (
            SELECT file_path, size(fields) AS width, fields
            FROM (SELECT file_path, explode(array({delivery.fields})) AS fields FROM {{lines}})
        ), kinds AS (
            SELECT file_path, width, place, count(*) AS n,
                   CASE WHEN NOT {is_decimal_string("value")} THEN 'string'
                        WHEN contains(value, '.') OR NOT {is_bigint_string("value")} THEN 'double'
                        ELSE 'bigint' END AS kind
            FROM split LATERAL VIEW posexplode(fields) AS place, value
            WHERE value <> ''
            GROUP BY ALL
        ), names AS (
            SELECT file_path, size(names) AS width, place, name
            FROM {{columns}} LATERAL VIEW posexplode(names) AS place, name
            WHERE name <> ''
        )
        SELECT {literal(delivery.table.dataset)} AS dataset,
               name AS column_name,
               CASE WHEN every(kind = 'bigint') THEN 'bigint'
                    WHEN every(kind <> 'string') THEN 'double'
                    ELSE 'string' END AS inferred_type,
               coalesce(sum(n), 0) AS value_count,
               sum(IF(kind = 'string', n, 0)) AS non_numeric
        FROM names LEFT JOIN kinds
            ON kinds.file_path = names.file_path AND kinds.place = names.place
           AND kinds.width <= names.width
        GROUP BY name
        """,
        lines=delivery.lines,
        columns=delivery.columns(),
    )


def inspect_country(spark: SparkSession, source: Source, country: str) -> DataFrame:
    """Log the non-null counts of one country's cleaned temperatures and return a preview."""
    df = clean_temperatures(read_country(spark, source, country), country)
    for column, row_count, non_null_count in profile.count_non_nulls(df).take(
        len(df.columns)
    ):
        logger.info(
            "%s, %s: %d of %d rows are filled",
            country,
            column,
            non_null_count,
            row_count,
        )
    return profile.preview(df, PREVIEW_ORDER)
