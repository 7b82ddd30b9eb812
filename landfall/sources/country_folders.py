"""Temperature data stored as headerless CSV, partitioned into `Country=NAME` folders."""

import re
import uuid
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from landfall.errors import MissingSourceError, UnsafeTargetError
from landfall.functions.numbers import parse_number
from landfall.functions.sqltext import literal
from landfall.functions.text import percent_decode, split_fields
from landfall.operators.checks import require_columns
from landfall.schemas import RAW_TEMPERATURE
from landfall.sources import paths
from landfall.sources.csv_files import (
    read_written_csv,
    require_disjoint_paths,
    write_csv,
)
from landfall.sources.deliveries import read_lines, row_parser_expr
from landfall.sources.readers import Source, read_source

PARTITION_COLUMN = "Country"
FILE_COLUMNS = {
    name: sql_type
    for name, sql_type in RAW_TEMPERATURE.columns.items()
    if name != "country"
}

_SOURCE_MARKER_FILE = "_SUCCESS.source"


def split_by_country(
    spark: SparkSession, source: Source, root: str, mode: str = "errorifexists"
) -> None:
    """Partition the global temperature source by country without modifying any values."""
    require_disjoint_paths(spark, source.path, root)
    string_table = replace(
        RAW_TEMPERATURE, columns=dict.fromkeys(RAW_TEMPERATURE.columns, "string")
    )
    df = read_source(
        spark, source, string_table if source.format == "csv" else RAW_TEMPERATURE
    )
    write_country_folders(df, root, mode)


def split_if_needed(spark: SparkSession, source: Source, root: str) -> None:
    """Partition the source into a new `root`, skipping if its source fingerprint already matches.

    Output is written to a staging folder and renamed on completion, so an interrupted job can be
    rerun without cleanup.
    """
    require_disjoint_paths(spark, source.path, root)
    fingerprint = paths.fingerprint_files(spark, source.path)
    if paths.Notes(spark, root).read(_SOURCE_MARKER_FILE) == fingerprint:
        return
    if paths.exists(spark, root):
        raise UnsafeTargetError(
            f"{root} exists, and is no split of {source.path} as it is now"
        )
    staging_path = f"{root.rstrip('/')}.{uuid.uuid4().hex}.draft"
    split_by_country(spark, source, staging_path)
    paths.Notes(spark, staging_path).create(_SOURCE_MARKER_FILE, fingerprint)
    paths.rename(spark, staging_path, root)


def write_country_folders(temperatures_df: DataFrame, root: str, mode: str) -> None:
    """Write raw temperatures partitioned by country, using the given Spark save `mode`."""
    require_columns(temperatures_df, RAW_TEMPERATURE.columns, "the temperatures")
    output_df = temperatures_df.selectExpr(
        *FILE_COLUMNS, f"country AS {PARTITION_COLUMN}"
    )
    write_csv(output_df, root, mode, header=False, split_by=PARTITION_COLUMN)


def get_country_partition_path(spark: SparkSession, root: str, country: str) -> str:
    """Return the glob-escaped path of a country's partition, however its name is URL-encoded."""
    country_glob = re.sub("[^A-Za-z0-9]+", "*", country)
    for name in paths.list_names(
        spark, root, matching=f"{PARTITION_COLUMN}={country_glob}"
    ):
        if unquote(name) == f"{PARTITION_COLUMN}={country}":
            return f"{root.rstrip('/')}/{paths.escape_glob(name)}"
    raise MissingSourceError(f"{root} has no folder for {country}")


def read_country(spark: SparkSession, source: Source, country: str) -> DataFrame:
    """Read one country's rows from this library's `folders` output or from an external delivery."""
    read_fn = (
        read_country_folders if source.format == "folders" else read_delivered_folders
    )
    return read_fn(spark, source.path, country)


def read_country_folders(
    spark: SparkSession, root: str, country: str | None = None
) -> DataFrame:
    """Read the output of `write_country_folders`. With `country`, scan only that partition."""
    path = root if country is None else get_country_partition_path(spark, root, country)
    string_columns = dict.fromkeys([*FILE_COLUMNS, PARTITION_COLUMN], "string")
    return read_written_csv(spark, path, string_columns, basePath=root).selectExpr(
        *(
            name if sql_type == "string" else f"{_parse_double_expr(name)} AS {name}"
            for name, sql_type in FILE_COLUMNS.items()
        ),
        f"{PARTITION_COLUMN} AS country",
    )


def _parse_double_expr(column: str) -> str:
    return f"IF({column} IN ('Infinity', '-Infinity'), double({column}), {parse_number(column)})"


def read_delivered_folders(
    spark: SparkSession, root: str, country: str | None = None
) -> DataFrame:
    """Read externally written partitions line by line, so an unbalanced quote drops no rows."""
    if country is not None:
        lines_df = read_lines(spark, get_country_partition_path(spark, root, country))
        return parse_temperature_lines(lines_df, literal(country))
    path_suffix_expr = (
        f"substring_index(_metadata.file_path, '/{PARTITION_COLUMN}=', -1)"
    )
    # The path is a URI, so escaped characters in the folder name are double-encoded.
    lines_df = (
        read_lines(spark, root)
        .filter(f"contains(_metadata.file_path, '/{PARTITION_COLUMN}=')")
        .selectExpr("value", f"substring_index({path_suffix_expr}, '/', 1) AS name")
        .selectExpr("value", f"{percent_decode('name')} AS name")
    )
    is_null_partition = "name = '__HIVE_DEFAULT_PARTITION__'"
    return parse_temperature_lines(
        lines_df, f"IF({is_null_partition}, NULL, {percent_decode('name')})"
    )


def parse_temperature_lines(lines_df: DataFrame, country: str) -> DataFrame:
    """Parse each non-empty `value` into six positional fields; `country` is a SQL expression."""
    fields_expr = split_fields("value", RAW_TEMPERATURE.separator)
    return lines_df.filter("value <> ''").selectExpr(
        f"inline(transform(array({fields_expr}), {row_parser_expr(FILE_COLUMNS)}))",
        f"{country} AS country",
    )
