"""Read a raw source into its declared schema, regardless of file format."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from landfall.errors import EmptySourceError, MissingSourceError
from landfall.functions.numbers import parse_number, to_integer
from landfall.functions.sqltext import quoted
from landfall.operators.checks import require_columns, require_non_empty
from landfall.operators.columns import rename_columns
from landfall.schemas import RawTable
from landfall.sources import paths
from landfall.sources.csv_files import read_csv

FORMATS = ("parquet", "csv", "delivery", "folders")

_MIN_BYTES_PER_TASK = 512 * 1024


@dataclass(frozen=True)
class Source:
    """The path and format of a raw source.

    `parquet` and `csv` are files that share one schema. `delivery` is a folder of raw supplier
    CSV files, either with varying headers or, for temperatures, headerless and partitioned by
    country. `folders` is the root of the country-partitioned temperatures written by this library.
    """

    path: str
    format: str = "parquet"

    def __post_init__(self):
        if self.format not in FORMATS:
            raise ValueError(
                f"format must be one of {', '.join(FORMATS)}, not {self.format!r}"
            )


def read_source(spark: SparkSession, source: Source, table: RawTable) -> DataFrame:
    """Read Parquet or CSV by column name; raise if missing, empty or lacking a required column."""
    df = _read_source(spark, source, table)
    df = rename_columns(df, {header: name for name, header in table.headers.items()})
    require_non_empty(df, f"Source {source.path}")
    require_columns(df, table.required, f"source {source.path}")
    return _conform_to_schema(df, table)


def ensure_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few input splits to use the available cores.

    Otherwise, a single gzip file or Parquet row group would be cleaned and written by one task.
    """
    spark = scan_df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_splits = scan_df.rdd.getNumPartitions()
    if 2 * num_splits > num_cores:
        return scan_df
    total_bytes = sum(
        paths.get_size_in_bytes(spark, unquote(file)) for file in scan_df.inputFiles()
    )
    num_partitions = min(num_cores, total_bytes // _MIN_BYTES_PER_TASK)
    return (
        scan_df.repartition(num_partitions)
        if num_partitions >= 2 * max(num_splits, 1)
        else scan_df
    )


def _conform_to_schema(df: DataFrame, table: RawTable) -> DataFrame:
    """Cast to the declared schema; missing columns and invalid numbers become null."""
    source_types = dict(df.dtypes)
    if list(source_types.items()) == list(table.columns.items()):
        return df
    return df.selectExpr(
        *(
            f"{_cast_expr(quoted(name), source_types.get(name), sql_type)} AS {quoted(name)}"
            for name, sql_type in table.columns.items()
        )
    )


def _cast_expr(column: str, source_type: str | None, target_type: str) -> str:
    if source_type is None:
        return f"CAST(NULL AS {target_type})"
    if source_type == "string" and target_type != "string":
        return parse_number(column, target_type)
    if source_type != target_type and target_type in ("int", "bigint"):
        return to_integer(column, target_type)
    return f"CAST({column} AS {target_type})"


def _read_source(spark: SparkSession, source: Source, table: RawTable) -> DataFrame:
    try:
        if source.format == "csv":
            return read_csv(
                spark, source.path, table.separator, line_breaks=table.has_line_breaks
            )
        if source.format == "parquet":
            return spark.read.parquet(source.path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingSourceError(f"Source {source.path} does not exist") from error
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise EmptySourceError(
                f"Source {source.path} holds no data files"
            ) from error
        raise
    raise ValueError(f"{table.name} cannot be read here as {source.format}")
