"""Read and write CSV in a portable dialect: quotes are doubled and whitespace is preserved."""

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from landfall.errors import UnsafeTargetError
from landfall.operators.checks import require_columns
from landfall.operators.columns import replace_blanks_with_null
from landfall.operators.partitioning import rebalance_for_write
from landfall.schemas import Columns, to_ddl
from landfall.sources import paths

# Multiline CSV files are not splittable across tasks, so keep them small.
ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def build_csv_reader(
    spark: SparkSession, separator: str = ",", line_breaks: bool = False
) -> DataFrameReader:
    """Build a reader for this CSV dialect. With `line_breaks`, quoted values may span lines."""
    return spark.read.format("csv").options(
        sep=separator, multiLine=line_breaks, **_CSV_OPTIONS
    )


def read_csv(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    infer_schema: bool = False,
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV files that share a header, as strings or with a schema inferred from all rows.

    A header mismatch fails the read; use `deliveries` for folders with mixed headers.
    """
    reader = build_csv_reader(spark, separator, line_breaks)
    return reader.load(path, header=True, enforceSchema=False, inferSchema=infer_schema)


def read_written_csv(
    spark: SparkSession, path: str, columns: Columns, separator: str = ",", **options
) -> DataFrame:
    """Read `write_csv` output by column position; fields that fail to parse become null."""
    reader = build_csv_reader(spark, separator, line_breaks=True).schema(
        to_ddl(columns)
    )
    return reader.load(path, lineSep="\n", mode="PERMISSIVE", **options)


def write_csv(
    df: DataFrame,
    target: str,
    mode: str = "errorifexists",
    separator: str = ",",
    header: bool = True,
    split_by: str | None = None,
) -> None:
    """Write a folder of CSV files, optionally partitioned by the `split_by` column.

    Nulls, NaNs and empty strings all become empty fields. `mode` is Spark's save mode. The write
    is rejected if the target overlaps the input or would overwrite anything but previous output.
    """
    _validate_target(df, target, mode, split_by)
    df = replace_blanks_with_null(df)
    if split_by:
        require_columns(df, [split_by], "the table to split")
        writer = rebalance_for_write(df, [split_by]).write.partitionBy(split_by)
    else:
        writer = df.write
    writer.options(maxRecordsPerFile=ROWS_PER_FILE, **_CSV_OPTIONS).csv(
        target, mode=mode, sep=separator, header=header, lineSep="\n"
    )


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the target path equals, contains or is nested under the source path."""
    source_uri, target_uri = (
        _normalize_folder_uri(paths.qualify_path(spark, path))
        for path in (source, target)
    )
    if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
        raise UnsafeTargetError(f"Output {target} overlaps the input {source}")


def _validate_target(
    df: DataFrame, target: str, mode: str, split_by: str | None
) -> None:
    spark = df.sparkSession
    target_uri = _normalize_folder_uri(paths.qualify_path(spark, target))
    if any(
        unquote(_normalize_folder_uri(file)).startswith(target_uri)
        for file in df.inputFiles()
    ):
        raise UnsafeTargetError(f"Output {target} holds files that are being read")
    if mode.lower() == "overwrite":
        output_prefixes = (
            "_SUCCESS",
            "_temporary",
            f"{split_by}=" if split_by else "part-",
        )
        for name in paths.list_names(spark, target):
            if not name.lstrip(".").startswith(output_prefixes):
                raise UnsafeTargetError(
                    f"{target} holds {name}, which is not earlier output"
                )


def _normalize_folder_uri(uri: str) -> str:
    """Normalize `file:/a` and `file:///a/` to one form, with a trailing slash for prefix checks."""
    parts = urlsplit(uri, allow_fragments=False)
    return f"{parts.scheme}://{parts.netloc}{parts.path.rstrip('/')}/"
