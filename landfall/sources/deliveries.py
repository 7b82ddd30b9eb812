"""Read delivered CSV files whose headers vary from file to file.

Spark's CSV reader applies one column order to all files in a folder. This module reads the files
as text, which keeps large files splittable, and joins each line to its own file's header.
Multiline records are not supported.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from landfall.errors import MissingSourceError
from landfall.functions.numbers import parse_number
from landfall.functions.sqltext import inline_table, literal, literal_list, quoted, sql
from landfall.functions.text import split_fields
from landfall.operators.snapshots import Snapshot, lookup_side, create_snapshot
from landfall.schemas import Columns, RawTable
from landfall.sources import paths

# Matches success markers, checksum files and `_name=value` paths, which Spark does read.
_IGNORABLE_PATH_PATTERN = re.compile(r".*/(_SUCCESS|\.[^/]*\.crc|_[^/]*=[^/]*)")


@dataclass(frozen=True)
class Delivery:
    """The files of one source: `headers` (file_path, header) and `lines` (file_path, line_text).

    `unread` (file_path, reason) lists the files that produced no lines.
    """

    table: RawTable
    headers: DataFrame
    lines: DataFrame
    unread: DataFrame | None = None

    @property
    def fields(self) -> str:
        """SQL expression that splits `line_text` into fields."""
        return split_fields("line_text", self.table.separator)

    def columns(self) -> DataFrame:
        """Return each file's ordered column `names` and its `missing` required columns."""
        names_expr = split_fields("coalesce(header, '')", self.table.separator)
        names_df = self.headers.selectExpr(
            "file_path", "header", f"{names_expr} AS names"
        )
        required_expr = f"array({literal_list(self.table.required_headers)})"
        return names_df.selectExpr(
            "*", f"array_except({required_expr}, names) AS missing"
        )

    def rows(self) -> DataFrame:
        """Parse the valid lines into the source's declared schema."""
        parser_expr = row_parser_expr(
            self.table.columns, lambda index: f"places[{index}]"
        )
        valid_fields_expr = (
            f"filter(array({self.fields}), fields -> size(fields) <= width)"
        )
        return self._bound_lines.selectExpr(
            f"inline(transform({valid_fields_expr}, {parser_expr}))"
        )

    def rejects(self) -> DataFrame:
        """Return unread files, files missing required columns and lines with too many fields."""
        invalid_files_df = (
            self.columns()
            .filter("size(missing) > 0")
            .selectExpr(
                "file_path",
                "'missing_columns: ' || array_join(missing, ',') AS reason",
                "header AS line_text",
            )
        )
        # Prefilter on the separator count to avoid splitting most lines a second time.
        without_separators = f"replace(line_text, {literal(self.table.separator)}, '')"
        may_exceed_width = (
            f"octet_length(line_text) - octet_length({without_separators}) >= width"
        )
        invalid_lines_df = self._bound_lines.filter(
            f"{may_exceed_width} AND size({self.fields}) > width"
        )
        rejects_df = invalid_files_df.union(
            invalid_lines_df.selectExpr("file_path", "'too_many_fields'", "line_text")
        )
        if self.unread is None:
            return rejects_df
        return rejects_df.unionByName(self.unread, allowMissingColumns=True)

    @cached_property
    def _bound_lines(self) -> DataFrame:
        """Non-empty lines of valid files, joined to their file's declared column positions."""
        position_exprs = ", ".join(
            f"CAST(array_position(names, {literal(self.table.header(name))}) AS int) - 1"
            for name in self.table.columns
        )
        file_layouts_df = (
            self.columns()
            .filter("size(missing) = 0")
            .selectExpr(
                "file_path",
                "size(names) AS width",
                f"array({position_exprs}) AS places",
            )
        )
        return self.lines.filter("line_text <> ''").join(
            lookup_side(file_layouts_df), "file_path"
        )


def row_parser_expr(columns: Columns, position_fn: Callable[[int], str] = str) -> str:
    """Build a SQL lambda that parses a line's fields into a struct of typed columns.

    `position_fn` maps a column's index to the SQL expression for its field position.

    Use it as `inline(transform(array(fields), lambda))`. With a plain projection, a downstream
    filter would be rewritten to split the line repeatedly, and the generated method would be too
    large for the JVM to compile.
    """
    column_exprs = []
    for index, (name, sql_type) in enumerate(columns.items()):
        field_expr = f"nullif(get(fields, {position_fn(index)}), '')"
        value_expr = (
            field_expr if sql_type == "string" else parse_number(field_expr, sql_type)
        )
        column_exprs.append(f"{value_expr} AS {quoted(name)}")
    return f"fields -> struct({', '.join(column_exprs)})"


def load_text_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Recursively load the lines under a folder as `value`, with Spark's file `_metadata`.

    Lines end with LF or CRLF. Carriage returns within a line are kept as data.
    """
    lines_df = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    return lines_df.selectExpr(
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS value",
        "_metadata",
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-read the lines under a folder; see `load_text_lines`."""
    try:
        return load_text_lines(spark.read, folder)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingSourceError(f"Folder {folder} does not exist") from error
        raise


def read_delivery(spark: SparkSession, folder: str, table: RawTable) -> Delivery:
    """Read a folder as a `Delivery`. A first line is a header only if it has a required column."""
    lines_df = read_lines(spark, folder).selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "value AS line_text"
    )
    is_header_candidate = " OR ".join(
        f"contains(line_text, {literal(name)})" for name in table.required_headers
    )
    # Only header candidates keep their text, so roughly one row per file is shuffled.
    # A file's first line is the first row read from its split at offset 0.
    headers = create_snapshot(
        sql(
            f"""
            WITH marked AS (
                SELECT file_path,
                       IF({is_header_candidate}, line_text, NULL) AS header,
                       IF(file_block_start = 0, monotonically_increasing_id(), NULL) AS position
                FROM {{lines}}
            ), candidates AS (
                SELECT file_path, header, min(position) AS position, count(header) AS copies
                FROM marked GROUP BY file_path, header
            )
            SELECT file_path, min_by(header, position) AS header, min_by(copies, position) AS copies
            FROM candidates GROUP BY file_path
            """,
            lines=lines_df,
        )
    )
    # Text files have no line numbers, so headers are filtered out by value. Later lines that
    # are identical to the header count as data and are added back.
    data_lines_df = (
        lines_df.join(headers.join_side("file_path", "header"), "file_path")
        .filter("line_text IS DISTINCT FROM header")
        .selectExpr("file_path", "line_text")
    )
    repeated_headers_df = headers.frame.filter("copies > 1").selectExpr(
        "file_path", "header AS line_text", "explode(sequence(2, copies)) AS copy"
    )
    return Delivery(
        table,
        headers.frame.drop("copies"),
        data_lines_df.union(repeated_headers_df.drop("copy")),
        _find_skipped_files(folder, lines_df.inputFiles(), headers),
    )


def _find_skipped_files(
    folder: str, input_files: list[str], headers: Snapshot
) -> DataFrame | None:
    """Find the files that Spark skips because they are hidden or empty."""
    spark = headers.frame.sparkSession
    hidden_uris = (
        uri
        for uri in paths.list_hidden_paths(spark, folder)
        if not _IGNORABLE_PATH_PATTERN.fullmatch(uri)
    )
    candidates = [(uri, "hidden_name") for uri in hidden_uris]
    if len(input_files) > headers.rows:
        candidates += [(uri, "empty_file") for uri in input_files]
    if not candidates:
        return None
    normalized_candidates = [
        (uri.replace(":///", ":/", 1), reason) for uri, reason in candidates
    ]
    candidates_df = spark.sql(
        inline_table(normalized_candidates, ["file_path", "reason"])
    )
    return candidates_df.join(headers.frame, "file_path", "left_anti")
