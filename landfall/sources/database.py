"""Append to and read from a table in an external SQL database, over JDBC."""

import logging
import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from landfall.errors import ColumnError, LoadError, SettingError
from landfall.operators.columns import replace_nan_with_null
from landfall.schemas import Columns
from landfall.sources.scratch import is_local_session

logger = logging.getLogger(__name__)

BATCH_SIZE = 400
STAGING_ATTEMPTS = 3
JDBC_CONFIG_PREFIX = "spark.landfall.jdbc"

# Maps warehouse types to ANSI SQL types, with a VARCHAR length within database limits.
_ANSI_SQL_TYPES = {
    "string": "VARCHAR(32000)",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
}


@dataclass(frozen=True)
class Database:
    """JDBC settings for a database reachable by all executors. `repr` omits URL and credentials."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8


def get_configured_database(spark: SparkSession, or_trial: bool = False) -> Database:
    """The database named by `spark.landfall.jdbc.url`, `.user` and `.password`.

    With `or_trial`, a local session that names none gets a new in-memory Derby database. That
    one is seen by a single process only, so it cannot serve a cluster.
    """
    settings = {
        name: value
        for name in ("url", "user", "password")
        if (value := spark.conf.get(f"{JDBC_CONFIG_PREFIX}.{name}", None))
    }
    if "url" in settings:
        return Database(settings.pop("url"), settings)
    if not (or_trial and is_local_session(spark)):
        raise SettingError(
            f"Set {JDBC_CONFIG_PREFIX}.url to a database that all executors can reach"
        )
    return Database(f"jdbc:derby:memory:landfall_{uuid.uuid4().hex};create=true")


def create_table(
    spark: SparkSession,
    database: Database,
    table: str,
    columns: Columns,
    generated_id: bool,
) -> None:
    """Create a table using ANSI SQL. With `generated_id`, add an `id` identity column."""
    _validate_table_name(table)
    with _connect(spark, database) as connection:
        column_defs = [
            f"{connection.quoted(name)} {_ANSI_SQL_TYPES[sql_type]}"
            for name, sql_type in columns.items()
        ]
        if generated_id:
            column_defs.insert(
                0, f"{connection.quoted('id')} INTEGER GENERATED ALWAYS AS IDENTITY"
            )
        connection.execute(f"CREATE TABLE {table} ({', '.join(column_defs)})")


def append_rows(
    rows: DataFrame,
    database: Database,
    table: str,
    batch_size: int = BATCH_SIZE,
    optional: Collection[str] = (),
) -> int:
    """Append rows, matching columns by name, and return the row count. NaN is stored as null.

    A missing table is created with an `id` column. An existing table keeps its schema and may omit
    the `optional` columns. Rows without an `id` are assigned one only if the table has an `id`
    column that is not auto-generated.

    Each task commits independently, so a failed job would leave a partial write and a retried task
    could insert duplicates. Tasks therefore write to a staging table, which is copied to the
    target in a single statement once its row count is verified.
    """
    _validate_table_name(table)
    expected_count = rows.count()
    num_partitions = max(1, min(database.connections, expected_count // batch_size))
    rows = replace_nan_with_null(rows).repartition(num_partitions)
    has_ids = "id" in rows.columns
    schema_df = (rows if has_ids else _with_ids(rows, 1, num_partitions)).limit(0)
    schema_df.write.jdbc(
        database.url, table, mode="ignore", properties=dict(database.properties)
    )

    with _connect(rows.sparkSession, database) as connection:
        target_columns = connection.columns(table)
        extra_columns = [
            name for name in rows.columns if name.lower() not in target_columns
        ]
        if unknown_columns := [name for name in extra_columns if name not in optional]:
            raise ColumnError(
                f"Database table {table} has no column {', '.join(unknown_columns)}"
            )
        rows = rows.drop(*extra_columns)
        if (
            not has_ids
            and "id" in target_columns
            and not target_columns["id"].is_generated
        ):
            (max_id,) = connection.numbers(
                f"SELECT MAX({target_columns['id'].name}) FROM {table}"
            )
            rows = _with_ids(rows, max_id + 1, num_partitions)
        for _ in range(STAGING_ATTEMPTS):
            staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
            _insert(rows.limit(0), database, staging_table, batch_size)
            try:
                _insert(rows, database, staging_table, batch_size)
                if connection.numbers(f"SELECT COUNT(*) FROM {staging_table}") == [
                    expected_count
                ]:
                    staging_columns = connection.columns(staging_table)
                    select_exprs = (
                        column.value_for(target_columns[name])
                        for name, column in staging_columns.items()
                    )
                    connection.execute(
                        f"INSERT INTO {table} ({', '.join(target_columns[name].name for name in staging_columns)}) "
                        f"SELECT {', '.join(select_exprs)} FROM {staging_table}"
                    )
                    logger.info(
                        "Appended %d rows to database table %s", expected_count, table
                    )
                    return expected_count
            finally:
                connection.execute(f"DROP TABLE {staging_table}")
    raise LoadError(
        f"Could not stage exactly {expected_count} rows for database table {table}"
    )


def read_rows(spark: SparkSession, database: Database, table: str) -> DataFrame:
    """Read a table written by `append_rows`, using one connection per `id` range partition."""
    _validate_table_name(table)
    with _connect(spark, database) as connection:
        id_column = connection.columns(table)["id"].name
        min_id, max_id = connection.numbers(
            f"SELECT MIN({id_column}), MAX({id_column}) FROM {table}"
        )
    return spark.read.jdbc(
        database.url,
        table,
        column="id",
        lowerBound=min_id,
        upperBound=max_id + 1,
        numPartitions=database.connections,
        properties={"fetchsize": "10000", **database.properties},
    )


def count_values(
    spark: SparkSession, database: Database, table: str, columns: Iterable[str]
) -> tuple[int, int, int]:
    """Query the database for row count, distinct id count and total non-nulls in `columns`."""
    _validate_table_name(table)
    with _connect(spark, database) as connection:
        table_columns = connection.columns(table)
        count_exprs = ", ".join(
            f"COUNT({table_columns[name].name})" for name in columns
        )
        row_count, distinct_id_count, *non_null_counts = connection.numbers(
            f"SELECT COUNT(*), COUNT(DISTINCT {table_columns['id'].name}), {count_exprs} FROM {table}"
        )
    return row_count, distinct_id_count, sum(non_null_counts)


def _with_ids(rows: DataFrame, first_id: int, num_partitions: int) -> DataFrame:
    """Add ids interleaved across evenly sized partitions, to conserve the 32-bit id range."""
    row_index_expr = (
        "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
    )
    offset_expr = f"({row_index_expr}) * {num_partitions} + spark_partition_id()"
    return rows.selectExpr(f"{first_id} + {offset_expr} AS id", "*")


def _validate_table_name(table: str) -> None:
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", table):
        raise ValueError(f"{table!r} is not a plain table name")


def _insert(rows: DataFrame, database: Database, table: str, batch_size: int) -> None:
    properties = {**database.properties, "batchsize": str(batch_size)}
    rows.write.jdbc(database.url, table, mode="append", properties=properties)


class _Column(NamedTuple):
    name: str
    type_name: str
    is_generated: bool

    def value_for(self, target: "_Column") -> str:
        """Return the SQL expression that copies this column into `target`.

        Spark stages strings as CLOB in some databases, which need a cast for non-CLOB targets.
        """
        if self.type_name == "CLOB" and target.type_name != "CLOB":
            return f"CAST({self.name} AS {_ANSI_SQL_TYPES['string']})"
        return self.name


class _Connection:
    """JDBC connection wrapper for statements that Spark's JDBC data source does not support."""

    def __init__(self, connection):
        self._statement = connection.createStatement()
        self._quote = connection.getMetaData().getIdentifierQuoteString().strip()

    def execute(self, statement: str) -> None:
        self._statement.executeUpdate(statement)

    def numbers(self, query: str) -> list[int]:
        """Run a single-row query and return its values as integers, with null as 0."""
        result_set = self._statement.executeQuery(query)
        result_set.next()
        return [
            result_set.getLong(i + 1)
            for i in range(result_set.getMetaData().getColumnCount())
        ]

    def quoted(self, name: str) -> str:
        return f"{self._quote}{name}{self._quote}"

    def columns(self, table: str) -> dict[str, _Column]:
        """Return the table's column metadata, with quoted names, keyed by lowercase name."""
        metadata = self._statement.executeQuery(
            f"SELECT * FROM {table} WHERE 1 = 0"
        ).getMetaData()
        names = {
            i: metadata.getColumnName(i)
            for i in range(1, metadata.getColumnCount() + 1)
        }
        return {
            name.lower(): _Column(
                self.quoted(name),
                metadata.getColumnTypeName(i).upper(),
                metadata.isAutoIncrement(i),
            )
            for i, name in names.items()
        }


@contextmanager
def _connect(spark: SparkSession, database: Database) -> Iterator[_Connection]:
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    try:
        yield _Connection(connection)
    finally:
        connection.close()
