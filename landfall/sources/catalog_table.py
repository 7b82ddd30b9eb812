"""Register warehouse tables in the Spark catalog.

Data files are registered as partitions of an external table `<name>_partitions` and exposed through
a view `<name>`. The catalog cannot add and drop partitions in one atomic operation, but it can
alter a view atomically. During a swap, the view filters out first the new partitions and then the
old ones, so readers never see both.
"""

from collections.abc import Collection, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.sqltext import identifier_list, literal, literal_list, quoted
from landfall.schemas import KEY_BUCKET, Table, to_ddl
from landfall.sources.load_log import Partition


class CatalogTable:
    """Manages the catalog view and underlying partitioned table for one warehouse table."""

    def __init__(self, spark: SparkSession, database: str, table: Table):
        self._spark, self._table = spark, table
        self._levels = [*table.folder_columns, "load_id"]
        self._view = f"{quoted(database)}.{quoted(table.name)}"
        self._files = f"{quoted(database)}.{quoted(f'{table.name}_partitions')}"

    def create(self, location: str) -> None:
        bucket_column = {KEY_BUCKET: "int"} if self._table.bucketed else {}
        columns = {**self._table.stored_columns, **bucket_column, "load_id": "string"}
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._files} ({to_ddl(columns)}) USING parquet
                PARTITIONED BY ({identifier_list(self._levels)}) LOCATION {literal(location)}"""
        )
        self._spark.sql(f"CREATE VIEW IF NOT EXISTS {self._view} AS {self._query(())}")

    def drop(self) -> None:
        self._spark.sql(f"DROP VIEW IF EXISTS {self._view}")
        self._spark.sql(f"DROP TABLE IF EXISTS {self._files}")

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self._view)

    def select(self, columns: str, where: str = "true") -> DataFrame:
        """Query the underlying table, which also exposes the partition columns and `load_id`."""
        return self._spark.sql(f"SELECT {columns} FROM {self._files} WHERE {where}")

    def partitions(self) -> set[Partition]:
        rows = self._spark.sql(f"SHOW PARTITIONS {self._files}").collect()
        return {parse_partition(row.partition.split("/")) for row in rows}

    def switch(
        self, added: Collection[Partition], replaced: Collection[Partition]
    ) -> None:
        """Swap the `replaced` partitions for `added`. Safe to retry after any interruption."""
        if replaced:
            self._hide(added)
        if added:
            specs = " ".join(map(self._spec, added))
            self._spark.sql(f"ALTER TABLE {self._files} ADD IF NOT EXISTS {specs}")
        if replaced:
            self._hide(replaced)
            specs = ", ".join(map(self._spec, replaced))
            self._spark.sql(f"ALTER TABLE {self._files} DROP IF EXISTS {specs}")

    def _hide(self, partitions: Collection[Partition]) -> None:
        self._spark.sql(f"ALTER VIEW {self._view} AS {self._query(partitions)}")

    def _query(self, excluded: Collection[Partition]) -> str:
        where = (
            f"WHERE NOT {partition_filter_expr(self._levels, excluded)}"
            if excluded
            else ""
        )
        return f"SELECT {identifier_list(self._table.stored_columns)} FROM {self._files} {where}"

    def _spec(self, partition: Partition) -> str:
        values = zip(self._levels, partition, strict=True)
        return f"PARTITION ({', '.join(f'{name} = {literal(value)}' for name, value in values)})"


def partition_key_expr(columns: Sequence[str]) -> str:
    """Build SQL that concatenates partition column values into a slash-separated key."""
    return f"concat_ws('/', array({', '.join(f'string({quoted(name)})' for name in columns)}))"


def partition_filter_expr(
    columns: Sequence[str], partitions: Iterable[Sequence]
) -> str:
    """Build a SQL predicate that matches rows in any of the given partitions."""
    keys = sorted("/".join(map(str, values)) for values in partitions)
    return (
        f"{partition_key_expr(columns)} IN ({literal_list(keys)})" if keys else "false"
    )


def parse_partition(path_segments: Iterable[str]) -> Partition:
    return tuple(unquote(segment.partition("=")[2]) for segment in path_segments)
