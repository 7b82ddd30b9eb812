"""Parquet warehouse backed by a single database in the Spark catalog.

Every table is partitioned by `load_id`. A load writes its own partitions, commits to the table's
load log and only then registers the partitions in the catalog, atomically. As a result, readers
never see a partial load, appends rewrite no data, and a failed overwrite preserves the old rows.

Overwrites delete no files, so they do not break running queries. A `Warehouse` only deletes
directories that it wrote itself; `unused_folders` lists the rest for a retention job. Each table
supports one writer at a time.
"""

import hashlib
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession

from landfall.errors import ColumnError, UnsafeTargetError
from landfall.functions.sqltext import (
    exprs,
    identifier_list,
    literal,
    literal_list,
    quoted,
)
from landfall.operators.columns import conform_to_schema
from landfall.operators.partitioning import rebalance_for_write
from landfall.schemas import KEY_BUCKET, Table, key_bucket
from landfall.sources import paths
from landfall.sources.catalog_table import CatalogTable, parse_partition
from landfall.sources.load_log import Load, LoadLog, Partition
from landfall.sources.scratch import create_scratch_dir

logger = logging.getLogger(__name__)

WRITE_MODES = ("append", "overwrite")

_LOAD_ID_PATTERN = re.compile(r"(?P<number>[0-9]{6,})-[0-9a-f]{12}")


class Warehouse:
    """Manages the tables stored under `root` and registered in the catalog under `database`."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = paths.qualify_path(spark, root)
        digest = hashlib.sha256(self.root.encode()).hexdigest()
        self.database = database or f"landfall_{digest[:16]}"
        self._tables: dict[str, Table] = {}
        self._logs: dict[str, LoadLog] = {}
        self._written_here: dict[str, set[Partition]] = defaultdict(set)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {literal(self.root)}"
        )
        if database:
            self._require_own_database()

    def create(self, table: Table) -> None:
        """Create the table if it does not exist, preserving any data already in its directory."""
        log = self._logs.get(table.name)
        if log and log.is_intact():
            if not log.refresh():
                return
        else:
            paths.make_folder(self.spark, self.folder(table))
            log = LoadLog(self.spark, f"{self.folder(table)}/_loads")
        self._entry(table).create(self.folder(table))
        if log.latest:
            self._match_catalog(table, log)
        self._tables[table.name] = table
        self._logs[table.name] = log

    def attach(self, tables: Iterable[Table]) -> None:
        """Register the tables that already have a directory in the catalog, skipping the rest."""
        for table in tables:
            if self.has_folder(table):
                self.create(table)

    def drop(self, table: Table) -> None:
        """Drop the table and its rows, then call `remove_unused`. No-op if it does not exist."""
        if not self.exists(table) and not self.has_folder(table):
            return
        log = self._log(table)
        if self.latest_load(table):
            log.record(
                Load(
                    table.name,
                    log.next_number,
                    _generate_load_id(log),
                    rows=0,
                    next_id=log.next_id,
                    replaced=tuple(log.partitions),
                    drops_table=True,
                )
            )
        self._entry(table).drop()
        self.remove_unused(table)
        del self._logs[table.name]

    def exists(self, table: Table) -> bool:
        """Return whether the table exists in the catalog."""
        return self._entry(table).exists()

    def folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def has_folder(self, table: Table) -> bool:
        return bool(paths.list_names(self.spark, self.root, matching=table.name))

    def is_empty(self, table: Table) -> bool:
        return not self._log(table).partitions

    def latest_load(self, table: Table) -> Load | None:
        """Return the latest load, or None if there has been none since the table was created."""
        latest = self._log(table).latest
        return None if latest is None or latest.drops_table else latest

    def completed(self, table: Table, key: str | None) -> Load | None:
        """Return the committed load with this idempotency key, if any."""
        return self._log(table).find(key)

    def version(self, table: Table) -> int:
        """Return the table version, which starts at 0 and increases with every change."""
        return self._log(table).next_number - 1

    def built_from(self, table: Table) -> Mapping[str, int]:
        """Return the upstream table versions most recently recorded by this table's loads."""
        return self._log(table).built_from

    def read(
        self, table: Table, with_id: bool = True, where: str = "true"
    ) -> DataFrame:
        """Read the table's committed rows. `where` may reference its partition columns."""
        self.create(table)
        columns = table.stored_columns if with_id else table.columns
        return self._entry(table).select(identifier_list(columns), where)

    def appended_since(self, table: Table, version: int) -> DataFrame | None:
        """Return rows appended after `version`, or None if any were replaced or dropped since."""
        log = self._log(table)
        if not log.last_replacing <= version < log.next_number:
            return None
        load_ids = {
            part[-1] for part in log.partitions if _parse_load_number(part) > version
        }
        return self.read(
            table, where=f"load_id IN ({literal_list(sorted(load_ids) or [None])})"
        )

    def files(self, table: Table) -> DataFrame:
        """Return the partition columns, `file_path` and `file_size` of each non-empty data file."""
        self.create(table)
        columns = [
            *map(quoted, table.folder_columns),
            "_metadata.file_path",
            "_metadata.file_size",
        ]
        return self._entry(table).select(", ".join(columns)).distinct()

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement, resolving unqualified table names against this warehouse."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(statement)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def write(
        self,
        table: Table,
        df: DataFrame,
        mode: str = "append",
        key: str | None = None,
        arranged: bool = False,
    ) -> Load:
        """Write `df` by column name, unless a load with the same idempotency `key` is committed."""
        existing_load = self.completed(table, key)
        return existing_load or self.publish(self.stage(table, df, mode, key, arranged))

    def stage(
        self,
        table: Table,
        df: DataFrame,
        mode: str = "append",
        key: str | None = None,
        arranged: bool = False,
    ) -> Load:
        """Write a load's files without committing, so that it can be validated before `publish`.

        Missing columns are filled with null; columns not in the table schema raise an error. Rows
        are shuffled only for partitioned tables, since keys usually arrive in bucket order. Set
        `arranged` to skip the shuffle when `df` is already repartitioned for the table's layout.
        """
        if mode not in WRITE_MODES:
            raise ValueError(
                f"mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}"
            )
        if table.generated_id and "id" in df.columns:
            raise ColumnError(f"Table {table.name} generates its own id")
        replaced = self._log(table).partitions if mode == "overwrite" else ()
        df = (
            repartition_for_write(table, df)
            if table.partitioned_by and not arranged
            else df
        )
        return self._write_files(table, df, tuple(replaced), key)

    def stage_rewrite(
        self, table: Table, df: DataFrame, partitions: Collection[tuple]
    ) -> Load:
        """Stage an overwrite of the given partitions, without shuffling. Rows keep their `id`."""
        targets = {tuple(map(str, values)) for values in partitions}
        replaced = [
            part for part in self._log(table).partitions if part[:-1] in targets
        ]
        return self._write_files(table, df, replaced, key=None)

    def publish(self, load: Load) -> Load:
        """Commit a staged load and make it visible to readers."""
        table = self._tables[load.table]
        log = self._log(table)
        # Evict the cached log so that, if either step fails, the next access reloads it.
        del self._logs[table.name]
        log.record(load)
        self._entry(table).switch(load.added, load.replaced)
        self._logs[table.name] = log
        logger.info("Stored %d rows in %s", load.rows, load.table)
        return load

    def remove_unused(self, table: Table) -> None:
        """Delete replaced or dropped partition directories, but only those this instance wrote."""
        owned_partitions = self._written_here[table.name]
        for partition in owned_partitions & self._log(table).replaced:
            segments = map(
                "{}={}".format, [*table.folder_columns, "load_id"], partition
            )
            paths.remove_folder(self.spark, "/".join([self.folder(table), *segments]))
            owned_partitions.remove(partition)

    def unused_folders(self, table: Table) -> list[str]:
        """List the directories of replaced, dropped and failed loads, but not in-progress ones."""
        log = self._log(table)
        partition_columns = [*table.folder_columns, "load_id"]
        pattern = "/".join(f"{name}=*" for name in partition_columns)
        unused = []
        for folder in paths.find(self.spark, self.folder(table), pattern):
            partition = parse_partition(folder.split("/")[-len(partition_columns) :])
            load_number = _parse_load_number(partition)
            if (
                load_number
                and load_number < log.next_number
                and partition not in log.partitions
            ):
                unused.append(folder)
        return unused

    def _require_own_database(self) -> None:
        location = unquote(self.spark.catalog.getDatabase(self.database).locationUri)
        if paths.qualify_path(self.spark, location) != self.root:
            raise UnsafeTargetError(f"Database {self.database} belongs to {location}")

    def _write_files(
        self,
        table: Table,
        df: DataFrame,
        replaced: Iterable[Partition],
        key: str | None,
    ) -> Load:
        df = _to_storage_schema(table, df)
        log = self._log(table)
        load_number = log.next_number
        load_id = _generate_load_id(log)
        first_id = log.next_id

        metric_exprs = ["count(*) AS row_count"]
        if table.folder_columns:
            metric_exprs.append(
                f"collect_set(struct({identifier_list(table.folder_columns)})) AS folders"
            )
        if table.generated_id:
            # Each task assigns IDs from its own range, so they are unique but not consecutive.
            (new_id,) = exprs(
                f"coalesce(id, {first_id} + monotonically_increasing_id())"
            )
            df = df.withColumn("id", new_id)
            metric_exprs.append("max(id) AS last_id")
        observation = Observation()
        df = df.observe(observation, *exprs(*metric_exprs))

        if table.folder_columns:
            writer = df.selectExpr("*", f"{literal(load_id)} AS load_id").write.mode(
                "append"
            )
            writer.partitionBy(*table.folder_columns, "load_id").parquet(
                self.folder(table)
            )
        else:
            df.write.parquet(f"{self.folder(table)}/load_id={load_id}")

        metrics = observation.get
        partition_values = metrics.get("folders", [()]) if metrics["row_count"] else []
        added = {(*map(str, values), load_id) for values in partition_values}
        self._written_here[table.name] |= added
        return Load(
            table.name,
            load_number,
            load_id,
            rows=metrics["row_count"],
            next_id=max(first_id, (metrics.get("last_id") or 0) + 1),
            key=key,
            added=tuple(sorted(added)),
            replaced=tuple(replaced),
        )

    def _match_catalog(self, table: Table, log: LoadLog) -> None:
        """Sync the catalog with loads from other applications or interrupted after being logged."""
        registered = self._entry(table).partitions()
        stale = registered & log.replaced
        partially_published = log.latest.added if stale else ()
        self._entry(table).switch(
            (log.partitions - registered).union(partially_published), stale
        )

    def _log(self, table: Table) -> LoadLog:
        self.create(table)
        return self._logs[table.name]

    def _entry(self, table: Table) -> CatalogTable:
        return CatalogTable(self.spark, self.database, table)


def repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Repartition `df` to limit the number of files written to each table partition."""
    return rebalance_for_write(
        _to_storage_schema(table, df), table.folder_columns
    ).select(*df.columns)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse for a dry run. It lasts until the application exits."""
    return Warehouse(spark, create_scratch_dir(spark))


def _to_storage_schema(table: Table, df: DataFrame) -> DataFrame:
    unknown_columns = [name for name in df.columns if name not in table.stored_columns]
    if unknown_columns:
        raise ColumnError(
            f"Table {table.name} has no column {', '.join(unknown_columns)}"
        )
    df = conform_to_schema(df, table.stored_columns)
    if table.bucketed:
        return df.selectExpr("*", f"{key_bucket(table.key)} AS {KEY_BUCKET}")
    return df


def _generate_load_id(log: LoadLog) -> str:
    """Generate a unique ID per attempt, so a failed attempt's files never end up in a retry."""
    return f"{log.next_number:06d}-{uuid.uuid4().hex[:12]}"


def _parse_load_number(partition: Partition) -> int | None:
    match = _LOAD_ID_PATTERN.fullmatch(partition[-1])
    return int(match["number"]) if match else None
