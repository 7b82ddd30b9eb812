"""Fault injection helpers that simulate executor loss and application crashes."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from landfall.schemas import Table
from landfall.sources.warehouse import Warehouse


class Stopped(Exception):
    pass


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted them all."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    return df.mapInArrow(fail_first_attempt, df.schema)


def inject_failure_before_commit(warehouse: Warehouse, table: Table) -> None:
    """Patch `publish` to raise after the table's files are written but before the load commits."""
    original_publish = warehouse.publish

    def failing_publish(load):
        if load.table == table.name:
            raise Stopped
        return original_publish(load)

    warehouse.publish = failing_publish


def inject_failure_after_commit(warehouse: Warehouse, table: Table) -> None:
    """Patch `publish` to raise after the table's load commits, so the job never sees it succeed."""
    original_publish = warehouse.publish

    def failing_publish(load):
        original_publish(load)
        if load.table == table.name:
            raise Stopped
        return load

    warehouse.publish = failing_publish
