"""Checkpoint DataFrames to shared storage and collect size metrics in the same pass.

A snapshot survives executor loss and truncates the lineage of iterative jobs. This library only
applies broadcast hints based on a snapshot's measured size.
"""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from landfall.functions.sqltext import exprs, quoted
from landfall.sources.scratch import ensure_checkpoint_dir

BROADCAST_LIMIT_CONF = "spark.landfall.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

_SLOT_BYTES = 8
_BYTES_PER_TASK = 16 * 1024 * 1024


@dataclass(frozen=True)
class Snapshot:
    """A checkpointed DataFrame with its row count, per-column byte sizes and custom metrics."""

    frame: DataFrame
    rows: int
    column_bytes: dict[str, int]
    measures: dict[str, Any]

    def is_small(self, *columns: str) -> bool:
        """Return whether the given columns (all by default) fit within the broadcast limit."""
        conf = self.frame.sparkSession.conf
        limit_bytes = int(
            conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT_BYTES))
        )
        size_bytes = sum(
            self.column_bytes[name] for name in columns or self.column_bytes
        )
        return size_bytes + self.rows * _SLOT_BYTES <= limit_bytes

    def join_side(self, *columns: str) -> DataFrame:
        """Return the given columns (all by default) for use as the right side of a join.

        Small results are broadcast. Large ones are shuffled; because the checkpoint is a plain
        scan, adaptive query execution can still split skewed partitions on the left side.
        """
        df = self.frame.selectExpr(*map(quoted, columns)) if columns else self.frame
        return F.broadcast(df) if self.is_small(*columns) else df


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def create_snapshot(rows: DataFrame, **metric_exprs: str) -> Snapshot:
    """Checkpoint the DataFrame, computing its size and the given aggregates in the same pass.

    Small partitions are coalesced on read, with a target of at least one partition per core.
    """
    fields = rows.schema.fields
    size_exprs = ", ".join(
        f"sum({_bytes(quoted(field.name), field.dataType)})" for field in fields
    )
    observation = Observation()
    observed_df = rows.observe(
        observation,
        *exprs("count(*) AS row_count", f"array({size_exprs}) AS column_bytes"),
        *exprs(*(f"{agg_expr} AS {name}" for name, agg_expr in metric_exprs.items())),
    )
    checkpointed_df = checkpoint(observed_df)
    metrics = observation.get
    column_bytes = [size or 0 for size in metrics["column_bytes"]]
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return Snapshot(
        checkpointed_df.coalesce(
            max(parallelism, sum(column_bytes) // _BYTES_PER_TASK)
        ),
        metrics["row_count"],
        {field.name: size for field, size in zip(fields, column_bytes, strict=True)},
        {name: metrics[name] for name in metric_exprs},
    )


def lookup_side(rows: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and broadcast it if it is small; see `Snapshot.join_side`."""
    return create_snapshot(rows).join_side()


def _bytes(value_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        field_sizes = (
            _bytes(f"{value_expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
        return f"{_SLOT_BYTES} + {' + '.join(field_sizes)}"
    if isinstance(data_type, ArrayType):
        element_size = _bytes("item", data_type.elementType)
        array_size = (
            f"aggregate({value_expr}, 0L, (total, item) -> total + {element_size})"
        )
        return f"{_SLOT_BYTES} + coalesce({array_size}, 0)"
    if isinstance(data_type, StringType | BinaryType):
        return f"{_SLOT_BYTES} + coalesce(octet_length({value_expr}), 0)"
    return str(_SLOT_BYTES)
