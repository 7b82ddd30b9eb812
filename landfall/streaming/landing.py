"""Shared streaming utilities: the landing zone file source and replay-safe micro-batches."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from landfall.plans.cleaning.immigration import clean_immigration
from landfall.schemas import RAW_IMMIGRATION, to_ddl
from landfall.sources.paths import Notes
from landfall.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Landing:
    """An input directory that receives complete files.

    With a trigger `interval` such as "5 minutes", a job polls the directory continuously. Without
    one, the job processes the files currently available and stops.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream.option("recursiveFileLookup", True)
        # By default Spark skips files that are a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader

    def arrivals(self, spark: SparkSession) -> DataFrame:
        """Return a stream of cleaned arrival records from the landing zone's Parquet files."""
        raw_df = (
            self.reader(spark)
            .schema(to_ddl(RAW_IMMIGRATION.columns))
            .parquet(self.folder)
        )
        return clean_immigration(raw_df)


def start_micro_batch_query(
    stream_df: DataFrame,
    warehouse: Warehouse,
    landing: Landing,
    name: str,
    write_batch: Callable[[DataFrame, str], object],
) -> StreamingQuery:
    """Start an update-mode query that calls `write_batch` with each batch and an idempotency key.

    A replayed batch gets the same key, so a load using that key is committed only once. The key
    includes the query ID, so a query with a new checkpoint is never mistaken for a replay.
    """
    checkpoint_dir = f"{warehouse.root}/_streams/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(Notes(warehouse.spark, checkpoint_dir).read("metadata"))[
            "id"
        ]
        write_batch(batch_df, f"{name}/{query_id}/{batch_id}")

    trigger = (
        {"processingTime": landing.interval}
        if landing.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
