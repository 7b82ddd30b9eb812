"""Access to a directory of raw tables and the cleaned DataFrames that most queries start from."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from landfall import schemas
from landfall.plans.cleaning.airports import clean_airports
from landfall.plans.cleaning.demographics import clean_demographics
from landfall.plans.cleaning.immigration import clean_immigration
from landfall.plans.cleaning.labels import clean_labels
from landfall.plans.cleaning.temperatures import DEFAULT_COUNTRY, clean_temperatures
from landfall.sources.readers import Source


@dataclass(frozen=True)
class Dataset:
    """The raw tables stored as `<folder>/<name>.parquet`. All reads are lazy."""

    spark: SparkSession
    folder: str

    def source(self, table: schemas.RawTable) -> Source:
        return Source(f"{str(self.folder).rstrip('/')}/{table.name}.parquet")

    def raw(self, table: schemas.RawTable) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(table.columns)).parquet(
            self.source(table).path
        )

    def arrivals(self) -> DataFrame:
        return clean_immigration(self.raw(schemas.RAW_IMMIGRATION))

    def updates(self) -> DataFrame:
        """Return the cleaned arrivals from the incremental delivery."""
        return clean_immigration(self.raw(schemas.RAW_IMMIGRATION_UPDATES))

    def demographics(self) -> DataFrame:
        return clean_demographics(self.raw(schemas.RAW_DEMOGRAPHIC))

    def airports(self) -> DataFrame:
        return clean_airports(self.raw(schemas.RAW_AIRPORT))

    def temperatures(self, country: str | None = DEFAULT_COUNTRY) -> DataFrame:
        return clean_temperatures(self.raw(schemas.RAW_TEMPERATURE), country)

    def labels(self) -> DataFrame:
        return clean_labels(self.raw(schemas.LABEL_SHEETS))
