"""Structured Streaming file readers for the source tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from parcelspec.sources.schemas import SCHEMAS
from parcelspec.sources.tables import conform_to_schema
from parcelspec.storage.files import escape_glob


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader for new files of any age. By default, Spark skips files over a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


@dataclass(frozen=True)
class Inbox:
    """A landing folder where new source rows arrive as Parquet files under `<path>/<table>`.

    Attributes:
        path: Root path of the landing folder.
        files_per_batch: Maximum files per table in each micro-batch. Defaults to all new files.
        state_partitions: Number of state store partitions for aggregations. Defaults to the session's
            shuffle partitions. Every partition commits in every micro-batch, and the first run fixes the count.
    """

    path: str
    files_per_batch: int | None = None
    state_partitions: int | None = None

    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        reader = create_file_stream_reader(spark, self.files_per_batch).schema(
            SCHEMAS[table]
        )
        return conform_to_schema(
            table, reader.parquet(escape_glob(f"{self.path}/{table}"))
        )
