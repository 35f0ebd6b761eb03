"""Append-only stream history. Each micro-batch is written once, as Parquet partitioned by week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from parcelspec.sinks.datasets import Dataset
from parcelspec.streaming.batches import batch_part_name


def _week_index(day: str, offset_days: int = 0) -> Column:
    """Return the number of whole weeks from the Unix epoch to `day` plus `offset_days`."""
    return F.floor((F.unix_date(day) + offset_days) / 7).cast("int")


def build_week_filter(
    df: DataFrame, day: str, before: int = 0, after: int = 0
) -> Column:
    """Build a partition filter for the weeks overlapping any row's date range `[day - before, day + after]`.

    Collecting the weeks to the driver is safe because their number is bounded by the calendar.
    """
    weeks_df = df.select(
        F.explode(F.sequence(_week_index(day, -before), _week_index(day, after)))
    ).distinct()
    return F.col("week").isin([week for (week,) in weeks_df.collect()])


class WeeklyLog(Dataset):
    """Append-only table of micro-batches, partitioned by a `week` derived from the non-null date column `day`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, day: str
    ) -> None:
        super().__init__(
            spark, path, StructType([*schema, StructField("week", IntegerType())])
        )
        self.day = day

    def append(self, df: DataFrame, batch_id: int) -> None:
        self.append_once(
            df.withColumn("week", _week_index(self.day)), batch_part_name(batch_id)
        )

    def before(self, batch_id: int, week_filter: Column) -> DataFrame:
        """Read the rows written by batches before `batch_id`, pruning partitions with `week_filter`."""
        return (
            self.read([batch_part_name(prior_id) for prior_id in range(batch_id)])
            .filter(week_filter)
            .drop("week")
        )

    def _save(self, df: DataFrame, folder: str) -> None:
        df.hint("rebalance", "week").write.partitionBy("week").parquet(folder)

    def _load(self, folders: list[str]) -> DataFrame:
        # Without this option, Spark expects all partition folders directly under a single root.
        return (
            self.spark.read.schema(self.schema)
            .option("ignoreInvalidPartitionPaths", True)
            .parquet(*folders)
        )
