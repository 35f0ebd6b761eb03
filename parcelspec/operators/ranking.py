"""Ranking, row numbering and pagination without shuffling a whole group or table into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspec.storage.scratch import stage

Order = Sequence[Column | str]

# Pages ending within this many rows use a per-task top-N; deeper pages require a full sort.
SHALLOW_PAGE_ROWS = 1000


def descending(*columns: str) -> list[Column]:
    return [F.desc_nulls_last(column) for column in columns]


def ascending(*columns: str) -> list[Column]:
    return [F.asc_nulls_last(column) for column in columns]


def top_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    For limits up to 1,000, Spark also applies the limit before the shuffle, so each task sends at most
    that many rows per key regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_key(df: DataFrame, key_cols: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row. `order` must break all ties between distinct rows."""
    return top_per_key(df, key_cols, order, 1, "_place").drop("_place")


def number_rows(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Assign global row numbers, starting at 1, using a distributed sort.

    Each sorted partition numbers its own rows and is then offset by the row count of the preceding
    partitions. The sorted table is staged because a second sort could choose different partition
    boundaries. The offsets are broadcast, as they have only one row per shuffle partition.
    """
    id_exprs = {
        "_block": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = stage(df.orderBy(*order).withColumns(id_exprs), "sorted")
    cumulative_count = F.sum("_rows").over(Window.orderBy("_block"))
    offsets = (
        sorted_df.groupBy("_block")
        .agg(F.count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select("_block", (cumulative_count - F.col("_last")).alias("_shift"))
    )
    row_number = F.col("_serial") + F.col("_shift")
    return sorted_df.join(F.broadcast(offsets), "_block").select(
        row_number.alias(output_col), *df.columns
    )


def paginate(
    df: DataFrame,
    order: Order,
    page_size: int | None,
    page: int,
    row_number_col: str = "row_no",
) -> DataFrame:
    """Return the given 1-based page with global row numbers, or all rows if `page_size` is None."""
    if page < 1 or (page_size is not None and page_size < 1):
        raise ValueError("page size and page number start at 1")
    if page_size is None:
        return number_rows(df, order, row_number_col).orderBy(row_number_col)
    page_end = page_size * page
    if page_end <= SHALLOW_PAGE_ROWS:
        row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        numbered = (
            df.orderBy(*order)
            .limit(page_end)
            .select(row_number.alias(row_number_col), "*")
        )
    else:
        numbered = number_rows(df, order, row_number_col)
    return numbered.filter(
        F.col(row_number_col).between(page_end - page_size + 1, page_end)
    ).orderBy(row_number_col)


def ntile_bucket(row_number_col: str, row_count: int, num_buckets: int) -> Column:
    """Assign numbered rows to consecutive 1-based buckets. Sizes differ by at most one, larger buckets first."""
    bucket_size, remainder = divmod(row_count, num_buckets)
    row_index = F.col(row_number_col) - 1
    return (
        F.greatest(
            F.floor(row_index / (bucket_size + 1)),
            F.floor((row_index - remainder) / bucket_size),
        )
        + 1
    ).cast("int")
