"""Ordered per-key operations that avoid processing all rows of a hot key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from parcelspec.functions.arithmetic import AMOUNT_SQL_TYPE
from parcelspec.operators.joins import skew_join
from parcelspec.operators.ranking import descending, number_rows
from parcelspec.storage.scratch import stage

# Sorted rows are split into segments of this size, and no window spans more than one segment.
MAX_WINDOW_ROWS = 10_000
# Each key's rows are hashed into this many buckets, each with its own running total.
NUM_BUCKETS = 4096


def backfill(
    df: DataFrame,
    key_cols: Sequence[str],
    rank_by: Sequence[str],
    fill_cols: Sequence[str],
    rank_col: str,
    longest: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Number each key's rows from 1 in `rank_col`, and fill nulls in `fill_cols` with the next non-null value.

    Rows are ordered by `rank_by` descending, nulls last. Keys must not be null.
    """
    # Using the source partition as the final sort key spreads even duplicate rows across partitions.
    with_origin = df.withColumn("_origin", F.spark_partition_id())
    numbered = number_rows(
        with_origin, [*key_cols, *descending(*rank_by), "_origin"], "_place"
    )
    segmented = numbered.selectExpr(*df.columns, f"_place DIV {longest} AS _stretch")
    filled = stage(
        _backfill_within_windows(
            segmented, [*key_cols, "_stretch"], rank_by, fill_cols, rank_col
        ),
        "stretches",
    )
    return _merge_segments(filled, key_cols, fill_cols, rank_col)


def allocate_pro_rata(
    df: DataFrame,
    key_cols: Sequence[str],
    amount_col: str,
    share_col: str,
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Allocate each key's amount to its rows by share, in whole cents that sum exactly to the amount.

    Each row receives its increment to the rounded running total, which is less than a cent from its exact
    allocation. A key's shares must sum to 1, and its rows must be unique on their non-double columns.

    `size` optionally names a column holding the key's row count, which is dropped. It is only an optimization:
    single-row keys skip the shuffle, and only keys too large for one window are totalled by bucket.
    """
    columns = [column for column in df.columns if column != size]
    identity_cols = [
        column
        for column in columns
        if df.schema[column].dataType.typeName() != "double"
    ]
    decimal_type = "DECIMAL(34, 18)"
    raw_amount = f"{share_col} * {amount_col}"
    # Keep whole-cent allocations exact, or floating-point error could shift them by a full cent.
    snapped_amount = f"IF(abs({raw_amount} - round({raw_amount}, 2)) <= 1e-13 * abs({raw_amount}), round({raw_amount}, 2), {raw_amount})"
    df = stage(df, "shares").withColumn(
        "_lot", F.pmod(F.xxhash64(*identity_cols), F.lit(NUM_BUCKETS))
    )
    unrounded = df.withColumn(
        "_due", F.expr(f"CAST({snapped_amount} AS {decimal_type})")
    )

    def round_allocations(
        allocations: DataFrame,
        window: WindowSpec,
        offset: Column,
        is_last_bucket: Column,
    ) -> DataFrame:
        running_total = (
            F.sum("_due")
            .over(window.rowsBetween(Window.unboundedPreceding, 0))
            .cast(decimal_type)
        )
        window_exprs = {
            "_total": offset + running_total,
            "_last": is_last_bucket & F.isnull(F.lead("_lot").over(window)),
        }
        increment_expr = f"CAST(IF(_last, {amount_col}, round(_total, 2)) - round(_total - _due, 2) AS {AMOUNT_SQL_TYPE}) AS {output_col}"
        return allocations.withColumns(window_exprs).selectExpr(
            *columns, increment_expr
        )

    def allocate_by_bucket(allocations: DataFrame) -> DataFrame:
        buckets = allocations.groupBy(*key_cols, "_lot").agg(
            F.sum("_due").alias("_due")
        )
        bucket_window = Window.partitionBy(*key_cols).orderBy("_lot")
        offset = (
            F.sum("_due")
            .over(bucket_window.rowsBetween(Window.unboundedPreceding, -1))
            .cast(decimal_type)
            .alias("_before")
        )
        buckets = buckets.select(
            *key_cols, "_lot", offset, F.lead("_lot").over(bucket_window).alias("_next")
        )
        row_window = Window.partitionBy(*key_cols, "_lot").orderBy(*identity_cols)
        return round_allocations(
            allocations.join(buckets, [*key_cols, "_lot"]),
            row_window,
            F.zeroifnull("_before"),
            F.isnull("_next"),
        )

    if size is None:
        return allocate_by_bucket(unrounded)
    singletons = df.filter(F.col(size) == 1).selectExpr(
        *columns, f"CAST({amount_col} AS {AMOUNT_SQL_TYPE}) AS {output_col}"
    )
    key_window = Window.partitionBy(*key_cols).orderBy("_lot", *identity_cols)
    small_groups = round_allocations(
        unrounded.filter(F.col(size).between(2, MAX_WINDOW_ROWS)),
        key_window,
        F.lit(0),
        F.lit(True),
    )
    return singletons.unionByName(small_groups).unionByName(
        allocate_by_bucket(unrounded.filter(F.col(size) > MAX_WINDOW_ROWS))
    )


def _backfill_within_windows(
    df: DataFrame,
    key_cols: Sequence[str],
    rank_by: Sequence[str],
    fill_cols: Sequence[str],
    rank_col: str,
) -> DataFrame:
    # A preceding frame over the reversed order takes one pass; a following frame is rescanned for each row.
    ascending_window = Window.partitionBy(*key_cols).orderBy(*rank_by)
    running_window = ascending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ascending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fill_exprs = {
        column: F.last(column, ignorenulls=True).over(running_window)
        for column in fill_cols
    }
    return df.withColumns(
        {
            **fill_exprs,
            rank_col: F.count("*").over(full_window)
            - F.count("*").over(running_window)
            + 1,
        }
    )


def _merge_segments(
    filled: DataFrame, key_cols: Sequence[str], fill_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Propagate row numbers and fill values across segments, taking values from each backfilled segment's first row."""
    segment_cols = [*key_cols, "_stretch"]
    first_values = (
        F.expr(f"max({column}) FILTER (WHERE {rank_col} = 1) AS {column}")
        for column in fill_cols
    )
    preceding_window, following_window = (
        Window.partitionBy(*key_cols)
        .orderBy(direction("_stretch"))
        .rowsBetween(Window.unboundedPreceding, -1)
        for direction in (F.asc, F.desc)
    )
    carryover = (
        filled.groupBy(*segment_cols)
        .agg(F.count("*").alias("_rows"), *first_values)
        .select(
            *segment_cols,
            F.zeroifnull(F.sum("_rows").over(preceding_window)).alias("_above"),
            *(
                F.last(column, ignorenulls=True)
                .over(following_window)
                .alias(f"_next_{column}")
                for column in fill_cols
            ),
        )
    )
    # Most keys fit in one segment and need no adjustment, so the right side of the join is small.
    carryover = carryover.filter(
        " OR ".join(
            ["_above > 0", *(f"_next_{column} IS NOT NULL" for column in fill_cols)]
        )
    )
    merge_exprs = {
        column: F.coalesce(column, f"_next_{column}") for column in fill_cols
    }
    merge_exprs[rank_col] = F.col(rank_col) + F.zeroifnull("_above")
    joined = skew_join(filled, carryover, segment_cols, "left")
    return joined.withColumns(merge_exprs).select(*filled.columns).drop("_stretch")
