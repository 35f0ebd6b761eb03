"""Joins that keep partitions balanced when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROUTE = "_route"


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose skewed partitions can be split by adaptive query execution (AQE).

    Spark splits a skewed partition only if both inputs come straight from a shuffle and nothing
    downstream relies on the join's partitioning. Joining rows to their own group's statistics breaks
    both conditions, and the hot key then silently lands in one task. Adding a hash of the keys as an
    extra join key leaves the result unchanged, but gives the join a partitioning that no upstream or
    downstream step shares. It also lets the sort compare integers rather than strings with long
    common prefixes.

    Either side may be skewed in an inner join, but only the left side in a left, semi or anti join.
    Spark still broadcasts a side that is small enough.
    """
    for key in on:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(
                f"{key} must have the same type on both sides, or equal values hash differently"
            )
    hash_expr = f"hash({', '.join(on)}) AS {_ROUTE}"
    return (
        left.selectExpr("*", hash_expr)
        .join(right.selectExpr("*", hash_expr), [_ROUTE, *on], how)
        .drop(_ROUTE)
    )


def fan_out_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join with skew on either side, by unioning an inner join with the unmatched left rows.

    Both inputs appear twice in the plan, so stage any that is expensive to compute.
    """
    unmatched = skew_join(left, right.select(*on).distinct(), on, "left_anti")
    return skew_join(left, right, on).unionByName(unmatched, allowMissingColumns=True)


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    date_col: str,
    version_date_col: str,
    output_col: str,
) -> DataFrame:
    """Add the latest version of each row's key dated strictly before `date_col`, as struct `output_col`.

    `versions` must have one row per key and `version_date_col`. The lookup runs over each key's distinct
    dates rather than its rows, so a window holds at most two entries per calendar day. The result is
    then equi-joined back to `df`. The struct is null where no earlier version exists.
    """
    payload = F.struct(*(column for column in versions.columns if column not in on))
    version_rows = versions.select(
        *on,
        F.col(version_date_col).alias(date_col),
        payload.alias(output_col),
        F.lit(False).alias("_asked"),
    )
    lookup_dates = df.select(*on, date_col).distinct().withColumn("_asked", F.lit(True))
    date_window = Window.partitionBy(*on).orderBy(date_col, F.desc("_asked"))
    effective_versions = (
        version_rows.unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn(output_col, F.last(output_col, ignorenulls=True).over(date_window))
        .filter("_asked")
        .drop("_asked")
    )
    return skew_join(df, effective_versions, [*on, date_col], "left")
