"""Iterative outlier removal, repeated until all remaining values lie within their IQR fences."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspec.operators.distributions import (
    count_values,
    with_fences,
    with_cumulative_counts,
)
from parcelspec.storage.scratch import stage

# Passes share one shuffle and one sort, so several are chained before the lineage is truncated.
PASSES_PER_JOB = 4


def trim_until_stable(
    df: DataFrame, key_cols: Sequence[str], column: str, iqr_factor: Decimal
) -> DataFrame:
    """Return value counts of `column` per key, with the pass that removed each in `removed_in` (null if kept).

    A key has converged once a pass removes nothing from it, so later jobs process only the few keys
    that are still active. The number of passes is unbounded. Runs eagerly.
    """
    active_df = (
        count_values(df, key_cols, [column])
        .drop("measure")
        .withColumn("removed_in", F.lit(None).cast("int"))
    )
    converged_dfs = []
    pass_number = 0
    while True:
        for _ in range(PASSES_PER_JOB):
            pass_number += 1
            active_df = _run_trim_pass(active_df, key_cols, iqr_factor, pass_number)
        last_removal = F.max("removed_in").over(Window.partitionBy(*key_cols))
        trimmed = stage(
            active_df.withColumn("shrinking", last_removal.eqNullSafe(pass_number)),
            "trimmed",
        )
        converged_dfs.append(trimmed.filter("NOT shrinking").drop("shrinking"))
        active_df = trimmed.filter("shrinking").drop("shrinking")
        if active_df.isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs)


def _run_trim_pass(
    counts: DataFrame, key_cols: Sequence[str], iqr_factor: Decimal, pass_number: int
) -> DataFrame:
    remaining = with_cumulative_counts(
        counts, key_cols, "IF(removed_in IS NULL, frequency, 0)"
    )
    return with_fences(remaining, key_cols, iqr_factor).selectExpr(
        *key_cols,
        "value",
        "frequency",
        f"coalesce(removed_in, IF(outlier, {pass_number}, NULL)) AS removed_in",
    )
