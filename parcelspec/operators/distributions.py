"""Exact modes, medians, quartiles and outlier treatment per group.

All of them use a frequency table: each group's distinct values with their counts. Counts are partially
aggregated before the shuffle and partitioned by value, and measures have two decimal places, so a best
seller with billions of shipments reduces to a few thousand rows. Windows run only over frequency tables
and can spill to disk. Spark's `percentile` and `mode` would instead merge one map from every input task
in a single task's memory. Results are joined back to the input rows with `skew_join`.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspec.functions.arithmetic import HIGH_PRECISION_SQL_TYPE
from parcelspec.operators.joins import skew_join
from parcelspec.operators.ranking import first_per_key
from parcelspec.storage.scratch import stage


def count_values(
    df: DataFrame, key_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Build a frequency table with one row per key, `measure` and non-null `value`, and its `frequency`.

    The result is partitioned by key so that downstream windows and aggregation share one shuffle.
    """
    return (
        df.unpivot(list(key_cols), list(measures), "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy(*key_cols, "measure", "value")
        .agg(F.expr("count(*) AS frequency"))
        .repartition(*key_cols)
    )


def with_cumulative_counts(
    counts: DataFrame, group_cols: Sequence[str], weight_expr: str = "frequency"
) -> DataFrame:
    """Add `group_size` and each value's exclusive (`below`) and inclusive (`up_to`) cumulative count.

    `weight_expr` is a SQL expression for each value's count. A weight of 0 excludes the value from its group.
    """
    window_prefix = f"PARTITION BY {', '.join(group_cols)} ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND"
    sum_exprs = (
        f"sum({weight_expr}) OVER ({window_prefix} CURRENT ROW) AS up_to",
        f"sum({weight_expr}) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS group_size",
    )
    return counts.selectExpr("*", *sum_exprs).selectExpr(
        "*", f"up_to - {weight_expr} AS below"
    )


def quartile(number: int, clause: str = "") -> Column:
    """Build an aggregate for quartile 1, 2 or 3 from cumulative counts. `clause` is a FILTER or OVER clause.

    Linear interpolation at position p equals the mean of the sorted values over the interval [p, p + 1],
    so each value is weighted by its overlap with that interval. Positions are scaled by 4 to stay integers.
    """
    position = f"{number} * (group_size - 1)"
    overlap = f"least(4 * up_to, {position} + 4) - greatest(4 * below, {position})"
    weighted_value = (
        f"IF({overlap} > 0, value * CAST({overlap} AS TINYINT) * 0.25, NULL)"
    )
    return F.expr(f"CAST(sum({weighted_value}) {clause} AS {HIGH_PRECISION_SQL_TYPE})")


def iqr_fences(iqr_factor: Decimal) -> dict[str, Column]:
    """Build `low_fence` and `high_fence` from columns `q1` and `q3`, for use with `withColumns`."""
    margin = f"(q3 - q1) * {iqr_factor:f}"
    return {
        "low_fence": F.expr(f"q1 - {margin}"),
        "high_fence": F.expr(f"q3 + {margin}"),
    }


def with_fences(
    cumulative_counts: DataFrame, group_cols: Sequence[str], iqr_factor: Decimal
) -> DataFrame:
    """Add group quartiles, IQR fences and an `outlier` flag to a frequency table with cumulative counts."""
    quartiles = {
        f"q{n}": quartile(n, f"OVER (PARTITION BY {', '.join(group_cols)})")
        for n in (1, 2, 3)
    }
    fences_df = cumulative_counts.withColumns(quartiles).withColumns(
        iqr_fences(iqr_factor)
    )
    return fences_df.withColumn(
        "outlier", F.expr("value < low_fence OR value > high_fence")
    )


def compute_medians(
    df: DataFrame, key_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute each measure's interpolated median per key, ignoring nulls. Keys with only nulls are omitted."""
    median_exprs = (
        quartile(2, f"FILTER (WHERE measure = '{name}')").alias(name)
        for name in measures
    )
    return (
        with_cumulative_counts(
            count_values(df, key_cols, measures), [*key_cols, "measure"]
        )
        .groupBy(*key_cols)
        .agg(*median_exprs)
    )


def fill_with_mode(df: DataFrame, key_cols: Sequence[str], column: str) -> DataFrame:
    """Impute nulls with the key's mode, breaking ties by the smallest value.

    Only rows with a null take part in the join; the rest are not shuffled. Runs eagerly: the input and
    the imputed rows are staged, so each read of the result costs just two scans.
    """
    df = stage(df, "unfilled")
    non_null_df = df.filter(F.isnotnull(column))
    null_df = df.filter(F.isnull(column)).drop(column)
    modes = first_per_key(
        non_null_df.groupBy(*key_cols, column).count(),
        key_cols,
        [F.desc("count"), column],
    ).drop("count")
    return non_null_df.unionByName(
        stage(skew_join(null_df, modes, key_cols, "left"), "filled-gaps")
    )


def _compute_inlier_ranges(
    df: DataFrame, key_cols: Sequence[str], measures: Sequence[str], iqr_factor: Decimal
) -> DataFrame:
    """Compute the minimum, maximum and median inlier per key for each measure that has outliers."""
    group_cols = [*key_cols, "measure"]
    non_constant = with_cumulative_counts(
        count_values(df, key_cols, measures), group_cols
    ).filter("frequency < group_size")
    inlier_counts = with_fences(non_constant, group_cols, iqr_factor).filter(
        "NOT outlier"
    )
    inlier_counts = inlier_counts.selectExpr(
        *group_cols, "value", "frequency", "group_size AS with_outliers"
    )
    inliers = with_cumulative_counts(inlier_counts, group_cols).filter(
        "group_size < with_outliers"
    )
    agg_exprs = []
    for name in measures:
        measure_filter = f"FILTER (WHERE measure = '{name}')"
        agg_exprs += [
            F.expr(f"min(value) {measure_filter} AS _{name}_low"),
            F.expr(f"max(value) {measure_filter} AS _{name}_high"),
            quartile(2, measure_filter).alias(f"_{name}_median"),
        ]
    return inliers.groupBy(*key_cols).agg(*agg_exprs)


def with_replacements(
    df: DataFrame, key_cols: Sequence[str], measures: Sequence[str], iqr_factor: Decimal
) -> DataFrame:
    """Add `<measure>_replacement`: the key's inlier median for outliers, and null otherwise."""
    replacement_exprs = (
        f"IF({name} < _{name}_low OR {name} > _{name}_high, _{name}_median, NULL) AS {name}_replacement"
        for name in measures
    )
    inlier_ranges = _compute_inlier_ranges(df, key_cols, measures, iqr_factor)
    return skew_join(df, inlier_ranges, key_cols, "left").selectExpr(
        *df.columns, *replacement_exprs
    )


def replace_outliers(
    df: DataFrame, key_cols: Sequence[str], measures: Sequence[str], iqr_factor: Decimal
) -> DataFrame:
    """Replace each measure's outliers with the key's inlier median, preserving all rows."""
    measure_exprs = {
        name: f"coalesce({name}_replacement, CAST({name} AS {HIGH_PRECISION_SQL_TYPE})) AS {name}"
        for name in measures
    }
    select_exprs = (measure_exprs.get(name, name) for name in df.columns)
    return with_replacements(df, key_cols, measures, iqr_factor).selectExpr(
        *select_exprs
    )


def bin_center(value: str, width: Decimal) -> Column:
    """Return the centre of a value's histogram bin. Bins are right-closed and centred on multiples of `width`."""
    return F.expr(f"ceil({value} / {width:f} - 0.5) * {width:f}")
