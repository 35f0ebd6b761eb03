"""Approximate aggregations using mergeable sketches: single pass, bounded memory per group and minimal shuffle."""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspec.columns import MEASURE_COLS, DIMENSION_COLS, UNIT_KEY
from parcelspec.functions.arithmetic import AMOUNT
from parcelspec.functions.dates import week_start
from parcelspec.functions.text import has_text
from parcelspec.operators.distributions import iqr_fences

# A quartile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Distinct counts are exact up to 2 ** 14 values and have a standard error of 0.8% beyond.
DISTINCT_SKETCH_BITS = 14

# Sketches are pre-aggregated in this many buckets, so no single task merges the sketches of all input tasks.
NUM_BUCKETS = 256


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", F.spark_partition_id() % NUM_BUCKETS)


def approx_quartiles(records: DataFrame, factor: Decimal) -> DataFrame:
    """Compute approximate quartiles and their IQR fences per unit and measure."""
    quartiles = records.groupBy(*UNIT_KEY).agg(
        F.count("*").alias("shipments"),
        *(
            F.percentile_approx(
                F.col(name).cast("double"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY
            ).alias(name)
            for name in MEASURE_COLS
        ),
    )
    stack_args = ", ".join(
        f"'{name}', shipments, {name}[0], {name}[1], {name}[2]" for name in MEASURE_COLS
    )
    unpivot_expr = (
        f"stack({len(MEASURE_COLS)}, {stack_args}) AS (measure, shipments, q1, q2, q3)"
    )
    return quartiles.selectExpr(*UNIT_KEY, unpivot_expr).withColumns(iqr_fences(factor))


def approx_distinct_counts_by_week(shipping_lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct SKUs, orders and parcels per order week, plus a grand total with a null week.

    The total merges the weekly sketches instead of rescanning the table. A theta sketch keeps the
    smallest hashes of its values, so estimates are unaffected by row order or duplicates.
    """
    source_cols = {
        "sku_count": "sku",
        "order_count": "order_number",
        "parcel_count": "tracking_number",
    }
    sketch_aggs = [F.count("*").alias("line_count")] + [
        F.theta_sketch_agg(
            F.when(has_text(column), F.col(column)), DISTINCT_SKETCH_BITS
        ).alias(name)
        for name, column in source_cols.items()
    ]
    merge_aggs = [F.sum("line_count").alias("line_count")] + [
        F.theta_sketch_estimate(F.theta_union_agg(name, DISTINCT_SKETCH_BITS)).alias(
            name
        )
        for name in source_cols
    ]
    bucket_sketches = (
        _with_bucket(
            shipping_lines.filter("order_date IS NOT NULL").select(
                "order_date", *source_cols.values()
            )
        )
        .groupBy(week_start("order_date").alias("week_start"), "lane")
        .agg(*sketch_aggs)
    )
    # Add empty sketches so the grand total row exists even when the input is empty.
    empty_sketches = shipping_lines.limit(0).agg(F.lit(None).cast("date"), *sketch_aggs)
    rollup_sketches = bucket_sketches.withColumn(
        "week_start", F.explode(F.array("week_start", F.lit(None)))
    ).drop("lane")
    return rollup_sketches.union(empty_sketches).groupBy("week_start").agg(*merge_aggs)


def approx_frequent_sizes(boxes: DataFrame, min_share: float) -> DataFrame:
    """Return every size that accounts for at least `min_share` of the boxes, and none below half that share.

    Each bucket computes its top-k sizes with a frequent-items sketch. The error from miscounted or omitted
    sizes is under a fifth of `min_share`, so a threshold of 0.75 * `min_share` satisfies both guarantees.
    """
    top_k = ceil(10 / min_share)
    bucket_top_sizes = (
        _with_bucket(boxes.select(F.concat_ws("x", *DIMENSION_COLS).alias("size")))
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k(size, {top_k}, {4 * top_k}) AS leaders"),
            F.count("*").alias("boxes"),
        )
    )
    candidates = bucket_top_sizes.selectExpr(
        "flatten(collect_list(leaders)) AS leaders", "sum(boxes) AS total_boxes"
    )
    dimensions = F.split("size", "x")
    return (
        candidates.selectExpr("inline(leaders) AS (size, boxes)", "total_boxes")
        .groupBy("size", "total_boxes")
        .agg(F.sum("boxes").alias("boxes"))
        .filter(F.col("boxes") >= F.col("total_boxes") * (0.75 * min_share))
        .select(
            *(
                dimensions[i].cast(AMOUNT).alias(dim)
                for i, dim in enumerate(DIMENSION_COLS)
            ),
            "boxes",
            "total_boxes",
        )
    )
