"""Iterative algorithms: weight outlier trimming, box size clustering and grouping orders by shared parcel.

These functions run eagerly and stage their iterations on shared storage.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspec.columns import PARCEL_KEY, DIMENSION_COLS, UNIT_KEY
from parcelspec.functions.text import has_text
from parcelspec.operators.components import connected_components
from parcelspec.operators.joins import skew_join
from parcelspec.operators.proximity import with_cluster
from parcelspec.operators.trimming import trim_until_stable
from parcelspec.storage.scratch import stage


def trim_weight_outliers(records: DataFrame, factor: Decimal) -> DataFrame:
    """Remove weight outliers iteratively until none remain, and return summary statistics per unit."""
    inlier_filter = "FILTER (WHERE removed_in IS NULL)"
    agg_exprs = (
        f"coalesce(sum(frequency) {inlier_filter}, 0) AS kept",
        "sum(IF(removed_in IS NULL, 0, frequency)) AS removed",
        "coalesce(max(removed_in), 0) AS rounds",
        f"min(value) {inlier_filter} AS min_weight",
        f"max(value) {inlier_filter} AS max_weight",
        f"CAST(sum(value * frequency) {inlier_filter} AS DOUBLE) / sum(frequency) {inlier_filter} AS mean_weight",
    )
    return (
        trim_until_stable(records, UNIT_KEY, "weight", factor)
        .groupBy(*UNIT_KEY)
        .agg(*map(F.expr, agg_exprs))
    )


def cluster_box_sizes(records: DataFrame, tolerance: Decimal) -> DataFrame:
    """Cluster each unit's box sizes by single linkage, linking sizes less than `tolerance` apart in every dimension.

    Fixed bins would split a box that measures 11.9 one day and 12.1 the next; clustering does not.
    """
    sizes = records.groupBy(*UNIT_KEY, *DIMENSION_COLS).agg(
        F.count("*").alias("shipments"), F.sum("weight").alias("pounds")
    )
    clusters = (
        with_cluster(stage(sizes, "sizes"), UNIT_KEY, DIMENSION_COLS, tolerance)
        .groupBy(*UNIT_KEY, "cluster")
        .agg(
            F.min(F.struct(*DIMENSION_COLS)).alias("smallest"),
            F.sum("shipments").alias("shipments"),
            *(F.max(dim).alias(dim) for dim in DIMENSION_COLS),
            (F.sum("pounds").cast("double") / F.sum("shipments")).alias("mean_weight"),
        )
    )
    cluster_number = F.row_number().over(
        Window.partitionBy(*UNIT_KEY).orderBy("smallest")
    )
    return clusters.select(
        *UNIT_KEY,
        cluster_number.alias("cluster_no"),
        "shipments",
        *DIMENSION_COLS,
        "mean_weight",
    )


def group_orders_by_shared_parcel(shipping_lines: DataFrame) -> DataFrame:
    """Assign each order that shares a parcel to its connected component of orders linked by shared parcels.

    Tracking numbers without a digit are placeholders, such as `PICKUP`, and are ignored.
    """
    lines = shipping_lines.filter(
        has_text("order_number") & F.col("tracking_number").rlike("[0-9]")
    )
    # Linking each order only to the parcel's minimum order number gives the same components as linking all pairs.
    min_order = F.min("order_number")
    max_order = F.max("order_number")
    parcels = stage(
        lines.groupBy(*PARCEL_KEY).agg(
            min_order.alias("node"), (min_order != max_order).alias("shared")
        ),
        "parcels",
    )
    edges = skew_join(lines, parcels.filter("shared"), PARCEL_KEY).select(
        "order_number", "node"
    )
    components = connected_components(edges)
    order_counts = components.groupBy("component").agg(
        F.count("*").alias("order_count")
    )
    parcel_counts = (
        skew_join(parcels, components, ["node"])
        .groupBy("component")
        .agg(F.count("*").alias("parcel_count"))
    )
    return skew_join(
        components, order_counts.join(parcel_counts, "component"), ["component"]
    ).selectExpr(
        "node AS order_number", "component AS group_id", "order_count", "parcel_count"
    )
