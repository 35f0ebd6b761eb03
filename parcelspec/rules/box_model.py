"""Predict each unit's weight and dimensions from its most frequently used box type."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspec.columns import DIMENSION_COLS, UNIT_KEY
from parcelspec.functions.arithmetic import round_half_even
from parcelspec.functions.boxes import box_bin, girth
from parcelspec.operators.ranking import first_per_key


def aggregate_box_types(
    shipments: DataFrame, tolerance: Decimal, key_cols: Sequence[str] = UNIT_KEY
) -> DataFrame:
    """Group shipments into box types by binned dimensions. Uses a single aggregation, so it supports streaming.

    Each type gets the mean weight and the maximum of each dimension, so that all its shipments fit.
    """
    # Avoid double rounding: `avg` rounds its result, so rounding again can miss the exact mean's nearest hundredth.
    mean_weight = F.sum("weight") / F.count("*")
    return (
        shipments.groupBy(*key_cols, box_bin(tolerance).alias("box_bin"))
        .agg(
            F.count("*").alias("shipments"),
            mean_weight.alias("weight"),
            *(F.max(dim).alias(dim) for dim in DIMENSION_COLS),
        )
        .withColumn("girth", girth())
    )


def most_frequent_first() -> list[Column]:
    """Return the sort order for box types: most frequent first, with ties broken by larger girth, then bin."""
    return [F.desc("shipments"), F.desc("girth"), F.asc("box_bin")]


def select_modal_types(
    box_types: DataFrame, key_cols: Sequence[str] = UNIT_KEY
) -> DataFrame:
    return first_per_key(box_types, key_cols, most_frequent_first())


def round_for_publishing(box_types: DataFrame) -> DataFrame:
    """Round dimensions to whole inches and weights to hundredths of a pound."""
    rounded_cols = {
        "weight": round_half_even("weight"),
        **{dim: round_half_even(dim, 0) for dim in DIMENSION_COLS},
    }
    return box_types.withColumns(rounded_cols).drop("girth")


def modal_boxes(
    shipments: DataFrame, tolerance: Decimal, key_cols: Sequence[str] = UNIT_KEY
) -> DataFrame:
    """Return the predicted weight and dimensions for each unit."""
    return round_for_publishing(
        select_modal_types(
            aggregate_box_types(shipments, tolerance, key_cols), key_cols
        )
    )


def sweep_tolerances(shipments: DataFrame, tolerances: Sequence[int]) -> DataFrame:
    """Measure the modal box types' shipment coverage per tolerance, for both raw and normalized UOM codes."""
    size_counts = shipments.groupBy(*UNIT_KEY, "uom_norm", *DIMENSION_COLS).count()
    variants = size_counts.selectExpr(
        "*", "stack(2, 'raw', uom_code, 'normalised', uom_norm) AS (unit_key, uom)"
    )
    variants = variants.withColumn(
        "box_tolerance", F.explode(F.lit(sorted(set(tolerances))))
    )
    group_cols = ["box_tolerance", "unit_key", "sku", "uom"]
    box_types = variants.groupBy(*group_cols, box_bin("box_tolerance")).agg(
        F.sum("count").alias("shipments")
    )
    types_per_frequency = box_types.groupBy(*group_cols, "shipments").agg(
        F.count("*").alias("types")
    )
    unit_stats = types_per_frequency.groupBy(*group_cols).agg(
        F.sum("types").alias("types"),
        F.sum(F.col("types") * F.col("shipments")).alias("shipments"),
        F.max("shipments").alias("modal"),
        F.max_by("types", "shipments").alias("leaders"),
    )
    return unit_stats.groupBy("box_tolerance", "unit_key").agg(
        F.count("*").alias("units"),
        F.sum("types").alias("box_type_count"),
        F.sum("modal").alias("modal_shipments"),
        (F.sum("modal") / F.sum("shipments")).alias("modal_share"),
        F.count_if(F.col("leaders") > 1).alias("tied_units"),
    )
