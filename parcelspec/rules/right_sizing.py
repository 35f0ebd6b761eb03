"""Find units that could ship in a smaller carton the warehouse already stocks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspec.columns import DIMENSION_COLS, SUPPLIER_DIMENSION_COLS, UNIT_KEY
from parcelspec.functions.boxes import sort_dimensions
from parcelspec.storage.scratch import stage

NO_SIZE = "no_size"
NO_FIT = "no_fit"
DOWNSIZE = "downsize"
KEEP = "keep"


def _volume() -> Column:
    return F.expr(" * ".join(DIMENSION_COLS))


def find_stock_cartons(box_sizes: DataFrame, least_share: Decimal) -> DataFrame:
    """Find sizes that account for at least `least_share` of all packed boxes. Returns at most 1 / `least_share` rows."""
    if not 0 < least_share <= 1:
        raise ValueError("least_share must be above 0 and at most 1")
    size_counts = stage(box_sizes.groupBy(*DIMENSION_COLS).count(), "box-sizes")
    return size_counts.filter(
        F.col("count") >= size_counts.agg(F.sum("count")).scalar() * least_share
    ).select(*DIMENSION_COLS)


def recommend_cartons(
    modal_boxes: DataFrame, supplier_specs: DataFrame, cartons: DataFrame
) -> DataFrame:
    """Return the smallest carton that fits each unit's unpackaged product, and the volume it would save.

    `cartons` is collected into one array, so it must be small. Ties on volume are broken by height, then
    length. The saving is relative to the unit's most frequent box, multiplied by the shipments in that box.
    A unit with a non-positive supplier or shipped dimension gets no carton.
    """
    sorted_cartons = cartons.agg(
        F.sort_array(
            F.collect_list(F.struct(_volume().alias("volume"), *DIMENSION_COLS))
        )
    )
    units = modal_boxes.join(
        supplier_specs.select(*UNIT_KEY, *SUPPLIER_DIMENSION_COLS),
        list(UNIT_KEY),
        "left",
    )
    units = units.withColumns(
        {
            "sized": F.expr(
                " AND ".join(
                    f"nvl({dim}, 0) > 0"
                    for dim in (*DIMENSION_COLS, *SUPPLIER_DIMENSION_COLS)
                )
            ),
            "cartons": sorted_cartons.scalar(),
            **sort_dimensions(SUPPLIER_DIMENSION_COLS),
        }
    )
    fit_condition = " AND ".join(
        f"carton.{dim} >= supplier_{dim}" for dim in DIMENSION_COLS
    )
    units = units.withColumn(
        "carton",
        F.expr(f"get(filter(cartons, carton -> sized AND {fit_condition}), 0)"),
    )
    volume_saving = _volume() - F.col("carton.volume")
    status = (
        F.when(~F.col("sized"), NO_SIZE)
        .when(F.isnull("carton"), NO_FIT)
        .when(volume_saving > 0, DOWNSIZE)
    )
    return units.select(
        *UNIT_KEY,
        "shipments",
        *(F.col(f"carton.{dim}").alias(f"carton_{dim}") for dim in DIMENSION_COLS),
        status.otherwise(KEEP).alias("status"),
        F.greatest(volume_saving * F.col("shipments"), F.lit(0))
        .cast("double")
        .alias("saved_volume"),
    )
