"""Check whether a product ships within its supplier specs plus a packaging allowance.

Supplier specs describe the base unit, so other units have no limits.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspec.columns import (
    MEASURE_COLS,
    NORMALISED_UNIT_KEY,
    DIMENSION_COLS,
    SUPPLIER_MEASURE_COLS,
    SUPPLIER_DIMENSION_COLS,
    UNIT_KEY,
)
from parcelspec.functions.arithmetic import (
    AMOUNT_SQL_TYPE,
    HIGH_PRECISION_SQL_TYPE,
    round_half_even,
)
from parcelspec.functions.boxes import sum_dimensions
from parcelspec.functions.units import normalise_uom
from parcelspec.operators.distributions import compute_medians
from parcelspec.rules.catalog import (
    NORMALIZED_UNIT,
    join_on_normalized_unit,
    get_supplier_specs,
)


class Allowance(NamedTuple):
    pounds: Decimal
    inches: Decimal


# Packaging allowances for weight and each dimension: light for products under a pound, heavy otherwise.
LIGHT_THRESHOLD_POUNDS = 1
LIGHT_ALLOWANCE = Allowance(pounds=Decimal("0.31"), inches=Decimal(3))
HEAVY_ALLOWANCE = Allowance(pounds=Decimal(3), inches=Decimal(5))

# Flag values as they appear in the reports.
OVERWEIGHT = "Overweight"
UNDERWEIGHT = "Underweight"
OVERSIZE, UNDERSIZE = "Over", "Under"
WITHIN_RANGE = "Within range"
NO_LIMITS = "No EJD Dims"

MAX_MEASURES = tuple(f"max_{measure}" for measure in MEASURE_COLS)
FAIL_MEASURES = tuple(f"fail_{measure}" for measure in MEASURE_COLS)
MEDIAN_COLUMNS = (
    "weight",
    "min_weight",
    "max_weight",
    "sum_dims",
    "min_dims",
    "max_dims",
)


def upper_limit(measure: str) -> Column:
    """Return the supplier's value for a measure plus the allowance for the product's weight class."""
    light, heavy = (
        (LIGHT_ALLOWANCE.pounds, HEAVY_ALLOWANCE.pounds)
        if measure == "weight"
        else (LIGHT_ALLOWANCE.inches, HEAVY_ALLOWANCE.inches)
    )
    allowance = f"IF(supplier_weight < {LIGHT_THRESHOLD_POUNDS}, {light}, {heavy})"
    return F.expr(f"CAST(supplier_{measure} + {allowance} AS {AMOUNT_SQL_TYPE})")


def with_limits(df: DataFrame) -> DataFrame:
    """Add `max_<measure>` for base units, and set the supplier measures to null for all other units."""
    masked = df.withColumns(
        {name: F.expr(f"IF(base_unit, {name}, NULL)") for name in SUPPLIER_MEASURE_COLS}
    )
    return masked.withColumns(
        {f"max_{measure}": upper_limit(measure) for measure in MEASURE_COLS}
    )


def range_flag(
    value_col: str, min_col: str, max_col: str, under_label: str, over_label: str
) -> Column:
    """Label a value as under, over or within range. Both bounds are inclusive."""
    return F.expr(
        f"CASE WHEN {value_col} > {max_col} THEN '{over_label}' WHEN {value_col} < {min_col} THEN '{under_label}' ELSE '{WITHIN_RANGE}' END"
    )


def weight_flag() -> Column:
    return range_flag("weight", "min_weight", "max_weight", UNDERWEIGHT, OVERWEIGHT)


def check_prediction_limits(
    modal_boxes: DataFrame, supplier_specs: DataFrame
) -> DataFrame:
    """Join predictions to their limits, setting `fail_<measure>` to 1 for a violation and null otherwise.

    Limits only raise alerts and never change a prediction. A supplier weight of 0 means unknown.
    """
    fail_exprs = (
        f"IF(supplier_weight <> 0 AND ({name} > max_{name} OR {name} < supplier_{name}), 1, NULL) AS fail_{name}"
        for name in MEASURE_COLS
    )
    predictions = with_limits(
        modal_boxes.join(supplier_specs, list(UNIT_KEY))
    ).withColumn("uom_norm", normalise_uom())
    return predictions.selectExpr(
        *UNIT_KEY,
        "uom_norm",
        "uom_quantity",
        "base_unit",
        *MEASURE_COLS,
        *SUPPLIER_MEASURE_COLS,
        *MAX_MEASURES,
        *fail_exprs,
    )


def base_unit_predictions(predictions: DataFrame) -> DataFrame:
    """Select the predictions to propose to the catalog, which stores shipping measures for base units only."""
    return predictions.filter("base_unit").select(
        *UNIT_KEY, "uom_quantity", *MEASURE_COLS
    )


def metrics(cleaned_shipments: DataFrame) -> DataFrame:
    """Flag each unit by comparing its median shipment measures with its median limits.

    Expects cleaned shipments joined to their supplier specs. A null `base_unit` is treated as false,
    so no limits apply to that unit.
    """
    group_keys = [*NORMALISED_UNIT_KEY, "base_unit"]
    measures = with_limits(cleaned_shipments.fillna(False, ["base_unit"])).withColumns(
        {
            "min_weight": F.col("supplier_weight").cast(HIGH_PRECISION_SQL_TYPE),
            "max_weight": F.col("max_weight").cast(HIGH_PRECISION_SQL_TYPE),
            "sum_dims": sum_dimensions(),
            "min_dims": sum_dimensions(SUPPLIER_DIMENSION_COLS),
            "max_dims": sum_dimensions([f"max_{dim}" for dim in DIMENSION_COLS]),
        }
    )
    medians = compute_medians(measures, group_keys, MEDIAN_COLUMNS).withColumns(
        {name: round_half_even(name) for name in MEDIAN_COLUMNS}
    )
    flags = {
        "weight_flag": weight_flag(),
        "dim_flag": range_flag("sum_dims", "min_dims", "max_dims", UNDERSIZE, OVERSIZE),
    }
    is_base_unit = F.col("base_unit")
    return medians.withColumns(
        {
            name: F.when(is_base_unit, flag).otherwise(NO_LIMITS)
            for name, flag in flags.items()
        }
    )


def weight_ranges(sku_specs: DataFrame) -> DataFrame:
    """Return the allowed weight range of each normalized base unit, based on its maximum supplier weight."""
    base_unit_specs = get_supplier_specs(sku_specs).filter(
        "base_unit AND supplier_weight > 0"
    )
    max_weights = base_unit_specs.groupBy(*NORMALIZED_UNIT).agg(
        F.max("supplier_weight").alias("supplier_weight")
    )
    return max_weights.withColumn(
        "max_weight", upper_limit("weight")
    ).withColumnRenamed("supplier_weight", "min_weight")


def weight_alerts(shipments: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the individual shipments whose weight is outside their unit's allowed range."""
    return (
        join_on_normalized_unit(shipments.filter("weight > 0"), ranges, "inner")
        .select(
            "tracking_number",
            "inv_date",
            *UNIT_KEY,
            "weight",
            "min_weight",
            "max_weight",
        )
        .withColumn("weight_flag", weight_flag())
        .filter(F.col("weight_flag") != WITHIN_RANGE)
    )
