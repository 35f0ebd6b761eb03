"""Clean billed measures for modeling: impute missing values, sort dimensions and replace outliers.

Shipments are grouped by normalized unit, so rare spellings of a unit share statistics with common ones.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspec.columns import MEASURE_COLS, NORMALISED_UNIT_KEY, SHIPMENT_KEY
from parcelspec.functions.arithmetic import zero_to_null
from parcelspec.functions.boxes import sort_dimensions
from parcelspec.operators.distributions import (
    fill_with_mode,
    replace_outliers,
    with_replacements,
)


def replace_zeros_with_null(shipments: DataFrame) -> DataFrame:
    return shipments.withColumns(
        {measure: zero_to_null(measure) for measure in MEASURE_COLS}
    )


def impute_missing_measures(shipments: DataFrame) -> DataFrame:
    """Impute missing weights with the unit's mode and drop rows still missing weight, length or width.

    A missing height defaults to 0. Runs eagerly and stages the shipments.
    """
    imputed = fill_with_mode(
        replace_zeros_with_null(shipments), NORMALISED_UNIT_KEY, "weight"
    )
    valid_shipments = imputed.dropna(subset=["weight", "length", "width"]).fillna(
        0, ["height"]
    )
    return valid_shipments.withColumns(sort_dimensions())


def impute_outliers(shipments: DataFrame, iqr_multiplier: Decimal) -> DataFrame:
    """Replace outliers in each measure with the unit's median. Dimensions are not re-sorted."""
    return replace_outliers(
        shipments, NORMALISED_UNIT_KEY, MEASURE_COLS, iqr_multiplier
    )


def get_outlier_replacements(
    shipments: DataFrame, iqr_multiplier: Decimal
) -> DataFrame:
    """Return one row per measure changed by `impute_outliers`, with its original and replacement values."""
    stack_args = (
        f"'{name}', {name}, CAST({name}_replacement AS DOUBLE)" for name in MEASURE_COLS
    )
    unpivot_expr = f"stack({len(MEASURE_COLS)}, {', '.join(stack_args)}) AS (measure, original, replacement)"
    return (
        with_replacements(shipments, NORMALISED_UNIT_KEY, MEASURE_COLS, iqr_multiplier)
        .selectExpr("*", unpivot_expr)
        .filter(F.isnotnull("replacement"))
        .select(
            *SHIPMENT_KEY, "measure", "uom_code", "inv_date", "original", "replacement"
        )
    )
