"""Predict shipping weights for products with no invoices yet, using only supplier specs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspec.columns import SUPPLIER_DIMENSION_COLS, UNIT_KEY
from parcelspec.learning.regression import mean_absolute_error, fit_huber_regression
from parcelspec.operators.distributions import compute_medians
from parcelspec.storage.scratch import stage

# Typical scale of the regression's log-weight residuals.
LOG_NOISE_SCALE = 0.1

# Bound on the predicted log ratio, so that predictions do not overflow or underflow a double.
MAX_EXPONENT = 600.0


def build_unit_features(records: DataFrame, parsed_specs: DataFrame) -> DataFrame:
    """Return catalog features, first ship date and median weight for each shipped unit with a supplier weight."""
    shipped = records.filter("tran_date IS NOT NULL")
    medians = compute_medians(shipped, UNIT_KEY, ["weight"]).selectExpr(
        *UNIT_KEY, "CAST(weight AS DOUBLE) AS actual_weight"
    )
    first_shipped = shipped.groupBy(*UNIT_KEY).agg(
        F.min("tran_date").alias("first_shipped")
    )
    height, length, width = (
        F.col(col_name).cast("double") for col_name in SUPPLIER_DIMENSION_COLS
    )
    surface = F.when(
        F.least(height, length, width) > 0,
        height * length + length * width + width * height,
    )
    catalog = parsed_specs.groupBy(*UNIT_KEY).agg(
        F.max("supplier_weight").alias("supplier_weight"),
        F.max(surface).alias("surface"),
    )
    return medians.join(first_shipped, list(UNIT_KEY)).join(
        catalog.filter("supplier_weight > 0"), list(UNIT_KEY)
    )


def predict_new_unit_weights(units: DataFrame, cutoff: date) -> DataFrame:
    """Train on units first shipped before `cutoff` and predict the weights of the remaining units.

    The target is log(shipping weight / supplier weight). Packaging weight grows with the product's
    surface area and makes up a larger share of the total for lighter products.
    """
    units = stage(units, "unit-weights")
    net_weight = F.col("supplier_weight").cast("double")
    features = [
        F.log(net_weight),
        F.log1p(0.25 / net_weight),
        F.zeroifnull(F.log1p(F.col("surface") / 500 / net_weight)),
    ]
    is_train = F.col("first_shipped") < cutoff
    log_ratio = fit_huber_regression(
        units.filter(is_train),
        features,
        F.log(F.col("actual_weight") / net_weight),
        LOG_NOISE_SCALE,
    )
    clipped_log_ratio = F.least(
        F.greatest(log_ratio, F.lit(-MAX_EXPONENT)), F.lit(MAX_EXPONENT)
    )
    predicted_weight = (net_weight * F.exp(clipped_log_ratio)).alias("predicted_weight")
    return units.filter(~is_train).select(
        *UNIT_KEY, "supplier_weight", "actual_weight", predicted_weight
    )


def held_out_error(predictions: DataFrame) -> dict[str, float | None]:
    """Return the holdout mean absolute error on a log scale, so light and heavy products count equally."""
    return mean_absolute_error(
        predictions, F.log("predicted_weight"), F.log("actual_weight")
    )
