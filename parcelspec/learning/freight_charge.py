"""Predict the UPS freight charge for a parcel from its weight and size."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspec.columns import PARCEL_KEY
from parcelspec.functions.arithmetic import sum_or_null
from parcelspec.functions.text import has_text, parse_dimensions
from parcelspec.learning.regression import mean_absolute_error, fit_huber_regression
from parcelspec.operators.ranking import first_per_key
from parcelspec.rules.carriers import UPS_VOLUME_DIVISOR
from parcelspec.storage.scratch import stage

# Typical variation of a charge in dollars, due to zones and surcharges that the invoice does not itemise.
NOISE_SCALE_DOLLARS = 2.0


def _parse_volume(size_text: str) -> Column:
    height, length, width = (dim.cast("double") for dim in parse_dimensions(size_text))
    return F.when(has_text(size_text), F.abs(height * length * width))


def get_first_invoices(ups_invoices_df: DataFrame) -> DataFrame:
    """Return each parcel's first invoice, before corrections. Drop parcels without a positive weight and charge."""
    invoices_df = (
        ups_invoices_df.filter(
            has_text("tracking_number") & F.isnotnull("invoice_date")
        )
        .groupBy(*PARCEL_KEY, "invoice_date")
        .agg(
            F.max("billed_weight").alias("billed_weight"),
            sum_or_null("net_amount").alias("charge"),
            F.max(
                F.coalesce(
                    _parse_volume("package_dimensions"),
                    _parse_volume("keyed_dimensions"),
                )
            ).alias("volume"),
        )
    )
    return first_per_key(invoices_df, PARCEL_KEY, ["invoice_date"]).filter(
        "billed_weight > 0 AND charge > 0"
    )


def predict_freight_charges(parcels_df: DataFrame, cutoff: date) -> DataFrame:
    """Train on parcels invoiced before `cutoff` and predict the charge for the rest.

    The features reflect that rates grow sublinearly with weight and that bulky parcels are billed by
    dimensional weight. Predicts 0 if the training set is empty.
    """
    parcels_df = stage(parcels_df, "first-invoices")
    weight_lbs = F.col("billed_weight").cast("double")
    excess_dim_weight = F.greatest(
        F.col("volume") / UPS_VOLUME_DIVISOR - weight_lbs, F.lit(0.0)
    )
    features = [
        weight_lbs,
        F.sqrt(weight_lbs),
        F.log1p(excess_dim_weight),
        F.isnull("volume").cast("int"),
    ]
    is_train = F.col("invoice_date") < cutoff
    predicted_charge = F.greatest(
        fit_huber_regression(
            parcels_df.filter(is_train), features, F.col("charge"), NOISE_SCALE_DOLLARS
        ),
        F.lit(0.0),
    )
    return (
        parcels_df.filter(~is_train)
        .withColumn("predicted_charge", predicted_charge)
        .drop("volume")
    )


def compute_holdout_error(predictions_df: DataFrame) -> dict[str, float | None]:
    """Return the holdout row count and mean absolute error in dollars per parcel."""
    return mean_absolute_error(
        predictions_df, F.col("predicted_charge"), F.col("charge")
    )
