"""Estimate unit weights from the measured weights of parcels, including those with mixed contents.

A parcel's weight is modelled as the sum of its unit weights. The log-space error is minimised with
multiplicative updates: each parcel's residual is allocated to its units by their share of its predicted
weight, and each unit is updated by the weighted mean of its residuals. This keeps weights positive,
and each iteration takes two joins and two aggregations regardless of the number of units.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspec.columns import NORMALISED_UNIT_KEY, PARCEL_KEY
from parcelspec.functions.units import normalise_uom
from parcelspec.learning.regression import mean_absolute_error
from parcelspec.operators.joins import skew_join
from parcelspec.storage.scratch import stage

# Huber threshold: parcels with a larger absolute log residual are downweighted proportionally.
LOG_NOISE_SCALE = 0.05
# The fit has converged once an iteration changes the predicted log parcel weights by less than this on average.
CONVERGENCE_TOLERANCE = 0.003


def get_weighed_contents(packed_lines_df: DataFrame, boxes_df: DataFrame) -> DataFrame:
    """Return the `items` count per parcel and unit, with the parcel's `pounds` and `packed_on`. Runs eagerly.

    Tracking numbers without a digit are excluded, since placeholders such as PICKUP do not identify a parcel.
    """
    parcels_df = (
        boxes_df.filter(F.col("tracking_number").rlike("[0-9]"))
        .groupBy(*PARCEL_KEY)
        .agg(
            F.min("order_date").alias("packed_on"),
            F.max("weight").cast("double").alias("pounds"),
        )
    )
    lines_df = packed_lines_df.filter("uom_code IS NOT NULL").withColumn(
        "uom_norm", normalise_uom()
    )
    contents_df = lines_df.groupBy(*PARCEL_KEY, *NORMALISED_UNIT_KEY).agg(
        F.sum("units").alias("items")
    )
    return stage(
        skew_join(contents_df, parcels_df.filter("pounds > 0"), PARCEL_KEY),
        "weighed-contents",
    )


def fit_unit_weights(contents_df: DataFrame, cutoff: date) -> DataFrame:
    """Estimate `unit_weight` for each unit packed before `cutoff`, with its `parcels` and `solo_parcels` counts."""
    train_df = contents_df.filter(F.col("packed_on") < cutoff)
    item_counts_df = train_df.groupBy(*PARCEL_KEY).agg(
        F.count("*").alias("kinds"), F.sum("items").alias("all_items")
    )
    # Initialise by splitting each parcel's weight evenly, strongly favouring parcels with few distinct units.
    initial_weight_sql = "exp(sum(ln(pounds / all_items) / pow(kinds, 4)) / sum(1 / pow(kinds, 4))) AS unit_weight"
    agg_exprs = (
        "count(*) AS parcels",
        "count_if(kinds = 1) AS solo_parcels",
        initial_weight_sql,
    )
    units_df = stage(
        skew_join(train_df, item_counts_df, PARCEL_KEY)
        .groupBy(*NORMALISED_UNIT_KEY)
        .agg(*map(F.expr, agg_exprs)),
        "units",
    )
    weights_df, mean_step = units_df, 1.0
    while mean_step > CONVERGENCE_TOLERANCE:
        weights_df = stage(_update_weights(train_df, weights_df), "unit-weights")
        mean_step = weights_df.selectExpr(
            "coalesce(try_divide(sum(abs(step) * shares), sum(shares)), 0D)"
        ).first()[0]
    return units_df.drop("unit_weight").join(
        weights_df.select(*NORMALISED_UNIT_KEY, "unit_weight"),
        list(NORMALISED_UNIT_KEY),
    )


def held_out_error(
    contents_df: DataFrame, weights_df: DataFrame, cutoff: date
) -> dict[str, float | None]:
    """Compute the log-space MAE over parcels packed on or after `cutoff` whose units all have a fitted weight."""
    holdout_df = skew_join(
        contents_df.filter(F.col("packed_on") >= cutoff),
        weights_df,
        NORMALISED_UNIT_KEY,
        "left",
    )
    predicted = F.expr(
        "IF(count(unit_weight) = count(*), sum(items * unit_weight), NULL) AS predicted"
    )
    predictions_df = holdout_df.groupBy(*PARCEL_KEY, "pounds").agg(predicted).dropna()
    return mean_absolute_error(predictions_df, F.log("predicted"), F.log("pounds"))


def _update_weights(train_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    joined_df = skew_join(
        train_df,
        weights_df.select(*NORMALISED_UNIT_KEY, "unit_weight"),
        NORMALISED_UNIT_KEY,
    )
    predictions_df = joined_df.groupBy(*PARCEL_KEY).agg(
        F.expr("sum(items * unit_weight) AS predicted")
    )
    residuals_df = skew_join(joined_df, predictions_df, PARCEL_KEY).selectExpr(
        *NORMALISED_UNIT_KEY,
        "unit_weight",
        "items * unit_weight / predicted AS share",
        "ln(pounds / predicted) AS miss",
    )
    sample_weight_sql = f"share / greatest(abs(miss), {LOG_NOISE_SCALE})"
    steps_df = residuals_df.groupBy(*NORMALISED_UNIT_KEY, "unit_weight").agg(
        F.expr(f"sum({sample_weight_sql} * miss) / sum({sample_weight_sql}) AS step"),
        F.sum("share").alias("shares"),
    )
    return steps_df.withColumn("unit_weight", F.expr("unit_weight * exp(step)"))
