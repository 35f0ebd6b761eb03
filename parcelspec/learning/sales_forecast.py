"""Forecast weekly sales per SKU.

Most SKUs have intermittent demand, so the recent mean is a poor predictor: their most likely weekly
sales are 0. The forecast is therefore a weighted blend of the recent mean and median. Weights are
selected for each count of recent active weeks by backtesting on the last weeks before the cutoff.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspec.functions.arithmetic import sum_or_zero
from parcelspec.learning.regression import mean_absolute_error
from parcelspec.operators.ranking import first_per_key
from parcelspec.storage.scratch import stage

LOOKBACK_WEEKS = 8
HORIZON_WEEKS = 4

# Candidate weights for the recent mean and median. The first is the default when there is no backtest data.
BLEND_WEIGHTS = [
    [1.0, 0.0],
    [0.5, 0.5],
    [0.0, 1.0],
    [0.5, 0.0],
    [0.25, 0.5],
    [0.0, 0.5],
    [0.0, 0.0],
]


def aggregate_weekly_sales(order_revenue: DataFrame, cutoff: date) -> DataFrame:
    """Return `past` and `ahead` arrays of weekly sales for each SKU seen before `cutoff`, which must be a Monday."""
    if cutoff.weekday() != 0:
        raise ValueError("the cutoff must be a Monday")
    valid_orders = order_revenue.dropna(
        subset=["parent_sku", "ordered_at", "total_sales"]
    )
    weekly_sales = valid_orders.groupBy(
        F.col("parent_sku").alias("sku"),
        F.floor(F.datediff("ordered_at", F.lit(cutoff)) / 7).alias("week"),
    ).agg(sum_or_zero("total_sales").alias("sales"))

    def build_sales_array(weeks: range) -> Column:
        return F.array(
            *(sum_or_zero(f"IF(week = {week}, sales, NULL)") for week in weeks)
        )

    return (
        weekly_sales.groupBy("sku")
        .agg(
            F.min("week").alias("first_week"),
            build_sales_array(range(-LOOKBACK_WEEKS - HORIZON_WEEKS, 0))
            .cast("array<double>")
            .alias("past"),
            build_sales_array(range(HORIZON_WEEKS)).alias("ahead"),
        )
        .filter("first_week < 0")
    )


def _with_recent_level(sku_sales: DataFrame, weeks_back: int) -> DataFrame:
    """Add the active week count, mean and median of the lookback window ending `weeks_back` weeks before the cutoff."""
    recent_sales = F.sort_array(
        F.slice("past", HORIZON_WEEKS - weeks_back + 1, LOOKBACK_WEEKS)
    )
    return sku_sales.withColumn("recent", recent_sales).selectExpr(
        "*",
        "size(filter(recent, sales -> sales > 0)) AS active_weeks",
        f"aggregate(recent, 0D, (so_far, sales) -> so_far + sales) / {LOOKBACK_WEEKS} AS mean",
        f"(recent[{(LOOKBACK_WEEKS - 1) // 2}] + recent[{LOOKBACK_WEEKS // 2}]) / 2 AS median",
    )


def forecast_weekly_sales(sku_sales: DataFrame, cutoff: date) -> DataFrame:
    """Return actual and forecast sales per SKU and week from `cutoff` on. Forecasts use only pre-cutoff data."""
    sku_sales = stage(sku_sales, "weekly-sales")
    forecast = F.expr("greatest(blend[0] * mean + blend[1] * median, 0D)")
    backtest_errors = (
        _with_recent_level(sku_sales, HORIZON_WEEKS)
        .select("*", F.posexplode(F.lit(BLEND_WEIGHTS)).alias("candidate", "blend"))
        .withColumn(
            "sold", F.explode(F.slice("past", LOOKBACK_WEEKS + 1, HORIZON_WEEKS))
        )
        .groupBy("active_weeks", "candidate", "blend")
        .agg(
            F.sum(F.abs(forecast - F.col("sold")).cast("decimal(28,2)")).alias("error")
        )
    )
    # Safe to broadcast: one row per active week count, so at most nine rows.
    best_weights = F.broadcast(
        first_per_key(backtest_errors, ["active_weeks"], ["error", "candidate"])
    )
    return (
        _with_recent_level(sku_sales, 0)
        .join(best_weights, "active_weeks", "left")
        .withColumn("blend", F.coalesce("blend", F.lit(BLEND_WEIGHTS[0])))
        .select(
            "sku",
            F.posexplode("ahead").alias("week", "actual_sales"),
            forecast.alias("forecast_sales"),
        )
        .withColumn("week", F.date_add(F.lit(cutoff), F.col("week") * 7))
        .withColumnRenamed("week", "week_start")
    )


def held_out_error(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the holdout mean absolute error, in dollars per SKU and week."""
    return mean_absolute_error(
        forecasts, F.col("forecast_sales"), F.col("actual_sales")
    )
