"""Compare predictions with the specs published in the catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspec.columns import PUBLISHED_DIMENSION_COLS, UNIT_KEY
from parcelspec.functions.arithmetic import AMOUNT, relative_change
from parcelspec.functions.boxes import sum_dimensions
from parcelspec.operators.joins import skew_join
from parcelspec.rules.catalog import get_published_specs

# A unit is considered published if its catalog width has any non-null value.
IS_PUBLISHED = "published_width IS NOT NULL"


def _with_changes(df: DataFrame) -> DataFrame:
    dimension_sums = {
        "sum_dims": sum_dimensions().cast(AMOUNT),
        "published_sum_dims": sum_dimensions(PUBLISHED_DIMENSION_COLS).cast(AMOUNT),
    }
    return df.withColumns(dimension_sums).withColumns(
        {
            "iso_week": F.weekofyear("run_date"),
            "weight_change": relative_change("weight", "published_weight"),
            "dims_change": relative_change("sum_dims", "published_sum_dims"),
        }
    )


def proposed_changes(
    base_predictions: DataFrame, sku_specs: DataFrame, run_date: date
) -> DataFrame:
    """Compare this run's predictions with each published catalog row that matches the exact unit key."""
    joined = skew_join(
        base_predictions, get_published_specs(sku_specs.filter(IS_PUBLISHED)), UNIT_KEY
    )
    return _with_changes(joined.withColumn("run_date", F.lit(run_date)))


def logged_changes(prediction_log: DataFrame) -> DataFrame:
    """Compare historical predictions with the specs published as of their run date."""
    return _with_changes(prediction_log.filter(IS_PUBLISHED))
