"""Analyses of the shipment archive and historical predictions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspec.columns import (
    MEASURE_COLS,
    PARCEL_KEY,
    SHIPMENT_KEY,
    DIMENSION_COLS,
    UNIT_KEY,
)
from parcelspec.functions.boxes import sort_dimensions
from parcelspec.functions.dates import week_start, year_month
from parcelspec.functions.units import normalise_uom
from parcelspec.operators.distributions import (
    count_values,
    with_fences,
    with_cumulative_counts,
)
from parcelspec.operators.joins import as_of_join
from parcelspec.operators.ranking import first_per_key, descending
from parcelspec.operators.sequences import backfill
from parcelspec.rules.box_model import aggregate_box_types
from parcelspec.rules.cleaning import replace_zeros_with_null
from parcelspec.rules.packing import filter_valid_sizes

# Sort columns for selecting a shipment's latest billing record (descending, nulls last).
RECENCY_COLUMNS = ("inv_date", "tran_date", *MEASURE_COLS)


def filter_identified_records(archive: DataFrame) -> DataFrame:
    """Keep records with non-null parcel keys, unit keys and dates, and add `uom_norm`. Supports streaming."""
    valid_records = archive.dropna(
        subset=[*PARCEL_KEY, *UNIT_KEY, "tran_date", "inv_date"]
    )
    return valid_records.withColumn("uom_norm", normalise_uom())


def filter_weighed_records(archive: DataFrame) -> DataFrame:
    """Keep records with a non-null unit key and a positive weight."""
    return archive.dropna(subset=list(UNIT_KEY)).filter("weight > 0")


def measured_records(archive: DataFrame) -> DataFrame:
    """Keep records with a unit key and four valid measures, and sort their dimensions. Supports streaming."""
    return filter_valid_sizes(filter_weighed_records(archive))


def get_latest_records(archive: DataFrame) -> DataFrame:
    """Return the latest record for each shipment."""
    records = filter_identified_records(archive).drop("uom_quantity")
    return first_per_key(
        records, SHIPMENT_KEY, [*descending(*RECENCY_COLUMNS), "uom_code"]
    )


def backfill_records(archive: DataFrame) -> DataFrame:
    """Number each shipment's invoices, latest first, and fill missing measures from older invoices."""
    key_cols = ["tran_date", *SHIPMENT_KEY]
    records = replace_zeros_with_null(filter_identified_records(archive)).select(
        *key_cols, "inv_date", *MEASURE_COLS
    )
    filled = backfill(
        records, key_cols, ["inv_date", *MEASURE_COLS], MEASURE_COLS, "invoice_no"
    )
    return filled.select(
        *key_cols, F.col("invoice_no").cast("int"), "inv_date", *MEASURE_COLS
    )


def outlier_fences(records: DataFrame, iqr_multiplier: Decimal) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier counts per unit and measure."""
    keys = [*UNIT_KEY, "measure"]
    stat_cols = ("q1", "q2", "q3", "low_fence", "high_fence")
    return (
        with_fences(
            with_cumulative_counts(count_values(records, UNIT_KEY, MEASURE_COLS), keys),
            keys,
            iqr_multiplier,
        )
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("shipments"),
            *(F.max(F.col(name).cast("double")).alias(name) for name in stat_cols),
            F.expr("sum(IF(outlier, frequency, 0))").alias("outliers"),
        )
    )


def monthly_box_drift(records: DataFrame, tolerance: Decimal) -> DataFrame:
    """Compare each unit's most frequent box type per month with that of its previous month with shipments."""
    key_cols = [*UNIT_KEY, "month"]
    with_month = records.filter("tran_date IS NOT NULL").withColumn(
        "month", F.trunc("tran_date", "month")
    )
    sort_key = F.struct(-F.col("shipments"), -F.col("girth"), "box_bin")
    monthly_modes = (
        aggregate_box_types(with_month, tolerance, key_cols)
        .groupBy(*key_cols)
        .agg(
            F.sum("shipments").alias("shipments"),
            F.min(sort_key)["box_bin"].alias("box_bin"),
            F.max("shipments").alias("modal_shipments"),
        )
    )
    return (
        monthly_modes.withColumn(
            "previous_bin",
            F.lag("box_bin").over(Window.partitionBy(*UNIT_KEY).orderBy("month")),
        )
        .withColumn("changed", F.expr("coalesce(previous_bin <> box_bin, false)"))
        .withColumn("month", year_month("month"))
        .withColumnRenamed("month", "year_month")
    )


def deduplicate_predictions(prediction_log: DataFrame) -> DataFrame:
    """Deduplicate predictions by unit and run date, keeping the row with the largest measures."""
    key_cols = [*UNIT_KEY, "run_date"]
    return first_per_key(
        prediction_log.select(*key_cols, *MEASURE_COLS),
        key_cols,
        descending(*MEASURE_COLS),
    )


def prediction_versions(prediction_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each unit's predictions. Each window partition has one row per run."""
    run_window = Window.partitionBy(*UNIT_KEY).orderBy("run_date")
    measures = F.struct(*MEASURE_COLS)
    versions = (
        deduplicate_predictions(prediction_log)
        .withColumn("is_new", ~measures.eqNullSafe(F.lag(measures).over(run_window)))
        .withColumn("version_no", F.count_if("is_new").over(run_window).cast("int"))
        .groupBy(*UNIT_KEY, "version_no", *MEASURE_COLS)
        .agg(
            F.min("run_date").alias("valid_from"),
            F.count("*").cast("int").alias("runs"),
        )
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy(*UNIT_KEY).orderBy("version_no")
    )
    return versions.select(
        *UNIT_KEY,
        "version_no",
        "valid_from",
        valid_to.alias("valid_to"),
        "runs",
        *MEASURE_COLS,
    )


def prediction_backtest(
    records: DataFrame, prediction_log: DataFrame, tolerance: Decimal
) -> DataFrame:
    """Compute weekly accuracy metrics, comparing each parcel with the prediction as of its ship date."""
    shipments = records.filter("tran_date IS NOT NULL").select(
        *UNIT_KEY, "tran_date", *MEASURE_COLS
    )
    predictions = deduplicate_predictions(prediction_log).withColumns(sort_dimensions())
    weight_error = F.col("prediction.weight") - F.col("weight")
    max_dim_error = F.greatest(
        *(F.abs(F.col(f"prediction.{dim}") - F.col(dim)) for dim in DIMENSION_COLS)
    )
    prediction_count = F.count("prediction")
    return (
        as_of_join(
            shipments, predictions, UNIT_KEY, "tran_date", "run_date", "prediction"
        )
        .groupBy(week_start("tran_date").alias("week_start"))
        .agg(
            F.count("*").alias("shipments"),
            prediction_count.alias("predicted"),
            F.try_divide(
                F.sum(F.abs(weight_error)).cast("double"), prediction_count
            ).alias("weight_mae"),
            F.try_divide(F.sum(weight_error).cast("double"), prediction_count).alias(
                "weight_bias"
            ),
            F.count_if(max_dim_error <= tolerance).alias("box_hits"),
        )
    )
