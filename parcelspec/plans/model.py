"""Jobs that expose each step from single-unit shipments to box predictions for inspection."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspec.columns import MEASURE_COLS
from parcelspec.plans.run import WeeklyRun
from parcelspec.rules import box_model, catalog, cleaning, packing, right_sizing, sales
from parcelspec.settings import DEFAULTS, Settings
from parcelspec.sources.tables import Source


def _cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast columns to double for output. Unrounded values stay exact decimals during computation."""
    return df.withColumns({column: F.col(column).cast("double") for column in columns})


def newest_invoices(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join supplier specs to each shipment's latest invoice, which reflects any carrier-corrected measures."""
    run = WeeklyRun(spark, source, settings)
    return catalog.join_on_normalized_unit(run.newest, run.preferred_figures)


def filled_shipments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return usable shipments with missing weights imputed and dimensions sorted in descending order."""
    run = WeeklyRun(spark, source, settings)
    return catalog.with_comparable_specs(run.filled, run.preferred_figures)


def cleaned_shipments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return usable shipments with outliers replaced by the unit's median."""
    run = WeeklyRun(spark, source, settings)
    return _cast_to_double(
        catalog.with_comparable_specs(run.cleaned, run.preferred_figures), *MEASURE_COLS
    )


def outlier_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the original and imputed values of every replaced outlier."""
    return cleaning.get_outlier_replacements(
        WeeklyRun(spark, source, settings).filled, settings.outlier_factor
    )


def box_types(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each unit's observed box types with their dimensions, mean weight and frequency."""
    box_stats = box_model.aggregate_box_types(
        WeeklyRun(spark, source, settings).cleaned, settings.box_tolerance
    )
    return _cast_to_double(box_stats, *MEASURE_COLS, "girth")


def modal_boxes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each unit's shipping weight and dimensions as those of its most frequent box type."""
    return WeeklyRun(spark, source, settings).modal_boxes


def box_tolerance_sweep(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    tolerances: Sequence[int] = (1, 2, 3, 4),
) -> DataFrame:
    """Evaluate how well the modal box fits the shipments, to help choose a tolerance and a unit key."""
    return box_model.sweep_tolerances(
        WeeklyRun(spark, source, settings).cleaned, tolerances
    )


def supplier_specs(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one set of supplier specs and one base-unit flag per shipped unit."""
    return WeeklyRun(spark, source, settings).supplier_specs


def carton_right_sizing(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    least_share: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Return the smallest stock carton that fits each unit and the volume saved compared with its modal box.

    A size counts as a stock carton if it accounts for at least `least_share` of all packed boxes.
    """
    run = WeeklyRun(spark, source, settings)
    cartons = right_sizing.find_stock_cartons(
        packing.get_box_sizes(run.tables["packed_boxes"]), least_share
    )
    return right_sizing.recommend_cartons(run.modal_boxes, run.supplier_specs, cartons)


def compliance_metrics(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each unit's median weight and summed dimensions are within the supplier's range."""
    return WeeklyRun(spark, source, settings).metrics


def monthly_sales(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate sales of single-unit shipments by unit and shipping month."""
    return WeeklyRun(spark, source, settings).monthly_sales


def sales_trend(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each unit's mean month-over-month sales growth rate."""
    return WeeklyRun(spark, source, settings).unit_trends


def monthly_sales_pivot(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot each unit's sales to one column per month, including months outside the four report months."""
    return WeeklyRun(spark, source, settings).unit_sales


def sku_margin_after_shipping(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each unit's margin after cost of goods and freight, and its count of unprofitable shipments."""
    run = WeeklyRun(spark, source, settings)
    return sales.margin_after_shipping(run.filled, run.revenue, run.charges)
