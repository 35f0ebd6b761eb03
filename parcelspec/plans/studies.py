"""Historical analyses of the shipment archive and logs, used to validate and tune the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelspec.columns import MEASURE_COLS, UNIT_KEY
from parcelspec.rules import (
    archive,
    box_model,
    cleaning,
    costs,
    groups,
    packing,
    sketches,
)
from parcelspec.settings import DEFAULTS, Settings
from parcelspec.sources.tables import Source, open_tables


def _read_archive(spark: SparkSession, source: Source) -> DataFrame:
    return open_tables(spark, source)["shipment_archive"]


def _read_measured_records(spark: SparkSession, source: Source) -> DataFrame:
    return archive.measured_records(_read_archive(spark, source))


def archive_modal_boxes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the weekly cleaning and box model over the whole archive."""
    latest = archive.get_latest_records(_read_archive(spark, source)).select(
        *UNIT_KEY, "uom_norm", *MEASURE_COLS
    )
    cleaned = cleaning.impute_outliers(
        cleaning.impute_missing_measures(latest), settings.outlier_factor
    )
    return box_model.modal_boxes(cleaned, settings.box_tolerance)


def measure_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Fill missing measures in a re-invoiced parcel's later records from its earlier records."""
    return archive.backfill_records(_read_archive(spark, source))


def outlier_fences(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact quartiles and outlier fences for each archived unit's weight and dimensions."""
    return archive.outlier_fences(
        _read_measured_records(spark, source), settings.outlier_factor
    )


def approx_measure_quartiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate quartiles and outlier fences per archived unit in one pass with one small shuffle."""
    return sketches.approx_quartiles(
        _read_measured_records(spark, source), settings.outlier_factor
    )


def iterated_outlier_trim(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trim each archived unit's weight outliers until none remain, to find those that a single pass misses."""
    return groups.trim_weight_outliers(
        archive.filter_weighed_records(_read_archive(spark, source)),
        settings.outlier_factor,
    )


def box_size_clusters(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster each archived unit's box sizes by distance to avoid splitting a box type across bin boundaries."""
    return groups.cluster_box_sizes(
        _read_measured_records(spark, source), settings.box_tolerance
    )


def monthly_box_drift(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each archived unit's most frequent box per month, to detect packaging changes."""
    return archive.monthly_box_drift(
        _read_measured_records(spark, source), settings.box_tolerance
    )


def prediction_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Collapse the weekly predictions into versions with validity periods."""
    return archive.prediction_versions(open_tables(spark, source)["prediction_log"])


def prediction_backtest(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest predictions by week against the parcels shipped during their validity periods."""
    tables = open_tables(spark, source)
    return archive.prediction_backtest(
        _read_measured_records(spark, tables),
        tables["prediction_log"],
        settings.box_tolerance,
    )


def sku_cost_overrun_ranking(
    spark: SparkSession, source: Source, places: int = 20
) -> DataFrame:
    """Return each week's top SKUs by shipping cost overrun against estimates."""
    return costs.rank_overruns(open_tables(spark, source)["cost_log"], places)


def approx_weekly_distinct_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate distinct counts of SKUs, orders and parcels, per week and overall."""
    return sketches.approx_distinct_counts_by_week(
        open_tables(spark, source)["shipping_lines"]
    )


def approx_frequent_box_sizes(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Return the box sizes that account for at least `share` of all packed boxes, with approximate counts."""
    return sketches.approx_frequent_sizes(
        packing.get_box_sizes(open_tables(spark, source)["packed_boxes"]), share
    )
