"""Machine learning jobs. Models with a `cutoff` train on earlier data and use the rest as a holdout set."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelspec.learning import (
    anomalies,
    cartons,
    freight_charge,
    mixed_parcels,
    sales_forecast,
    shipping_weight,
)
from parcelspec.plans.run import WeeklyRun
from parcelspec.rules import archive, catalog, orders, packing
from parcelspec.settings import DEFAULTS, Settings
from parcelspec.sinks.outputs import Folder, Outputs
from parcelspec.sources.tables import Source, open_tables
from parcelspec.storage.scratch import stage


def learned_shipping_weight(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    cutoff: date = date(2024, 12, 1),
) -> DataFrame:
    """Predict shipping weights for new products from supplier specs and record the holdout error."""
    tables = open_tables(spark, source)
    records = archive.filter_weighed_records(tables["shipment_archive"])
    specs = catalog.typed_specs(tables["sku_specs"])
    predictions = shipping_weight.predict_new_unit_weights(
        shipping_weight.build_unit_features(records, specs), cutoff
    )
    metrics = shipping_weight.held_out_error(predictions)
    Outputs(spark, output).record(
        "learned_shipping_weight", "scored", cutoff=cutoff, **metrics
    )
    return predictions


def learned_freight_charge(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    cutoff: date = date(2025, 5, 19),
) -> DataFrame:
    """Predict UPS charges from parcel weights and dimensions and record the holdout error."""
    parcels = freight_charge.get_first_invoices(
        open_tables(spark, source)["ups_invoices"]
    )
    predictions = freight_charge.predict_freight_charges(parcels, cutoff)
    metrics = freight_charge.compute_holdout_error(predictions)
    Outputs(spark, output).record(
        "learned_freight_charge", "scored", cutoff=cutoff, **metrics
    )
    return predictions


def sku_sales_forecast(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    cutoff: date = date(2025, 5, 19),
) -> DataFrame:
    """Forecast four weeks of sales per SKU starting at `cutoff` (a Monday) and record the holdout error."""
    weekly_sales = sales_forecast.aggregate_weekly_sales(
        open_tables(spark, source)["order_revenue"], cutoff
    )
    forecasts = sales_forecast.forecast_weekly_sales(weekly_sales, cutoff)
    metrics = sales_forecast.held_out_error(forecasts)
    Outputs(spark, output).record(
        "sku_sales_forecast", "scored", cutoff=cutoff, **metrics
    )
    return forecasts


def learned_mixed_parcel_weights(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    cutoff: date = date(2025, 5, 19),
) -> DataFrame:
    """Fit unit weights on all packed parcels, even for units never shipped alone, and record the holdout error."""
    run = WeeklyRun(spark, source)
    contents = mixed_parcels.get_weighed_contents(
        orders.packed_lines(run.tables["shipping_lines"]), run.boxes
    )
    weights = mixed_parcels.fit_unit_weights(contents, cutoff)
    metrics = mixed_parcels.held_out_error(contents, weights, cutoff)
    Outputs(spark, output).record(
        "learned_mixed_parcel_weights", "scored", cutoff=cutoff, **metrics
    )
    return weights


def learned_carton_sizes(
    spark: SparkSession, source: Source, carton_count: int = 12
) -> DataFrame:
    """Cluster all packed boxes into typical cartons and assign each box size to the nearest carton."""
    return cartons.assign_cartons(
        packing.get_box_sizes(open_tables(spark, source)["packed_boxes"]), carton_count
    )


def invoice_anomaly_scores(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each single-unit parcel for billing anomalies using its weight, dimensions and charge jointly."""
    run = WeeklyRun(spark, source, settings)
    billed = stage(anomalies.get_billed_parcels(run.newest, run.charges), "billed")
    lines = anomalies.get_multi_unit_parcel_lines(
        orders.packed_lines(run.tables["shipping_lines"]), billed
    )
    return anomalies.score(
        billed,
        anomalies.get_parcel_contents(lines),
        anomalies.get_packed_parcels(run.boxes),
    )
