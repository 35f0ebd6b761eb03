"""Build the single-unit shipment extract from carrier invoices and warehouse records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspec.columns import INVOICE_KEY, UNIT_KEY
from parcelspec.functions.units import normalise_uom
from parcelspec.plans.run import WeeklyRun
from parcelspec.rules import catalog, completion, orders, sales
from parcelspec.session import run_concurrently
from parcelspec.settings import DEFAULTS, Settings
from parcelspec.sources.tables import Source, open_tables
from parcelspec.storage.scratch import stage


def box_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """Return packed boxes with parsed dates and numeric dimensions."""
    return WeeklyRun(spark, source).boxes


def usps_statements(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return recent USPS transactions, deduplicated across the overlapping monthly and weekly statements."""
    return WeeklyRun(spark, source, settings).postal_transactions.distinct()


def fedex_shipments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return recent FedEx parcels, filling missing dimensions from the packed box."""
    return completion.fill_lines_from_boxes(
        *WeeklyRun(spark, source, settings).lines_and_boxes("fedex")
    ).drop("carrier")


def ups_shipments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most reliable recent UPS invoice line per parcel, filling missing measures from the packed box."""
    return WeeklyRun(spark, source, settings).ups_shipments


def usps_shipments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return recent USPS parcels, filling missing measures from the packed box."""
    return completion.fill_lines_from_boxes(
        *WeeklyRun(spark, source, settings).lines_and_boxes("usps")
    ).drop("carrier")


def carrier_shipments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return recent FedEx, UPS and USPS parcels in a common schema."""
    return WeeklyRun(spark, source, settings).carrier_shipments


def carrier_charges(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return FedEx, UPS and USPS charges in a common schema, aggregated using each carrier's billing rule."""
    return WeeklyRun(spark, source, settings).charges


def single_unit_lines(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the lines of recent single-SKU orders that shipped exactly one unit."""
    return WeeklyRun(spark, source, settings).single_unit_lines


def single_unit_shipments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all invoices for each single-unit line with their maximum measures, ranked latest first."""
    return WeeklyRun(spark, source, settings).single_unit_shipments


def shipments_with_revenue(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each single-unit shipment to all of its recent sales and refunds."""
    run = WeeklyRun(spark, source, settings)
    invoiced = orders.join_invoices_to_units(
        completion.invoice_maxima(*run.parsed_feeds), run.single_unit_lines
    )
    shipments = stage(
        invoiced.select(*INVOICE_KEY, *UNIT_KEY, "uom_quantity", "weight"), "shipments"
    )
    return sales.join_revenue_entries(shipments, run.revenue).select(
        *shipments.columns, *sales.SALE_COLUMNS
    )


def shipment_weights_extract(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each single-unit shipment's billed weight and dimensions to every version of its supplier specs.

    `invoice_rank` is cast to a 32-bit integer. Ranks that overflow, e.g. for a placeholder number, become null.
    """
    run = WeeklyRun(spark, source, settings)

    def stage_unit_versions() -> DataFrame:
        specs = catalog.get_supplier_specs(run.tables["sku_specs"])
        return stage(
            catalog.get_unit_versions(specs, run.tables["shipping_lines"]),
            "unit-versions",
        )

    joined = catalog.join_unit_versions(
        *run_concurrently(
            spark, (lambda: run.single_unit_shipments, stage_unit_versions)
        )
    )
    return joined.withColumn("invoice_rank", F.col("invoice_rank").try_cast("int"))


def typed_specs(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the product catalog's string columns into numeric values and a boolean base-unit flag."""
    return catalog.typed_specs(open_tables(spark, source)["sku_specs"])


def uom_code_map(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw unit-of-measure code in the orders with its normalized code and line count."""
    code_counts = (
        open_tables(spark, source)["shipping_lines"]
        .groupBy("uom_code")
        .count()
        .dropna()
    )
    return code_counts.select(
        "uom_code",
        normalise_uom().alias("uom_norm"),
        F.col("count").alias("line_count"),
    )
