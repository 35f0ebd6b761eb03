"""Incremental jobs that update tables between weekly runs.

Each job reads the Parquet files added to `<inbox>/<table>` since its last run with the same
`output`, writes the results, and returns the full table. The jobs can be scheduled at any frequency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelspec.settings import DEFAULTS, Settings
from parcelspec.sinks.outputs import Folder, Outputs
from parcelspec.sources.streams import Inbox
from parcelspec.sources.tables import Source, open_tables
from parcelspec.streaming import feeds, running_totals


def stream_usps_statements(
    spark: SparkSession, inbox: Inbox, output: Folder = None
) -> DataFrame:
    """Merge the monthly and weekly USPS streams and deduplicate their transactions."""
    monthly = inbox.stream(spark, "usps_monthly")
    weekly = inbox.stream(spark, "usps_weekly")
    return feeds.merge_postal_feeds(monthly, weekly, Outputs(spark, output))


def stream_newest_invoices(
    spark: SparkSession, inbox: Inbox, output: Folder = None
) -> DataFrame:
    """Upsert the latest billing record for each shipment, handling out-of-order records."""
    records = inbox.stream(spark, "shipment_archive")
    return running_totals.upsert_latest_invoices(
        records, Outputs(spark, output), inbox.state_partitions
    )


def stream_weekly_carrier_spend(
    spark: SparkSession, inbox: Inbox, output: Folder = None
) -> DataFrame:
    """Update weekly FedEx and UPS invoice totals, including late-arriving lines."""
    fedex = inbox.stream(spark, "fedex_invoices")
    ups = inbox.stream(spark, "ups_invoices")
    return running_totals.update_weekly_spend(
        fedex, ups, Outputs(spark, output), inbox.state_partitions
    )


def stream_modal_boxes(
    spark: SparkSession,
    inbox: Inbox,
    settings: Settings = DEFAULTS,
    output: Folder = None,
) -> DataFrame:
    """Update each unit's most frequent box as shipment records arrive."""
    records = inbox.stream(spark, "shipment_archive")
    outputs = Outputs(spark, output)
    return running_totals.update_modal_boxes(
        records, outputs, settings.box_tolerance, inbox.state_partitions
    )


def stream_weight_alerts(
    spark: SparkSession, source: Source, inbox: Inbox, output: Folder = None
) -> DataFrame:
    """Raise an alert for each incoming shipment record whose weight is outside the supplier's range."""
    specs = open_tables(spark, source)["sku_specs"]
    return feeds.raise_weight_alerts(
        inbox.stream(spark, "shipment_archive"), specs, Outputs(spark, output)
    )


def stream_invoice_line_match(
    spark: SparkSession, inbox: Inbox, output: Folder = None
) -> DataFrame:
    """Join the UPS invoice and order line streams for an early comparison of charges with estimates."""
    invoices = inbox.stream(spark, "ups_invoices")
    lines = inbox.stream(spark, "shipping_lines")
    return feeds.match_invoices_to_lines(invoices, lines, Outputs(spark, output))
