"""Append-only streaming tables.

Late data must never be dropped, so Spark's state could never be evicted by a watermark. Batches that
need history read it from the stored table instead, filtered to the relevant weeks and parcels.
Unlike the state store, these joins can spread a skewed parcel key across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspec.columns import PARCEL_KEY, UNIT_KEY
from parcelspec.functions.text import has_text
from parcelspec.operators.joins import skew_join
from parcelspec.rules import compliance, orders, postal
from parcelspec.sinks.outputs import Outputs
from parcelspec.storage.scratch import stage
from parcelspec.streaming.batches import batch_part_name, process_available_batches
from parcelspec.streaming.weekly_log import WeeklyLog, build_week_filter

# An invoice only matches orders placed at most this many days before it.
MATCH_WINDOW_DAYS = 120


@contextmanager
def _cache_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse within the context. Lost blocks are recomputed from the source files."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _filter_to_batch_parcels(history_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter the history to the parcel keys in the batch.

    A cached batch has a known size, so Spark can broadcast a small one and avoid shuffling the history.
    """
    return skew_join(
        history_df, batch.select(*PARCEL_KEY).distinct(), PARCEL_KEY, "left_semi"
    ).select(*history_df.columns)


def merge_postal_feeds(
    usps_monthly: DataFrame, usps_weekly: DataFrame, outputs: Outputs
) -> DataFrame:
    """Append postal transactions, deduplicating across both feeds no matter how late a duplicate arrives."""
    stream_df = postal.parse_transactions(usps_monthly.unionByName(usps_weekly))
    table = WeeklyLog(
        outputs.spark, outputs.path("postal_transactions"), stream_df.schema, "inv_date"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with _cache_batch(batch.distinct()) as new_df:
            history_df = _filter_to_batch_parcels(
                table.before(batch_id, build_week_filter(new_df, "inv_date")), new_df
            )
            table.append(new_df.subtract(history_df), batch_id)

    process_available_batches(stream_df, table.path, write_batch)
    return table.read().drop("week")


def raise_weight_alerts(
    shipment_archive: DataFrame, sku_specs: DataFrame, outputs: Outputs
) -> DataFrame:
    """Append an alert for each incoming shipment outside its weight range. SKU specs are read once per run."""
    ranges_df = stage(compliance.weight_ranges(sku_specs), "weight-ranges")
    table = outputs.table(
        "weight_alerts", compliance.weight_alerts(shipment_archive, ranges_df).schema
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.append_once(
            compliance.weight_alerts(batch, ranges_df), batch_part_name(batch_id)
        )

    process_available_batches(
        shipment_archive.select(*PARCEL_KEY, "inv_date", *UNIT_KEY, "weight"),
        table.path,
        write_batch,
    )
    return table.read()


def match_invoices_to_lines(
    ups_invoices: DataFrame, shipping_lines: DataFrame, outputs: Outputs
) -> DataFrame:
    """Join UPS invoice lines to single-unit order lines, in any arrival order, and append the matches.

    Each batch joins new invoices to all order lines so far and new order lines to earlier invoices, then
    appends its input to the history. Each match is emitted once, by the batch containing its later side.
    """
    invoices_df = ups_invoices.filter(has_text("tracking_number")).select(
        *PARCEL_KEY, "invoice_date", "net_amount"
    )
    lines_df = orders.one_unit_lines(shipping_lines).select(
        *PARCEL_KEY, "order_number", *UNIT_KEY, "order_date", "estimated_cost"
    )
    stream_df = invoices_df.unionByName(lines_df, allowMissingColumns=True)
    stream_df = stream_df.withColumn(
        "day", F.coalesce("invoice_date", "order_date")
    ).filter("day IS NOT NULL")

    def find_matches(
        invoice_source_df: DataFrame, line_source_df: DataFrame
    ) -> DataFrame:
        invoice_lines_df = invoice_source_df.filter("invoice_date IS NOT NULL").select(
            *invoices_df.columns
        )
        order_lines_df = line_source_df.filter("order_date IS NOT NULL").select(
            *lines_df.columns
        )
        return (
            skew_join(invoice_lines_df, order_lines_df, PARCEL_KEY)
            .filter(
                F.datediff("invoice_date", "order_date").between(0, MATCH_WINDOW_DAYS)
            )
            .select(
                *PARCEL_KEY,
                "order_number",
                *UNIT_KEY,
                "order_date",
                "invoice_date",
                "net_amount",
                "estimated_cost",
            )
        )

    arrival_log = WeeklyLog(
        outputs.spark, outputs.path("invoice_match_arrivals"), stream_df.schema, "day"
    )
    table = outputs.table("invoice_matches", find_matches(stream_df, stream_df).schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with _cache_batch(batch) as new_df:
            week_filter = build_week_filter(
                new_df, "invoice_date", before=MATCH_WINDOW_DAYS
            ) | build_week_filter(new_df, "order_date", after=MATCH_WINDOW_DAYS)
            history_df = _filter_to_batch_parcels(
                arrival_log.before(batch_id, week_filter), new_df
            )
            table.append_once(
                find_matches(new_df, history_df.unionByName(new_df)).unionByName(
                    find_matches(history_df, new_df)
                ),
                batch_part_name(batch_id),
            )
            arrival_log.append(new_df, batch_id)

    process_available_batches(stream_df, table.path, write_batch)
    return table.read()
