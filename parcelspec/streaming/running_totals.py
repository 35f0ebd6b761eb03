"""Stateful streaming aggregations that upsert each micro-batch's changes into a table.

All use partial aggregation before the shuffle, so a hot key costs one state update per task and batch.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspec.columns import MEASURE_COLS, SHIPMENT_KEY, UNIT_KEY
from parcelspec.functions.arithmetic import sum_or_zero
from parcelspec.functions.dates import week_start
from parcelspec.rules import archive, box_model
from parcelspec.rules.carriers import union_carriers
from parcelspec.sinks.datasets import KeyedDataset
from parcelspec.sinks.outputs import Outputs
from parcelspec.streaming.batches import process_available_batches


def upsert_latest_invoices(
    shipment_archive: DataFrame, outputs: Outputs, state_partitions: int | None = None
) -> DataFrame:
    """Upsert the latest billing record for each shipment, regardless of arrival order."""
    latest_df = (
        archive.filter_identified_records(shipment_archive)
        .groupBy(*SHIPMENT_KEY)
        .agg(
            F.max(F.struct(*archive.RECENCY_COLUMNS)).alias("newest"),
            F.count("*").alias("records"),
        )
        .select(
            *SHIPMENT_KEY,
            *(f"newest.{name}" for name in ("tran_date", "inv_date", *MEASURE_COLS)),
            "records",
        )
    )
    table = KeyedDataset(
        outputs.spark, outputs.path("newest_invoices"), latest_df.schema, SHIPMENT_KEY
    )
    process_available_batches(
        latest_df,
        table.path,
        lambda updates_df, _: table.upsert(updates_df),
        state_partitions,
    )
    return table.read()


def update_weekly_spend(
    fedex_invoices: DataFrame,
    ups_invoices: DataFrame,
    outputs: Outputs,
    state_partitions: int | None = None,
) -> DataFrame:
    """Update the weekly spend per carrier. Late-arriving lines count toward the week of their invoice date."""
    invoice_lines_df = union_carriers(
        {
            "fedex": fedex_invoices.selectExpr("invoice_date", "net_charge AS amount"),
            "ups": ups_invoices.selectExpr("invoice_date", "net_amount AS amount"),
        }
    )
    spend_df = (
        invoice_lines_df.filter("invoice_date IS NOT NULL")
        .groupBy("carrier", week_start("invoice_date").alias("week_start"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("amount") < 0).alias("credit_count"),
            sum_or_zero("amount").alias("total_amount"),
            F.max("amount").alias("largest_amount"),
        )
    )
    table = KeyedDataset(
        outputs.spark,
        outputs.path("weekly_spend"),
        spend_df.schema,
        ["carrier", "week_start"],
    )
    process_available_batches(
        spend_df,
        table.path,
        lambda updates_df, _: table.upsert(updates_df),
        state_partitions,
    )
    return table.read()


def update_modal_boxes(
    shipment_archive: DataFrame,
    outputs: Outputs,
    tolerance: Decimal,
    state_partitions: int | None = None,
) -> DataFrame:
    """Update the most frequent box type for each unit, without removing outliers.

    A box type's count and girth never decrease, so only a type updated by the batch can become the new
    mode. It is therefore enough to compare the top-ranked updated type with the stored mode.
    """
    box_types_df = box_model.aggregate_box_types(
        archive.measured_records(shipment_archive), tolerance
    )
    sort_order = box_model.most_frequent_first()
    table = KeyedDataset(
        outputs.spark,
        outputs.path("modal_boxes"),
        box_types_df.schema,
        UNIT_KEY,
        sort_order,
    )
    process_available_batches(
        box_types_df,
        table.path,
        lambda updates_df, _: table.upsert(box_model.select_modal_types(updates_df)),
        state_partitions,
    )
    return box_model.round_for_publishing(table.read())
