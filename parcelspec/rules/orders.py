"""Identify parcels with exactly one unit of one product, the only ones whose weight can be attributed to it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspec.columns import (
    INVOICE_KEY,
    MEASURE_COLS,
    PARCEL_KEY,
    SHIPMENT_KEY,
    UNIT_KEY,
)
from parcelspec.functions.text import has_text, read_number
from parcelspec.functions.units import normalise_uom
from parcelspec.operators.joins import skew_join
from parcelspec.operators.ranking import first_per_key
from parcelspec.settings import Period


def one_unit_lines(shipping_lines: DataFrame) -> DataFrame:
    """Keep lines with a tracking number whose ordered quantity is exactly one unit. Supports streaming input."""
    lines = shipping_lines.filter(has_text("tracking_number")).filter(
        "uom_quantity = quantity AND quantity <> 0"
    )
    return lines.withColumn("estimated_cost", read_number("estimated_cost"))


def packed_lines(shipping_lines: DataFrame) -> DataFrame:
    """Return product lines that have a tracking number, with their quantity converted to `units`."""
    product_lines = shipping_lines.filter(
        "sku IS NOT NULL AND quantity > 0 AND uom_quantity > 0"
    )
    return product_lines.filter(has_text("tracking_number")).withColumn(
        "units", F.expr("quantity / uom_quantity")
    )


def find_single_sku_orders(
    shipping_lines: DataFrame, period: Period, run_periods: Sequence[Period] = ()
) -> DataFrame:
    """Find orders with exactly one distinct SKU in the period. Fee lines without a SKU are ignored.

    `run_periods` are sub-periods to evaluate separately. If given, the result has a `runs` bitmask column
    with a bit set for each sub-period in which the order qualifies.
    """

    def is_single_sku(sku: Column) -> Column:
        return F.min(sku) == F.max(sku)

    orders = shipping_lines.filter(period.covers("order_date")).groupBy("order_number")
    if not run_periods:
        return (
            orders.agg(is_single_sku(F.col("sku")).alias("one_sku"))
            .filter("one_sku")
            .select("order_number")
        )
    skus_by_run = (
        F.when(run_period.covers("order_date"), F.col("sku"))
        for run_period in run_periods
    )
    run_mask = sum(
        F.when(is_single_sku(sku), 1 << run_index).otherwise(0)
        for run_index, sku in enumerate(skus_by_run)
    )
    return orders.agg(run_mask.alias("runs")).filter("runs > 0")


def single_unit_lines(
    shipping_lines: DataFrame, period: Period, run_periods: Sequence[Period] = ()
) -> DataFrame:
    """Return the single-unit lines of the orders from `find_single_sku_orders`, regardless of line date.

    Includes the `runs` bitmask if `run_periods` is given. Duplicates are kept.
    """
    orders = find_single_sku_orders(shipping_lines, period, run_periods)
    return skew_join(
        one_unit_lines(shipping_lines),
        orders,
        ["order_number"],
        "inner" if run_periods else "left_semi",
    ).select(
        *orders.columns,
        "fulfillment_number",
        *PARCEL_KEY,
        *UNIT_KEY,
        "uom_quantity",
        "estimated_cost",
    )


def join_invoices_to_units(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each invoice to the units on its parcel's single-unit lines, with an `order_lines` count per unit."""
    units = lines.groupBy(*PARCEL_KEY, *UNIT_KEY, "uom_quantity").agg(
        F.count("*").alias("order_lines")
    )
    return skew_join(invoices, units, PARCEL_KEY)


def single_unit_shipments(invoice_totals: DataFrame, lines: DataFrame) -> DataFrame:
    """Return every invoice for the single-unit lines, with its maximum measures and `invoice_rank`.

    The rank is 1 plus the number of (carrier row, order line) pairs invoiced later for the same parcel,
    ship date and unit. Pairs are counted by multiplication and never materialized. A rank that
    overflows 64 bits is null.
    """
    later_invoices_window = (
        Window.partitionBy("tran_date", *PARCEL_KEY, *UNIT_KEY)
        .orderBy(F.unix_date("inv_date").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    rank = 1 + F.zeroifnull(
        F.sum(F.col("corrections").cast("decimal(19)") * F.col("order_lines")).over(
            later_invoices_window
        )
    )
    return join_invoices_to_units(invoice_totals, lines).select(
        *INVOICE_KEY,
        *UNIT_KEY,
        "uom_quantity",
        *MEASURE_COLS,
        rank.try_cast("bigint").alias("invoice_rank"),
    )


def get_latest_shipments(
    latest_billing: DataFrame, lines: DataFrame, by_run: bool = False
) -> DataFrame:
    """Return one row per parcel, SKU and normalized unit, with the measures from the parcel's latest invoice.

    Measures belong to the parcel rather than the line, so the latest invoice is selected before the join.
    Remaining duplicates are resolved by lowest `uom_code`, then lowest `uom_quantity`. With `by_run`,
    each invoice `run` is deduplicated separately, using the lines whose `runs` bitmask includes it.
    """
    billed_lines = skew_join(
        lines.dropna(subset=list(UNIT_KEY)), latest_billing, PARCEL_KEY
    ).withColumn("uom_norm", normalise_uom())
    dedup_keys = SHIPMENT_KEY
    if by_run:
        billed_lines = billed_lines.filter("bit_get(runs, run) = 1")
        dedup_keys = (*SHIPMENT_KEY, "run")
    return first_per_key(billed_lines, dedup_keys, ["uom_code", "uom_quantity"]).select(
        *dedup_keys, "uom_code", "uom_quantity", "tran_date", "inv_date", *MEASURE_COLS
    )
