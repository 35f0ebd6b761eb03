"""What the carriers charged, against what shipping was estimated to cost when the order was taken."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspec.columns import (
    CHARGED_LINE_KEY,
    INVOICE_KEY,
    PARCEL_KEY,
    DIMENSION_COLS,
    UNIT_KEY,
)
from parcelspec.functions.arithmetic import relative_change, sum_or_zero, sum_or_null
from parcelspec.functions.dates import week_start
from parcelspec.functions.units import normalise_uom
from parcelspec.operators.joins import skew_join
from parcelspec.operators.ranking import first_per_key, descending, top_per_key
from parcelspec.operators.sequences import allocate_pro_rata
from parcelspec.rules.carriers import fedex_parcels, ups_parcels
from parcelspec.settings import Period
from parcelspec.storage.scratch import stage


def fedex_charges(invoices: DataFrame) -> DataFrame:
    """Of a parcel's FedEx lines on one day, only the largest counts."""
    return (
        fedex_parcels(invoices)
        .groupBy(*INVOICE_KEY)
        .agg(F.max("net_charge").alias("charge"))
    )


def ups_charges(invoices: DataFrame) -> DataFrame:
    """UPS bills freight, surcharges and corrections on separate lines, so they add up."""
    return (
        ups_parcels(invoices)
        .groupBy(*INVOICE_KEY)
        .agg(sum_or_null("net_amount").alias("charge"))
    )


def usps_charges(transactions: DataFrame) -> DataFrame:
    """The postal feeds overlap, so an equal amount on the same days counts once."""
    return transactions.select(*INVOICE_KEY, F.col("amount").alias("charge")).distinct()


def with_cost_change(costs: DataFrame) -> DataFrame:
    """Add the derived columns of the cost report."""
    return costs.withColumns(
        {
            "uom_norm": normalise_uom(),
            "cost_change": relative_change("cost", "estimated_cost"),
            "iso_week": F.weekofyear("inv_date"),
        }
    )


def shipment_costs(charges: DataFrame, lines: DataFrame, period: Period) -> DataFrame:
    """The period's charges per invoice day and single-unit line, beside the line's largest estimate.

    Charges are added up per parcel and day first, so a line meets at most one row per day of the period.
    """
    daily = charges.filter(period.covers("inv_date")).groupBy(*PARCEL_KEY, "inv_date")
    costs = (
        skew_join(lines, daily.agg(sum_or_null("charge").alias("charge")), PARCEL_KEY)
        .groupBy(*CHARGED_LINE_KEY)
        .agg(
            sum_or_null("charge").alias("cost"),
            F.max("estimated_cost").alias("estimated_cost"),
        )
    )
    return with_cost_change(costs).select(
        *CHARGED_LINE_KEY,
        "uom_norm",
        "cost",
        "estimated_cost",
        "cost_change",
        "iso_week",
    )


def find_savings(costs: DataFrame) -> DataFrame:
    """The costs below an estimate other than 0, by however little; the largest relative saving first."""
    relative = F.expr("(cost - estimated_cost) / abs(estimated_cost)")
    return costs.filter("cost < estimated_cost AND estimated_cost <> 0").orderBy(
        relative
    )


def allocate_freight(
    charges: DataFrame, packed_lines: DataFrame, modal_boxes: DataFrame
) -> DataFrame:
    """Each parcel's whole charge, spread to the cent over the units of the orders in it.

    Shares go by predicted weight if every unit in the parcel has one, and else by the number of units.
    A parcel that no line names keeps its charge in one `unmatched` row, so that no money is lost.
    """
    paid = (
        charges.groupBy(*PARCEL_KEY)
        .agg(sum_or_null("charge").alias("parcel_charge"))
        .dropna()
    )
    contents = packed_lines.groupBy(*PARCEL_KEY, "order_number", *UNIT_KEY).agg(
        F.sum("units").alias("units")
    )
    # Once staged their size is known, so the contents are not shuffled to meet weights that can be broadcast.
    weights = stage(
        modal_boxes.filter("weight > 0").select(*UNIT_KEY, "weight"), "weights"
    )
    weighed = skew_join(contents, weights, UNIT_KEY, "left").withColumn(
        "pounds", F.expr("units * weight")
    )
    contents = stage(weighed.drop("weight"), "contents")
    totals = contents.groupBy(*PARCEL_KEY).agg(
        F.expr("count(*) AS items"),
        F.expr("count(pounds) = count(*) AS by_weight"),
        F.expr("IF(count(pounds) = count(*), sum(pounds), sum(units)) AS whole"),
    )
    parcels = stage(paid.join(totals, list(PARCEL_KEY), "left"), "parcels")
    basis = "IF(by_weight, 'weight', 'units') AS basis"
    share = "IF(by_weight, pounds, units) / whole AS share"
    shares = skew_join(
        contents, parcels.filter("items IS NOT NULL"), PARCEL_KEY
    ).selectExpr(
        *PARCEL_KEY,
        "order_number",
        *UNIT_KEY,
        "units",
        basis,
        share,
        "parcel_charge",
        "items",
    )
    unmatched = parcels.filter("items IS NULL").selectExpr(
        *PARCEL_KEY,
        "parcel_charge",
        "'unmatched' AS basis",
        "1D AS share",
        "parcel_charge AS allocated",
    )
    allocated = allocate_pro_rata(
        shares, PARCEL_KEY, "parcel_charge", "share", "allocated", size="items"
    )
    return allocated.unionByName(unmatched, allowMissingColumns=True)


def build_claims(costs: DataFrame, modal_boxes: DataFrame) -> DataFrame:
    """Charges with the size and weight that the product should have had, as carriers want them."""
    return skew_join(costs, modal_boxes, UNIT_KEY, "left").selectExpr(
        "tracking_number",
        "fulfillment_number AS shipper_reference",
        *(f"{side} AS package_{side}" for side in DIMENSION_COLS),
        "weight AS billed_weight",
        "cost AS net_charge",
    )


def deduplicate_cost_log(cost_log: DataFrame) -> DataFrame:
    """Each charged line once. Weekly runs look two weeks back, so the log has most of them twice."""
    return first_per_key(
        cost_log, CHARGED_LINE_KEY, descending("run_date", "cost", "estimated_cost")
    )


def rank_overruns(cost_log: DataFrame, places: int) -> DataFrame:
    """Each week's SKUs whose shipping exceeded its estimates by the most dollars."""
    estimated = (
        deduplicate_cost_log(cost_log)
        .dropna(subset=["sku", "cost"])
        .filter("estimated_cost <> 0")
    )
    weekly = estimated.groupBy(week_start("inv_date").alias("week_start"), "sku").agg(
        F.count("*").alias("shipments"),
        sum_or_zero("cost").alias("total_cost"),
        sum_or_zero("estimated_cost").alias("total_estimated"),
        sum_or_zero("cost - estimated_cost").alias("overrun"),
    )
    ranked = top_per_key(
        weekly.filter("overrun > 0"),
        ["week_start"],
        [F.desc("overrun"), "sku"],
        places,
        "place",
    )
    return ranked.select("week_start", "place", *weekly.columns[1:])
