"""Sales metrics for single-unit shipments, used to gauge the impact of an incorrect weight or size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspec.columns import NORMALISED_UNIT_KEY, PARCEL_KEY
from parcelspec.functions.arithmetic import round_half_even, sum_or_zero
from parcelspec.functions.dates import year_month
from parcelspec.operators.joins import fan_out_join, skew_join
from parcelspec.operators.ranking import first_per_key, descending, ascending
from parcelspec.settings import Period

SALE_COLUMNS = ("sales_status", "total_sales", "total_cost")


def get_recent_entries(order_revenue: DataFrame, period: Period) -> DataFrame:
    """Return the period's sales and refund entries, with their parcel and SKU."""
    entries = order_revenue.filter(period.covers("ordered_at"))
    return entries.select(*PARCEL_KEY, F.col("parent_sku").alias("sku"), *SALE_COLUMNS)


def join_revenue_entries(shipments: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each shipment to every entry for its parcel and SKU. The SKU match is null-safe to include fee lines."""
    null_safe_sku = F.struct("sku")
    keyed_entries = entries.select(
        *PARCEL_KEY, null_safe_sku.alias("item"), *SALE_COLUMNS
    )
    return fan_out_join(
        shipments.withColumn("item", null_safe_sku),
        keyed_entries,
        [*PARCEL_KEY, "item"],
    ).drop("item")


def with_largest_sale(shipments: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each shipment to its largest entry, so refunds and duplicates add no rows. Amounts default to 0."""
    join_keys = [*PARCEL_KEY, "sku"]
    largest_sales = first_per_key(
        entries,
        join_keys,
        [*descending("total_sales", "total_cost"), *ascending("sales_status")],
    )
    return shipments.join(largest_sales, join_keys, "left").fillna(
        0, ["total_sales", "total_cost"]
    )


def monthly_sales(history: DataFrame) -> DataFrame:
    """Sum sales per unit and ship month, excluding months that total 0."""
    return (
        history.groupBy(
            *NORMALISED_UNIT_KEY, F.trunc("tran_date", "month").alias("month")
        )
        .agg(sum_or_zero("total_sales").alias("total_sales"))
        .filter("total_sales <> 0")
        .select(
            *NORMALISED_UNIT_KEY,
            year_month("month").alias("year_month"),
            F.year("month").alias("sales_year"),
            F.date_format("month", "MMMM").alias("month_name"),
            "total_sales",
        )
    )


def months_with_sales(monthly_totals: DataFrame) -> list[str]:
    """Return the sorted months that have sales. Safe to collect: one row per month, regardless of data volume."""
    return sorted(
        row.year_month
        for row in monthly_totals.select("year_month").distinct().collect()
    )


def month_column(month: str) -> str:
    return "sales_" + month.replace("-", "_")


def sales_by_unit(
    monthly_totals: DataFrame, months: Sequence[str], pivot_months: Sequence[str] = ()
) -> DataFrame:
    """Pivot each unit's sales over `pivot_months`, and add `months_sold` and the `trend` over all `months`.

    The trend is the mean month-over-month change since the unit's first sale, with months without sales
    forward-filled. Those months contribute a change of 0, so no cross join of units and months is needed:
    the changes between the unit's months with sales are summed and divided by the months since its first.
    """
    previous_sales = F.lag("total_sales").over(
        Window.partitionBy(*NORMALISED_UNIT_KEY).orderBy("year_month")
    )
    month_literals = ", ".join(f"'{month}'" for month in sorted(months))
    months_since_first = (
        f"{len(months)} - min(array_position(array({month_literals}), year_month))"
    )
    mean_change = f"coalesce(try_divide(sum((total_sales - earlier) / earlier), {months_since_first}), 0)"
    pivot_cols = (
        sum_or_zero(f"IF(year_month = '{month}', total_sales, NULL)").alias(
            month_column(month)
        )
        for month in pivot_months
    )
    # Round to nine decimals first, so repeating fractions that sum to an exact half are treated as a tie.
    trend = round_half_even(f"round({mean_change}, 9)")
    return (
        monthly_totals.withColumn("earlier", previous_sales)
        .groupBy(*NORMALISED_UNIT_KEY)
        .agg(
            *pivot_cols,
            F.count("*").cast("int").alias("months_sold"),
            trend.alias("trend"),
        )
    )


def margin_after_shipping(
    shipments: DataFrame, entries: DataFrame, charges: DataFrame
) -> DataFrame:
    """Compute sales minus cost of goods and freight per unit, using only parcels with a single shipment row."""
    single_item_parcels = shipments.groupBy(*PARCEL_KEY).count().filter("count = 1")
    freight = charges.groupBy(*PARCEL_KEY).agg(sum_or_zero("charge").alias("shipping"))
    parcels_with_freight = single_item_parcels.join(
        freight, list(PARCEL_KEY), "left"
    ).fillna(0, ["shipping"])
    margin_expr = "total_sales - total_cost - shipping"
    return (
        skew_join(
            with_largest_sale(shipments, entries), parcels_with_freight, PARCEL_KEY
        )
        .groupBy(*NORMALISED_UNIT_KEY)
        .agg(
            F.count("*").alias("shipments"),
            sum_or_zero("total_sales").alias("total_sales"),
            sum_or_zero("total_cost").alias("total_cost"),
            sum_or_zero("shipping").alias("total_shipping"),
            sum_or_zero(margin_expr).alias("margin"),
            F.expr(f"count_if({margin_expr} < 0)").alias("losing_shipments"),
        )
    )
