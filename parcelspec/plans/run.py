"""Dependency graph of the steps in a weekly run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspec.columns import NORMALISED_UNIT_KEY, PARCEL_KEY
from parcelspec.operators.joins import skew_join
from parcelspec.rules import (
    billing,
    box_model,
    carriers,
    catalog,
    changes,
    cleaning,
    completion,
    compliance,
    costs,
    orders,
    packing,
    postal,
    sales,
)
from parcelspec.session import run_concurrently
from parcelspec.settings import (
    DEFAULTS,
    Period,
    Settings,
    period_bitmask,
    enclosing_period,
)
from parcelspec.sources.tables import Source, open_tables
from parcelspec.storage.scratch import stage, stage_all

INVOICE_TABLES = ("fedex_invoices", "ups_invoices", "usps_monthly", "usps_weekly")


class WeeklyRun:
    """The intermediate DataFrames of a run, each built lazily from only the sources it needs.

    If `sku` is set, only that product's shipments are processed. Cleaning and the box model treat
    each SKU independently, so its results match those of a full run.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        settings: Settings = DEFAULTS,
        sku: str | None = None,
    ) -> None:
        self.spark = spark
        self.tables = open_tables(spark, source)
        self.settings = settings
        self.sku = sku

    def keep(self, *steps: str) -> None:
        """Materialize the given independent steps so that downstream steps can reuse the results."""
        for step, staged in zip(
            steps, stage_all(**{step: getattr(self, step) for step in steps})
        ):
            setattr(self, step, staged)

    @cached_property
    def usps_weekly(self) -> DataFrame:
        return self.tables["usps_weekly"]

    @cached_property
    def postal_transactions(self) -> DataFrame:
        return postal.get_recent_transactions(
            self.tables["usps_monthly"], self.usps_weekly, self.settings
        )

    @cached_property
    def boxes(self) -> DataFrame:
        return packing.parse_packed_boxes(self.tables["packed_boxes"])

    @cached_property
    def fedex_lines(self) -> DataFrame:
        return carriers.fedex_lines(
            self.tables["fedex_invoices"], self.settings.courier_period
        )

    @cached_property
    def ups_lines(self) -> DataFrame:
        return carriers.ups_lines(
            self.tables["ups_invoices"], self.settings.courier_period
        )

    @cached_property
    def usps_lines(self) -> DataFrame:
        return carriers.usps_lines(self.postal_transactions)

    @cached_property
    def ups_shipments(self) -> DataFrame:
        return billing.ups_shipments(self.ups_lines, self.boxes)

    def lines_and_boxes(self, *carrier_names: str) -> tuple[DataFrame, DataFrame]:
        """Stage the carriers' lines and the boxes used to fill missing measures, so each is scanned and parsed once."""
        lines = completion.gapped_lines(
            {name: getattr(self, f"{name}_lines") for name in carrier_names}
        )
        lines, self.boxes = stage_all(lines=lines, boxes=self.boxes)
        return lines, self.boxes

    @cached_property
    def parsed_feeds(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The FedEx and USPS lines, the packed boxes, and the UPS shipments (already filled from the boxes)."""
        self.tables.check(*INVOICE_TABLES, "packed_boxes")
        return *self.lines_and_boxes("fedex", "usps"), self.ups_shipments.drop(
            "dims_source"
        )

    @cached_property
    def carrier_shipments(self) -> DataFrame:
        lines, boxes, ups = self.parsed_feeds
        return completion.fill_lines_from_boxes(lines, boxes).unionByName(
            carriers.union_carriers({"ups": ups})
        )

    @cached_property
    def charges(self) -> DataFrame:
        self.tables.check(*INVOICE_TABLES)
        return carriers.union_carriers(
            {
                "fedex": costs.fedex_charges(self.tables["fedex_invoices"]),
                "ups": costs.ups_charges(self.tables["ups_invoices"]),
                "usps": costs.usps_charges(self.postal_transactions),
            }
        )

    @cached_property
    def single_unit_lines(self) -> DataFrame:
        lines = orders.single_unit_lines(
            self.tables["shipping_lines"], self.settings.order_period
        )
        return lines if self.sku is None else lines.filter(F.col("sku") == self.sku)

    @cached_property
    def single_unit_shipments(self) -> DataFrame:
        return orders.single_unit_shipments(
            completion.invoice_totals(*self.parsed_feeds), self.single_unit_lines
        )

    @cached_property
    def preferred_figures(self) -> DataFrame:
        return catalog.preferred_figures(
            catalog.get_supplier_specs(self.tables["sku_specs"])
        )

    @cached_property
    def newest(self) -> DataFrame:
        self.tables.check(*INVOICE_TABLES, "packed_boxes", "shipping_lines")
        feeds = [self.fedex_lines, self.ups_lines, self.usps_lines, self.boxes]
        if self.sku is not None:
            # Stage the lines so Spark knows their size and can broadcast a small set of parcels to avoid a shuffle.
            self.keep("single_unit_lines")
            parcels = self.single_unit_lines.select(*PARCEL_KEY).distinct()
            feeds = [
                skew_join(feed, parcels, PARCEL_KEY, "left_semi") for feed in feeds
            ]
        return orders.get_latest_shipments(
            billing.get_latest_billing(*feeds), self.single_unit_lines
        )

    @cached_property
    def filled(self) -> DataFrame:
        """Shipments with imputed measures. The first access joins all feeds; later steps reuse the staged result."""
        return cleaning.impute_missing_measures(self.newest)

    @cached_property
    def cleaned(self) -> DataFrame:
        return cleaning.impute_outliers(self.filled, self.settings.outlier_factor)

    @cached_property
    def modal_boxes(self) -> DataFrame:
        return box_model.modal_boxes(self.cleaned, self.settings.box_tolerance)

    @cached_property
    def supplier_specs(self) -> DataFrame:
        return catalog.supplier_specs(self.filled, self.preferred_figures)

    @cached_property
    def predictions(self) -> DataFrame:
        return compliance.check_prediction_limits(self.modal_boxes, self.supplier_specs)

    @cached_property
    def proposals(self) -> DataFrame:
        return compliance.base_unit_predictions(self.predictions)

    @cached_property
    def revenue(self) -> DataFrame:
        return sales.get_recent_entries(
            self.tables["order_revenue"], self.settings.revenue_period
        )

    @cached_property
    def sold(self) -> DataFrame:
        return sales.with_largest_sale(self.filled, self.revenue)

    @cached_property
    def history(self) -> DataFrame:
        return catalog.with_comparable_specs(self.sold, self.preferred_figures)

    @cached_property
    def monthly_sales(self) -> DataFrame:
        return sales.monthly_sales(self.sold)

    @cached_property
    def sales_months(self) -> list[str]:
        self.keep("monthly_sales")
        return sales.months_with_sales(self.monthly_sales)

    @cached_property
    def unit_trends(self) -> DataFrame:
        months = self.sales_months
        return sales.sales_by_unit(self.monthly_sales, months)

    @cached_property
    def unit_sales(self) -> DataFrame:
        """Each unit's sales trend, plus one column per report month and per additional month with sales."""
        months = self.sales_months
        return sales.sales_by_unit(
            self.monthly_sales, months, sorted({*months, *self.settings.report_months})
        )

    @cached_property
    def metrics(self) -> DataFrame:
        return compliance.metrics(
            catalog.with_comparable_specs(self.cleaned, self.preferred_figures)
        )

    @cached_property
    def compliance(self) -> DataFrame:
        tasks = (partial(stage, self.metrics, "metrics"), lambda: self.unit_sales)
        metrics, unit_sales = run_concurrently(self.spark, tasks)
        return metrics.join(
            unit_sales.drop("months_sold"), list(NORMALISED_UNIT_KEY), "left"
        )

    @cached_property
    def shipment_costs(self) -> DataFrame:
        costs_df = costs.shipment_costs(
            self.charges, self.single_unit_lines, self.settings.cost_period
        )
        return costs_df.withColumn("run_date", F.lit(self.settings.run_date))

    @cached_property
    def proposed_changes(self) -> DataFrame:
        return changes.proposed_changes(
            self.proposals, self.tables["sku_specs"], self.settings.run_date
        )

    @cached_property
    def logged_costs(self) -> DataFrame:
        return costs.with_cost_change(self.tables["cost_log"])

    @cached_property
    def logged_changes(self) -> DataFrame:
        return changes.logged_changes(self.tables["prediction_log"])


def build_batched_runs(
    spark: SparkSession, source: Source, settings: Sequence[Settings]
) -> list[WeeklyRun]:
    """Build a small batch of runs, one per `settings` entry, staging their latest invoices in one pass over the feeds.

    The lookback windows of nearby run dates mostly overlap, so each row is tagged with a bitmask of the
    runs it belongs to, and is parsed and shuffled once for the whole batch.
    """
    tables = open_tables(spark, source)
    tables.check(*INVOICE_TABLES, "packed_boxes", "shipping_lines")
    runs = [WeeklyRun(spark, tables, cfg) for cfg in settings]
    courier_periods = [cfg.courier_period for cfg in settings]
    order_periods = [cfg.order_period for cfg in settings]

    def filter_and_tag_runs(lines: DataFrame, periods: Sequence[Period]) -> DataFrame:
        return lines.withColumn("runs", period_bitmask(periods, "inv_date")).filter(
            "runs > 0"
        )

    def get_postal_lines(table: str, periods: Sequence[Period]) -> DataFrame:
        return filter_and_tag_runs(
            carriers.usps_lines(postal.parse_transactions(tables[table])), periods
        )

    fedex = filter_and_tag_runs(
        carriers.fedex_lines(
            tables["fedex_invoices"], enclosing_period(courier_periods)
        ),
        courier_periods,
    )
    ups = filter_and_tag_runs(
        carriers.ups_lines(tables["ups_invoices"], enclosing_period(courier_periods)),
        courier_periods,
    )
    monthly = get_postal_lines(
        "usps_monthly", [cfg.postal_monthly_period for cfg in settings]
    )
    weekly = get_postal_lines(
        "usps_weekly", [cfg.postal_weekly_period for cfg in settings]
    )
    billed = billing.get_latest_billing(
        fedex, ups, monthly.unionByName(weekly), runs[0].boxes, len(runs)
    )
    lines = orders.single_unit_lines(
        tables["shipping_lines"], enclosing_period(order_periods), order_periods
    )
    latest_shipments = stage(
        orders.get_latest_shipments(billed, lines, by_run=True), "newest"
    )
    for run_index, run in enumerate(runs):
        run.newest = latest_shipments.filter(F.col("run") == run_index).drop("run")
    return runs
