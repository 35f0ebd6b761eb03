"""Source data quality audits for troubleshooting unexpected predictions or costs."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from parcelspec.plans.run import WeeklyRun
from parcelspec.rules import audits, billing, carriers, catalog, costs, groups, postal
from parcelspec.settings import DEFAULTS, Settings
from parcelspec.sinks.outputs import Folder, Outputs
from parcelspec.sources.schemas import FEED_SCHEMAS
from parcelspec.sources.tables import Source, open_tables


def source_rejects(
    spark: SparkSession, source: Source, output: Folder = None
) -> DataFrame:
    """Quarantine rows with an unparseable date, number or size, and count each invalid value."""
    tables = open_tables(spark, source)
    tables.check(*audits.EXPECTED_FORMATS)
    rejected_dfs = (
        audits.find_rejected_rows(name, tables[name])
        for name in audits.EXPECTED_FORMATS
    )
    quarantine = Outputs(spark, output).quarantine()
    quarantine.overwrite(reduce(DataFrame.unionByName, rejected_dfs))
    return audits.summarize_rejects(quarantine.read())


def source_null_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls, blanks and zeros in every column of the eight feeds."""
    tables = open_tables(spark, source)
    tables.check(*FEED_SCHEMAS)
    return audits.count_missing_values({name: tables[name] for name in FEED_SCHEMAS})


def usps_feed_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the weekly and monthly USPS statements by parcel and date."""
    tables = open_tables(spark, source)
    return postal.reconcile(tables["usps_monthly"], tables["usps_weekly"])


def invoice_match_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the parcels and spend covered by the single-unit rule, and those that match no order."""
    run = WeeklyRun(spark, source, settings)
    return audits.invoice_matches(
        run.charges, run.tables["shipping_lines"], run.single_unit_lines
    )


def invoice_delay_profile(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile invoice delays and how much the cost report's lookback misses. Excludes FedEx, which has no ship date."""
    run = WeeklyRun(spark, source, settings)
    charges = {
        "ups": costs.ups_charges(run.tables["ups_invoices"]),
        "usps": costs.usps_charges(run.postal_transactions),
    }
    return audits.summarize_invoice_delays(
        carriers.union_carriers(charges), settings.cost_days
    )


def billed_weight_audit(
    spark: SparkSession,
    source: Source,
    volume_divisor: Decimal = Decimal(carriers.UPS_VOLUME_DIVISOR),
) -> DataFrame:
    """Compare UPS billed weights with the expected weight of each packed box to find overbilling worth a claim."""
    run = WeeklyRun(spark, source)
    parcels = carriers.ups_parcels(run.tables["ups_invoices"])
    return billing.audit_billed_weights(
        parcels, run.boxes, Decimal(str(volume_divisor))
    )


def spec_coverage_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find ordered units whose supplier specs are missing, conflicting or lack a weight."""
    tables = open_tables(spark, source)
    return catalog.find_coverage_gaps(
        tables["shipping_lines"], catalog.get_supplier_specs(tables["sku_specs"])
    )


def shared_parcel_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group orders connected by shared parcels, whose weight and cost cannot be attributed to a single order."""
    return groups.group_orders_by_shared_parcel(
        open_tables(spark, source)["shipping_lines"]
    )
