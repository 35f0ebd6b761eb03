"""The full weekly batch job and standalone jobs for each of its outputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspec.columns import MEASURE_COLS, UNIT_KEY
from parcelspec.functions.arithmetic import sum_or_zero
from parcelspec.plans import publishing
from parcelspec.plans.run import WeeklyRun, build_batched_runs
from parcelspec.rules import catalog, costs, orders
from parcelspec.session import run_concurrently
from parcelspec.settings import DEFAULTS, Settings
from parcelspec.sinks.outputs import Folder, Outputs
from parcelspec.sources.schemas import FEED_SCHEMAS
from parcelspec.sources.tables import Source, open_tables
from parcelspec.streaming.drop_folder import (
    DropFolder,
    read_ingested_rows,
    load_statements,
)

# Number of replay dates per scan of the feeds. Each date widens the rows, and an interruption loses the whole batch.
DATES_PER_PASS = 4


def weekly_batch(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder = None,
    drop: DropFolder | None = None,
) -> DataFrame:
    """Run the weekly pipeline, from drop folder ingestion to publishing all datasets and logs.

    Returns control totals for the written data, one row per output. Safe to rerun after a failure or
    for the same date: datasets are fully overwritten and log appends are idempotent per date.
    """
    run = WeeklyRun(spark, source, settings)
    outputs = Outputs(spark, output)

    def ingest_statements() -> None:
        if drop is not None:
            load_statements(spark, drop, outputs, settings.run_date)
        run.usps_weekly = run.usps_weekly.unionByName(read_ingested_rows(outputs))

    def materialize_predictions() -> None:
        # Cleaned shipments only feed per-unit aggregates, so the parcel columns can be pruned.
        run.cleaned = run.cleaned.select(*UNIT_KEY, "uom_norm", *MEASURE_COLS)
        run.keep("cleaned", "sold")
        run.keep("predictions")

    with outputs.journal("weekly_batch", run_date=settings.run_date):
        run.tables.check(*FEED_SCHEMAS, "cost_log", "prediction_log")
        # Ingesting a few statement files leaves most cores idle, so build independent staging tables concurrently.
        run.single_unit_lines = run.single_unit_lines.drop("order_number")
        run_concurrently(
            spark,
            [
                ingest_statements,
                partial(run.keep, "single_unit_lines", "preferred_figures"),
            ],
        )

        log_init_steps = (
            publishing.open_prediction_history,
            publishing.open_cost_log,
            publishing.open_change_log,
        )
        run_concurrently(
            spark,
            [
                materialize_predictions,
                *(partial(step, run, outputs) for step in log_init_steps),
            ],
        )

        publish_steps = {
            "compliance_report": publishing.publish_compliance,
            "catalog_upload_export": publishing.publish_upload,
            "shipment_history": publishing.publish_history,
            "sku_predictions": publishing.publish_predictions,
            "shipment_costs": publishing.append_costs,
            "spec_change_report": publishing.append_changes,
        }
        write_steps = (*publish_steps.values(), publishing.append_predictions)
        results = run_concurrently(
            spark, (partial(step, run, outputs) for step in write_steps)
        )
    return _compute_control_totals(spark, dict(zip(publish_steps, results)))


def _compute_control_totals(
    spark: SparkSession, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the row count, distinct SKU count and total weight or cost per dataset, including empty ones."""
    projections = (
        df.select(
            F.lit(name), F.lit(1), "sku", "cost" if "cost" in df.columns else "weight"
        )
        for name, df in datasets.items()
    )
    dataset_names = spark.range(1).select(
        F.explode(F.lit(list(datasets))).alias("dataset")
    )
    return (
        reduce(DataFrame.union, projections)
        .toDF("dataset", "row", "sku", "figure")
        .unionByName(dataset_names, allowMissingColumns=True)
        .groupBy("dataset")
        .agg(
            F.count("row").alias("row_count"),
            F.count_distinct("sku").alias("sku_count"),
            sum_or_zero("figure").alias("total"),
        )
    )


def shipment_history(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder = None,
) -> DataFrame:
    """Publish all usable single-unit shipments with their sales data, including outliers, for manual review."""
    return publishing.publish_history(
        WeeklyRun(spark, source, settings), Outputs(spark, output)
    )


def sku_predictions(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder = None,
) -> DataFrame:
    """Publish each unit's predicted weight and dimensions, with alerts for supplier limit violations."""
    return publishing.publish_predictions(
        WeeklyRun(spark, source, settings), Outputs(spark, output)
    )


def compliance_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder = None,
) -> DataFrame:
    """Publish each unit's compliance flags with its sales, so costly violations can be prioritized.

    Writes all months with sales, but returns only the run month and the previous three.
    """
    report = publishing.publish_compliance(
        WeeklyRun(spark, source, settings), Outputs(spark, output)
    )
    return publishing.select_report_months(report, settings)


def catalog_upload_export(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder = None,
) -> DataFrame:
    """Export base-unit predictions as similarly sized CSV files within the catalog's upload limit."""
    return publishing.publish_upload(
        WeeklyRun(spark, source, settings), Outputs(spark, output)
    )


def prediction_history_append(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder = None,
) -> DataFrame:
    """Append the run's base-unit predictions to the prediction history and return the full history.

    The append runs twice. The second attempt checks against the stored history, so it is a no-op
    unless rows are missing.
    """
    run = WeeklyRun(spark, source, settings)
    outputs = Outputs(spark, output)
    run.keep("proposals")
    publishing.open_prediction_history(run, outputs)
    publishing.append_predictions(run, outputs)
    return publishing.append_predictions(run, outputs)


def spec_change_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder = None,
) -> DataFrame:
    """Log the differences between the run's predictions and the catalog's published weights and dimensions."""
    return publishing.append_changes(
        WeeklyRun(spark, source, settings), Outputs(spark, output)
    )


def shipment_costs(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder = None,
) -> DataFrame:
    """Log invoiced versus estimated shipping costs for single-unit parcels from the last two weeks."""
    return publishing.append_costs(
        WeeklyRun(spark, source, settings), Outputs(spark, output)
    ).drop("run_date")


def weekly_cost_savings(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the run's parcels that cost less than estimated, for review before logging."""
    return costs.find_savings(
        WeeklyRun(spark, source, settings).shipment_costs.drop("run_date")
    )


def claim_export(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder = None,
) -> DataFrame:
    """Export recent charges with each product's predicted box in the carrier claim format."""
    run = WeeklyRun(spark, source, settings)
    claims = costs.build_claims(run.shipment_costs, run.modal_boxes)
    return Outputs(spark, output).export("carrier_claims", settings.run_date, claims)


def freight_cost_allocation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate each parcel's charge across its orders and products, so mixed orders are also assigned a cost."""
    run = WeeklyRun(spark, source, settings)
    return costs.allocate_freight(
        run.charges, orders.packed_lines(run.tables["shipping_lines"]), run.modal_boxes
    )


def catalog_upsert(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder = None,
) -> DataFrame:
    """Upsert base-unit predictions into the catalog table, which is initialized from the published specs."""
    run = WeeklyRun(spark, source, settings)
    catalog_table = Outputs(spark, output).catalog()
    catalog_table.append_once(catalog.build_initial_catalog(run.tables["sku_specs"]))
    catalog_table.overwrite(
        catalog.upsert_predictions(catalog_table.read(), run.proposals)
    )
    return catalog_table.read()


def cost_log_upsert(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder = None,
) -> DataFrame:
    """Upsert the run's costs into a ledger that, unlike the cost log, has one row per charged line."""
    run = WeeklyRun(spark, source, settings)
    ledger = Outputs(spark, output).cost_ledger()
    if not ledger.exists():
        ledger.upsert(costs.deduplicate_cost_log(run.tables["cost_log"]))
    ledger.upsert(run.shipment_costs)
    return ledger.read()


def past_runs_replay(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder = None,
    run_dates: Sequence[date] = (),
    redo: bool = False,
) -> DataFrame:
    """Recompute predictions from the invoices known as of each run date. Defaults to the last three runs.

    Skips dates already stored, so an interrupted replay can resume. Set `redo` to overwrite them.
    """
    tables = open_tables(spark, source)
    replay_table = Outputs(spark, output).replayed_runs()
    days = sorted(
        set(run_dates)
        or {settings.run_date - timedelta(weeks=offset) for offset in range(3)}
    )

    def replay_run(run: WeeklyRun) -> None:
        run_date = run.settings.run_date
        replay_table.overwrite(
            run.modal_boxes.withColumn("run_date", F.lit(run_date)), str(run_date)
        )

    completed = {} if redo else replay_table.parts()
    pending = (
        replace(settings, run_date=day, ignore_later_invoices=True)
        for day in days
        if str(day) not in completed
    )
    for batch in batched(pending, DATES_PER_PASS):
        run_concurrently(
            spark,
            (
                partial(replay_run, run)
                for run in build_batched_runs(spark, tables, batch)
            ),
        )
    return replay_table.read([str(day) for day in days])
