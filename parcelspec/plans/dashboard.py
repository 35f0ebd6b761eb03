"""Queries that serve the dashboard.

If `published` (the weekly run's output directory) is given, queries read its CSV datasets and do not access
the source. Otherwise results are computed from the source tables. An omitted or empty filter matches all
rows. If a `view` is given, the table is searched, filtered, sorted and numbered, and one page is
returned; the export contains all pages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelspec.operators.browsing import ROW_NO, TableView, parse_sort_keys
from parcelspec.plans import publishing
from parcelspec.plans.publishing import PublishedDatasets
from parcelspec.plans.run import WeeklyRun
from parcelspec.rules import views
from parcelspec.session import run_concurrently
from parcelspec.settings import DEFAULTS, Settings
from parcelspec.sinks.outputs import Folder, Outputs
from parcelspec.sources.tables import Source
from parcelspec.storage.scratch import stage

Exporter = Callable[[DataFrame], DataFrame]


def _load_datasets(
    spark: SparkSession,
    source: Source,
    published: Folder,
    settings: Settings = DEFAULTS,
    sku: str | None = None,
) -> PublishedDatasets | WeeklyRun:
    return (
        PublishedDatasets(Outputs(spark, published))
        if published
        else WeeklyRun(spark, source, settings, sku)
    )


def _make_exporter(
    spark: SparkSession, output: Folder, name: str, settings: Settings, *subject: str
) -> Exporter:
    return partial(
        Outputs(spark, output).export, name, settings.run_date, subject=subject
    )


def _apply_view_and_export(
    df: DataFrame,
    view: TableView | None,
    export: Exporter | None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Return the full table, or the page selected by `view`. Exported data is computed once and then read back."""
    if view is None:
        df = df.orderBy(*parse_sort_keys(order)) if order else df
        return export(df) if export else df
    if export is None:
        return view.one_page(df, order)
    return (
        export(view.all_rows(df, order))
        .filter(view.page_number() == view.page)
        .orderBy(ROW_NO)
    )


def dashboard_load(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    published: Folder = None,
) -> DataFrame:
    """Load the five published datasets and list each filter's options with their row counts.

    If `published` is not given, the datasets are first published to scratch space.
    """
    outputs = Outputs(spark, published)
    if not published:
        run = WeeklyRun(spark, source, settings)
        run.keep("cleaned", "sold", "preferred_figures")
        steps = (
            publishing.publish_compliance,
            publishing.publish_history,
            publishing.publish_predictions,
            publishing.open_change_log,
            publishing.open_cost_log,
        )
        run_concurrently(spark, (partial(step, run, outputs) for step in steps))
    datasets = PublishedDatasets(outputs)
    return views.list_filter_options(
        datasets.filled,
        datasets.predictions,
        datasets.compliance,
        datasets.logged_changes,
        datasets.logged_costs,
    )


def sku_history_download(
    spark: SparkSession,
    source: Source,
    sku: str,
    unit: str = "",
    settings: Settings = DEFAULTS,
    output: Folder = None,
    published: Folder = None,
    view: TableView | None = None,
) -> DataFrame:
    """Look up one SKU's shipments, optionally filtered by unit, and write them to a dated export."""
    df = views.sku_history(
        _load_datasets(spark, source, published, settings, sku).filled, sku, unit
    )
    export = _make_exporter(spark, output, "sku_history", settings, sku, unit or "all")
    if view is not None:
        return _apply_view_and_export(df, view, export)
    # Rebalancing writes one file for a typical SKU and several for a best seller.
    export(df.drop("uom_quantity").hint("rebalance"))
    return df


def sku_prediction_download(
    spark: SparkSession,
    source: Source,
    sku: str,
    unit: str = "",
    settings: Settings = DEFAULTS,
    output: Folder = None,
    published: Folder = None,
) -> DataFrame:
    """Look up one SKU's predictions, optionally filtered by unit, and write a dated export if there are any."""
    predictions = _load_datasets(spark, source, published, settings, sku).predictions
    df = stage(views.sku_prediction(predictions, sku, unit), "sku_prediction")
    if not df.isEmpty():
        _make_exporter(spark, output, "sku_prediction", settings, sku, unit or "all")(
            df.drop("uom_code", "uom_quantity")
        )
    return df


def sku_measure_histograms(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    published: Folder = None,
) -> DataFrame:
    """Compute histograms of each SKU's billed weights and dimensions, per unit and across all its units."""
    return views.measure_histograms(
        _load_datasets(spark, source, published, settings).filled
    )


def spec_limits(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    published: Folder = None,
) -> DataFrame:
    """Return each predicted measure with its lower and upper limits."""
    return views.prediction_limits(
        _load_datasets(spark, source, published, settings).predictions
    )


def compliance_flag_shares(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    published: Folder = None,
) -> DataFrame:
    """Compute the count and share of units for each weight flag and each size flag."""
    return views.flag_shares(_load_datasets(spark, source, published, settings).metrics)


def compliance_table(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    published: Folder = None,
    weight_flags: Sequence[str] = (),
    dim_flags: Sequence[str] = (),
    output: Folder = None,
    view: TableView | None = None,
) -> DataFrame:
    """Return limits, recent sales and trend for units with the selected flags. Export to CSV if `output` is set."""
    report = publishing.select_report_months(
        _load_datasets(spark, source, published, settings).compliance, settings
    )
    export = (
        _make_exporter(spark, output, "compliance_table", settings) if output else None
    )
    return _apply_view_and_export(
        views.compliance_table(report, weight_flags, dim_flags), view, export
    )


def _changes(
    spark: SparkSession,
    source: Source,
    published: Folder,
    dates: Sequence[date],
    weeks: Sequence[int],
) -> DataFrame:
    return views.apply_filters(
        _load_datasets(spark, source, published).logged_changes,
        run_date=dates,
        iso_week=weeks,
    )


def spec_change_table(
    spark: SparkSession,
    source: Source,
    published: Folder = None,
    dates: Sequence[date] = (),
    weeks: Sequence[int] = (),
    settings: Settings = DEFAULTS,
    output: Folder = None,
    view: TableView | None = None,
) -> DataFrame:
    """Compare each logged prediction with the specs published at the time. Export to CSV if `output` is set."""
    export = _make_exporter(spark, output, "change_table", settings) if output else None
    return _apply_view_and_export(
        views.change_table(_changes(spark, source, published, dates, weeks)),
        view,
        export,
    )


def spec_change_kpis(
    spark: SparkSession,
    source: Source,
    published: Folder = None,
    dates: Sequence[date] = (),
    weeks: Sequence[int] = (),
) -> DataFrame:
    """Count SKUs, increases and decreases in the change log: overall, per run date and per week."""
    return views.change_kpis(_changes(spark, source, published, dates, weeks))


def spec_change_detail(
    spark: SparkSession,
    source: Source,
    published: Folder = None,
    dates: Sequence[date] = (),
    weeks: Sequence[int] = (),
    sku: str = "",
    uom_code: str = "",
) -> DataFrame:
    """Compare predicted and published weights and dimensions for the selected runs, optionally for one unit."""
    df = views.apply_filters(
        _changes(spark, source, published, dates, weeks), sku=sku, uom_code=uom_code
    )
    return views.change_detail(df)


def _costs(
    spark: SparkSession,
    source: Source,
    published: Folder,
    dates: Sequence[date],
    weeks: Sequence[int],
) -> DataFrame:
    return views.apply_filters(
        _load_datasets(spark, source, published).logged_costs,
        inv_date=dates,
        iso_week=weeks,
    )


def cost_kpis(
    spark: SparkSession,
    source: Source,
    published: Folder = None,
    dates: Sequence[date] = (),
    weeks: Sequence[int] = (),
) -> DataFrame:
    """Compare invoiced and estimated shipping costs: overall, per invoice date and per week."""
    return views.cost_kpis(_costs(spark, source, published, dates, weeks))


def cost_headlines(
    spark: SparkSession,
    source: Source,
    published: Folder = None,
    dates: Sequence[date] = (),
    weeks: Sequence[int] = (),
) -> DataFrame:
    """Format the headline cost metrics as dollars and percentages for a dashboard tile or message."""
    return views.cost_headlines(_costs(spark, source, published, dates, weeks))


def cost_over_estimate(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder = None,
    published: Folder = None,
    dates: Sequence[date] = (),
    weeks: Sequence[int] = (),
    view: TableView | None = None,
) -> DataFrame:
    """Export the shipments that cost more than estimated, the largest relative overrun first."""
    df = views.filter_over_estimate(_costs(spark, source, published, dates, weeks))
    return _apply_view_and_export(
        df,
        view,
        _make_exporter(spark, output, "cost_over_estimate", settings),
        ["-deviation"],
    )


def cost_under_estimate(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder = None,
    published: Folder = None,
    dates: Sequence[date] = (),
    weeks: Sequence[int] = (),
    view: TableView | None = None,
) -> DataFrame:
    """Export the shipments that cost less than estimated, the largest relative saving first."""
    df = views.filter_under_estimate(_costs(spark, source, published, dates, weeks))
    return _apply_view_and_export(
        df,
        view,
        _make_exporter(spark, output, "cost_under_estimate", settings),
        ["deviation"],
    )


def cost_table_page(
    spark: SparkSession,
    source: Source,
    published: Folder = None,
    dates: Sequence[date] = (),
    weeks: Sequence[int] = (),
    search: str = "",
    page_size: int = 0,
    page: int = 1,
) -> DataFrame:
    """Return one page of cost overruns whose SKU contains `search`. A `page_size` of 0 returns all matches."""
    return views.over_estimate_page(
        _costs(spark, source, published, dates, weeks), search, page_size or None, page
    )
