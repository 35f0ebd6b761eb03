"""Dashboard bookmarks: queries with preset filters that are reviewed every week."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspec.operators.browsing import ROW_NO, Between, TableView
from parcelspec.plans import dashboard, publishing
from parcelspec.plans.run import WeeklyRun
from parcelspec.rules import compliance, views
from parcelspec.session import run_concurrently
from parcelspec.settings import DEFAULTS, Settings
from parcelspec.sinks.outputs import Folder, Outputs
from parcelspec.sources.tables import Source

BEST_SELLER_SKU = "HW-1000000"
WEIGHT_VIOLATION_FLAGS = (compliance.UNDERWEIGHT, compliance.OVERWEIGHT)
SIZE_VIOLATION_FLAGS = (compliance.UNDERSIZE, compliance.OVERSIZE)
SMALL_SINGLE_ITEMS_VIEW = TableView(
    "hw- Ea",
    {"amount": Between(0, 10)},
    ("-amount", "sku", "unit", "day"),
    page_size=10,
)


def sku_history_download(
    spark: SparkSession, source: Source, published: Folder = None
) -> DataFrame:
    """Return all shipments of the best-selling SKU."""
    return dashboard.sku_history_download(
        spark, source, BEST_SELLER_SKU, published=published
    )


def sku_prediction_download(
    spark: SparkSession, source: Source, published: Folder = None
) -> DataFrame:
    """Return the predictions for single items (EA) of the best-selling SKU."""
    return dashboard.sku_prediction_download(
        spark, source, BEST_SELLER_SKU, "EA", published=published
    )


def compliance_table(
    spark: SparkSession, source: Source, published: Folder = None
) -> DataFrame:
    """Return the units that are out of range in both weight and size."""
    flags = {"weight_flags": WEIGHT_VIOLATION_FLAGS, "dim_flags": SIZE_VIOLATION_FLAGS}
    return dashboard.compliance_table(spark, source, published=published, **flags)


def spec_change_detail(
    spark: SparkSession, source: Source, published: Folder = None
) -> DataFrame:
    """Return the proposed spec changes from the year's first and latest runs."""
    dates = (date(2024, 12, 30), date(2025, 3, 3), date(2025, 6, 9))
    return dashboard.spec_change_detail(spark, source, published, dates, weeks=(1, 24))


def cost_table_page(
    spark: SparkSession, source: Source, published: Folder = None
) -> DataFrame:
    """Return the second ten-row page of cost overruns for hardware SKUs."""
    return dashboard.cost_table_page(
        spark, source, published, search="hw-", page_size=10, page=2
    )


def dashboard_table_views(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    output: Folder = None,
    view: TableView = SMALL_SINGLE_ITEMS_VIEW,
) -> DataFrame:
    """Apply one view to the history, compliance, change and savings tables, export them and list the exported rows.

    The view may use the column aliases `unit`, `day` and `amount` for any table. The result includes each
    exported row's row number, page number and these three columns.
    """
    run = WeeklyRun(spark, source, settings)
    outputs = Outputs(spark, output)
    history = views.sku_history(run.filled, BEST_SELLER_SKU)

    def get_violations() -> DataFrame:
        return views.compliance_table(
            publishing.select_report_months(run.compliance, settings),
            WEIGHT_VIOLATION_FLAGS,
            SIZE_VIOLATION_FLAGS,
        )

    def export_table(
        name: str,
        load_table: Callable[[], DataFrame],
        unit_col: str,
        date_col: str | None,
        amount_col: str,
    ) -> DataFrame:
        df = load_table()
        aliases = {
            "unit": F.col(unit_col),
            "day": F.expr(date_col or "date(NULL)"),
            "amount": F.col(amount_col),
        }
        view_df = view.all_rows(df.withColumns(aliases)).select(ROW_NO, *df.columns)
        exported_df = outputs.export(
            f"{name}_view", settings.run_date, view_df
        ).withColumns(aliases)
        return exported_df.select(
            F.lit(name).alias("table_name"),
            ROW_NO,
            view.page_number().alias("page"),
            "sku",
            *aliases,
        )

    table_configs = (
        ("history", lambda: history, "uom_norm", "inv_date", "weight"),
        ("compliance", get_violations, "uom_norm", None, "median_weight"),
        (
            "changes",
            lambda: views.change_table(run.logged_changes),
            "uom_code",
            "run_date",
            "weight_change",
        ),
        (
            "savings",
            lambda: views.filter_under_estimate(run.logged_costs),
            "uom_code",
            "inv_date",
            "cost",
        ),
    )
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, (partial(export_table, *config) for config in table_configs)
        ),
    )
