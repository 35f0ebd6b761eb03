"""Tables, KPIs and filters for the dashboard.

Each view takes a published dataset, either freshly computed or read from storage.
"""

from __future__ import annotations

from collections.abc import Collection
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspec.columns import (
    MEASURE_COLS,
    NORMALISED_UNIT_KEY,
    PUBLISHED_MEASURE_COLS,
    SHIPMENT_KEY,
    UNIT_KEY,
)
from parcelspec.functions.arithmetic import AMOUNT, percentage, sum_or_zero
from parcelspec.functions.text import format_dollars, format_percent
from parcelspec.operators.browsing import normalize_filter_values
from parcelspec.operators.distributions import bin_center
from parcelspec.operators.ranking import paginate, ascending

# Dashboard labels for an increase, a decrease and no change.
WEIGHT_UP = "Subió Peso"
WEIGHT_DOWN = "Bajó Peso"
DIMS_UP = "Subió Dimensiones"
DIMS_DOWN = "Bajó Dimensiones"
UNCHANGED = "Sin Cambio"

HISTOGRAM_BIN_WIDTH = Decimal("0.1")

_FINAL_MEASURES = tuple(f"{measure} AS final_{measure}" for measure in MEASURE_COLS)


def apply_filters(df: DataFrame, **filters: object) -> DataFrame:
    """Filter each column by a value or list of values. As on the dashboard, an empty selection matches all rows."""
    for column, selection in filters.items():
        if values := normalize_filter_values(selection):
            df = df.filter(F.col(column).isin(values))
    return df


def sku_history(history: DataFrame, sku: str, unit: str | None = None) -> DataFrame:
    """Return the shipments for a SKU, optionally filtered by normalized unit."""
    filtered = apply_filters(history, sku=[sku], uom_norm=unit)
    return filtered.select(
        "tran_date", "inv_date", *SHIPMENT_KEY, "uom_quantity", *MEASURE_COLS
    )


def sku_prediction(
    predictions: DataFrame, sku: str, unit: str | None = None
) -> DataFrame:
    """Return the predictions for a SKU, one row per raw unit code, optionally filtered by normalized unit."""
    filtered = apply_filters(predictions, sku=[sku], uom_norm=unit)
    return filtered.selectExpr(*UNIT_KEY, "uom_norm", "uom_quantity", *_FINAL_MEASURES)


def measure_histograms(history: DataFrame) -> DataFrame:
    """Count shipments per SKU, unit, measure and bin. Rows with a null unit hold the totals across units."""
    per_unit = (
        history.unpivot(
            list(NORMALISED_UNIT_KEY), list(MEASURE_COLS), "measure", "value"
        )
        .withColumn(
            "bin_center", bin_center("value", HISTOGRAM_BIN_WIDTH).cast("decimal(18,1)")
        )
        .groupBy(*NORMALISED_UNIT_KEY, "measure", "bin_center")
        .count()
    )
    with_all_units = per_unit.withColumn(
        "uom_norm", F.explode(F.array("uom_norm", F.lit(None)))
    )
    return with_all_units.groupBy(*NORMALISED_UNIT_KEY, "measure", "bin_center").agg(
        F.sum("count").alias("shipments")
    )


def prediction_limits(predictions: DataFrame) -> DataFrame:
    """Unpivot predictions to one row per unit and measure, with the lower and upper limits."""
    stack_args = (
        f"'{name}', {name}, supplier_{name}, max_{name}, fail_{name} IS NOT NULL"
        for name in MEASURE_COLS
    )
    aliases = "measure, predicted, lower_limit, upper_limit, alert"
    return predictions.selectExpr(
        *UNIT_KEY, f"stack({len(MEASURE_COLS)}, {', '.join(stack_args)}) AS ({aliases})"
    )


def flag_shares(compliance: DataFrame) -> DataFrame:
    """Return the count and percentage of each weight and dimension flag. Window partitions hold only four rows."""
    flags = compliance.selectExpr(
        "stack(2, 'weight', weight_flag, 'dims', dim_flag) AS (flag_kind, flag)"
    )
    counts = flags.groupBy("flag_kind", "flag").agg(F.count("*").alias("row_count"))
    scaled_count = F.col("row_count") * 100
    total_count = F.sum("row_count").over(Window.partitionBy("flag_kind"))
    pct_text = F.bround(scaled_count.cast("decimal(18,0)") / total_count, 1).cast(
        "string"
    )
    label = F.format_string(
        "%d (%s%%)", "row_count", F.regexp_replace(pct_text, r"\.0$", "")
    )
    return counts.withColumns({"share_pct": scaled_count / total_count, "label": label})


def compliance_table(
    compliance: DataFrame,
    weight_flags: Collection[str] = (),
    dim_flags: Collection[str] = (),
) -> DataFrame:
    filtered = apply_filters(compliance, weight_flag=weight_flags, dim_flag=dim_flags)
    return filtered.withColumnsRenamed(
        {"weight": "median_weight", "sum_dims": "median_sum_dims"}
    )


def _direction_label(change_col: str, up_label: str, down_label: str) -> Column:
    return (
        F.when(F.col(change_col) > 0, up_label)
        .when(F.col(change_col) < 0, down_label)
        .otherwise(UNCHANGED)
    )


def change_table(changes: DataFrame) -> DataFrame:
    return changes.select(
        "run_date",
        "iso_week",
        *UNIT_KEY,
        "weight_change",
        "dims_change",
        _direction_label("weight_change", WEIGHT_UP, WEIGHT_DOWN).alias(
            "weight_status"
        ),
        _direction_label("dims_change", DIMS_UP, DIMS_DOWN).alias("dims_status"),
    )


def change_detail(changes: DataFrame) -> DataFrame:
    return changes.selectExpr(
        "run_date", "iso_week", *UNIT_KEY, *_FINAL_MEASURES, *PUBLISHED_MEASURE_COLS
    )


def _rollup_by_period(
    subtotals: DataFrame, date_col: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate subtotals overall, by date and by ISO week. The overall row is returned even for empty input."""
    stack_expr = f"stack(3, 'all', NULL, NULL, 'date', {date_col}, NULL, 'week', NULL, weekofyear({date_col}))"
    other_cols = (column for column in subtotals.columns if column != date_col)
    scoped = subtotals.selectExpr(
        f"{stack_expr} AS (scope, {date_col}, iso_week)", *other_cols
    )
    overall = subtotals.sparkSession.sql("SELECT 'all' AS scope")
    return (
        scoped.unionByName(overall, allowMissingColumns=True)
        .groupBy("scope", date_col, "iso_week")
        .agg(*agg_exprs)
    )


def change_kpis(changes: DataFrame) -> DataFrame:
    """Count distinct SKUs and the rows whose weight or dimensions increased or decreased."""
    conditions = {
        "weight_up": "weight_change > 0",
        "weight_down": "weight_change < 0",
        "dims_up": "dims_change > 0",
        "dims_down": "dims_change < 0",
    }
    count_exprs = (
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in conditions.items()
    )
    sum_exprs = (F.zeroifnull(F.sum(name)).alias(name) for name in conditions)
    per_sku = changes.groupBy("run_date", "sku").agg(*count_exprs)
    return _rollup_by_period(
        per_sku, "run_date", F.count_distinct("sku").alias("sku_count"), *sum_exprs
    )


def cost_kpis(costs: DataFrame) -> DataFrame:
    """Count shipments over and under estimate, and compute the deviation of total cost from the estimate."""
    daily = costs.groupBy("inv_date").agg(
        F.expr("count_if(cost > estimated_cost)").alias("over_count"),
        F.expr("count_if(cost < estimated_cost)").alias("under_count"),
        sum_or_zero("cost").alias("total_cost"),
        sum_or_zero("estimated_cost").alias("total_estimated"),
    )
    kpis = _rollup_by_period(
        daily,
        "inv_date",
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("over_count", "under_count")
        ),
        *(sum_or_zero(name).alias(name) for name in ("total_cost", "total_estimated")),
    )
    return kpis.withColumn(
        "deviation_pct", percentage("total_cost - total_estimated", "total_estimated")
    )


def cost_headlines(costs: DataFrame) -> DataFrame:
    """Format the cost KPIs for the dashboard tiles."""
    return cost_kpis(costs).withColumns(
        {
            "total_cost": format_dollars("total_cost"),
            "total_estimated": format_dollars("total_estimated"),
            "deviation_pct": F.concat("deviation_pct", F.lit("%")),
        }
    )


def _cost_variances(costs: DataFrame, condition: str) -> DataFrame:
    cost_gap = (F.col("cost") - F.col("estimated_cost")).cast(AMOUNT)
    return costs.filter(condition).select(
        "inv_date",
        "iso_week",
        "tracking_number",
        "fulfillment_number",
        *UNIT_KEY,
        "estimated_cost",
        "cost",
        cost_gap.alias("cost_gap"),
        # Amounts in cents are exact as doubles, so equal ratios produce identical quotients.
        F.try_divide(
            (cost_gap * 100).cast("double"), F.col("estimated_cost") * 100
        ).alias("deviation"),
    )


def filter_over_estimate(costs: DataFrame) -> DataFrame:
    """Return the shipments that cost more than estimated."""
    variances = _cost_variances(costs, "cost > estimated_cost")
    return variances.withColumn(
        "deviation_label", format_percent("cost_gap", "estimated_cost")
    )


def filter_under_estimate(costs: DataFrame) -> DataFrame:
    """Return the shipments that cost less than estimated."""
    variances = _cost_variances(costs, "cost < estimated_cost")
    return variances.withColumn(
        "deviation_label", format_percent("cost_gap", "estimated_cost")
    )


def over_estimate_page(
    costs: DataFrame, search: str, page_size: int | None, page_number: int
) -> DataFrame:
    """Return a deterministically ordered page of cost overruns whose SKU contains `search`, ignoring case."""
    if search:
        costs = costs.filter(F.contains(F.lower("sku"), F.lower(F.lit(search))))
    # A scale of 25 distinguishes any two ratios of twelve-digit amounts; a double lacks the precision.
    deviation = F.expr(
        "try_divide(CAST(cost_gap AS DECIMAL(23, 12)), CAST(estimated_cost AS DECIMAL(12, 2)))"
    )
    tiebreakers = ascending(
        "inv_date",
        "tracking_number",
        "fulfillment_number",
        *UNIT_KEY,
        "cost",
        "estimated_cost",
    )
    return paginate(
        _cost_variances(costs, "cost > estimated_cost"),
        [deviation.desc_nulls_last(), *tiebreakers],
        page_size,
        page_number,
    )


def _count_filter_options(
    df: DataFrame, *filters: tuple[str, str, str], weight: int = 1
) -> DataFrame:
    """Unpivot filter options into weighted rows. Each filter is a (name, parent column, option column) tuple."""
    stack_args = (
        f"'{name}', CAST({parent} AS STRING), CAST({option} AS STRING)"
        for name, parent, option in filters
    )
    stack_expr = f"stack({len(filters)}, {', '.join(stack_args)}) AS (filter_name, parent, choice)"
    return df.selectExpr(stack_expr, f"{weight} AS weight")


def list_filter_options(
    history: DataFrame,
    predictions: DataFrame,
    compliance: DataFrame,
    changes: DataFrame,
    costs: DataFrame,
) -> DataFrame:
    """List each filter's options with their row counts. Units are listed per SKU.

    SKU and unit options come from both history and predictions, but only shipments are counted.
    """
    product_filters = (("sku", "NULL", "sku"), ("uom", "sku", "uom_norm"))
    option_dfs = [
        _count_filter_options(history, *product_filters),
        _count_filter_options(predictions, *product_filters, weight=0),
        _count_filter_options(
            compliance,
            ("weight_flag", "NULL", "weight_flag"),
            ("dim_flag", "NULL", "dim_flag"),
        ),
        _count_filter_options(
            changes,
            ("change_date", "NULL", "run_date"),
            ("change_week", "NULL", "iso_week"),
        ),
        _count_filter_options(
            costs, ("cost_date", "NULL", "inv_date"), ("cost_week", "NULL", "iso_week")
        ),
    ]
    all_options = reduce(DataFrame.unionByName, option_dfs)
    return all_options.groupBy("filter_name", "parent", "choice").agg(
        F.sum("weight").alias("row_count")
    )
