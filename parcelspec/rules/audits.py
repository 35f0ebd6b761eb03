"""Data quality audits for issues the weekly run ignores: malformed or missing values, unmatched or late invoices."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from parcelspec.columns import (
    PARCEL_KEY,
    PUBLISHED_MEASURE_COLS,
    DIMENSION_COLS,
    SUPPLIER_MEASURE_COLS,
)
from parcelspec.functions.arithmetic import sum_or_zero
from parcelspec.functions.dates import year_month
from parcelspec.functions.text import has_text, read_date, read_number, parse_dimensions
from parcelspec.operators.distributions import with_cumulative_counts

_POSTAL_DATES = {"postmark_date": "date", "transaction_date": "date"}

# Expected format of each column that arrives as a string, by table.
EXPECTED_FORMATS = {
    "packed_boxes": {"order_date": "date", "dimensions": "size"},
    "usps_monthly": _POSTAL_DATES,
    "usps_weekly": _POSTAL_DATES,
    "fedex_invoices": {f"dim_{dim}": "number" for dim in DIMENSION_COLS},
    "ups_invoices": {"package_dimensions": "size", "keyed_dimensions": "size"},
    "shipping_lines": {"estimated_cost": "number"},
    "sku_specs": dict.fromkeys(
        (*SUPPLIER_MEASURE_COLS, *PUBLISHED_MEASURE_COLS), "number"
    ),
}


def is_malformed(column: str, expected_format: str) -> Column:
    """Return true for non-blank values that cannot be parsed as the expected date, number or size."""
    if expected_format == "size":
        height, length, width = parse_dimensions(column)
        return has_text(column) & (height.isNull() | length.isNull() | width.isNull())
    parser = {"date": read_date, "number": read_number}[expected_format]
    return has_text(column) & parser(column).isNull()


def find_rejected_rows(table_name: str, df: DataFrame) -> DataFrame:
    """Return rows with malformed values, listed in `bad_cells`, with the original row as JSON in `record`."""
    conditions = {
        column: is_malformed(column, fmt)
        for column, fmt in EXPECTED_FORMATS[table_name].items()
    }
    error_structs = (
        F.when(
            conditions[column],
            F.expr(
                f"struct('{column}' AS column_name, {column} AS bad_text, '{fmt}' AS expected)"
            ),
        )
        for column, fmt in EXPECTED_FORMATS[table_name].items()
    )
    return df.filter(reduce(Column.__or__, conditions.values())).select(
        F.lit(table_name).alias("table_name"),
        F.array_compact(F.array(*error_structs)).alias("bad_cells"),
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record"),
    )


def summarize_rejects(rejected: DataFrame) -> DataFrame:
    """Count occurrences of each malformed value per table and column."""
    errors = rejected.select("table_name", F.inline("bad_cells"))
    return errors.groupBy(*errors.columns).agg(F.count("*").alias("cell_count"))


def _count_table_missing_values(table_name: str, df: DataFrame) -> DataFrame:
    count_exprs = []
    for field in df.schema:
        column = f"`{field.name}`"
        blank_count = (
            f"count_if(trim({column}) = '')"
            if isinstance(field.dataType, StringType)
            else "0L"
        )
        zero_count = (
            f"count_if({column} = 0)"
            if isinstance(field.dataType, NumericType)
            else "0L"
        )
        count_exprs.append(
            f"struct('{field.name}', count(*), count(*) - count({column}), {blank_count}, {zero_count})"
        )
    output_cols = "column_name, row_count, null_count, blank_count, zero_count"
    counts = df.selectExpr(f"array({', '.join(count_exprs)}) AS counts")
    return counts.selectExpr(
        f"'{table_name}' AS table_name", f"inline(counts) AS ({output_cols})"
    )


def count_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls, blanks and zeros in every column, scanning each table once."""
    return reduce(
        DataFrame.unionByName,
        (_count_table_missing_values(name, df) for name, df in tables.items()),
    )


def invoice_matches(
    charges: DataFrame, shipping_lines: DataFrame, single_unit_lines: DataFrame
) -> DataFrame:
    """Reconcile invoices with orders and return parcel counts and spend by carrier and match status."""
    invoiced_parcels = charges.groupBy(*PARCEL_KEY, "carrier").agg(
        F.sum("charge").alias("charge")
    )
    order_parcels = (
        shipping_lines.filter(has_text("tracking_number"))
        .select(*PARCEL_KEY, F.lit(False).alias("single_unit"))
        .unionByName(
            single_unit_lines.select(*PARCEL_KEY, F.lit(True).alias("single_unit"))
        )
        .groupBy(*PARCEL_KEY)
        .agg(F.bool_or("single_unit").alias("single_unit"))
    )
    status = (
        F.when(F.isnull("carrier"), "not_invoiced")
        .when(F.isnull("single_unit"), "no_order")
        .when(F.col("single_unit"), "single_unit")
        .otherwise("other_order")
    )
    return (
        invoiced_parcels.join(order_parcels, list(PARCEL_KEY), "full")
        .groupBy(
            F.coalesce("carrier", F.lit("none")).alias("carrier"),
            status.alias("status"),
        )
        .agg(F.count("*").alias("parcels"), sum_or_zero("charge").alias("total_charge"))
    )


def summarize_invoice_delays(charges: DataFrame, late_after_days: int) -> DataFrame:
    """Summarize invoice delays in days per carrier and ship month, using a frequency table of the delays."""
    group_cols = ["carrier", "ship_month"]
    delay_counts = (
        charges.dropna(subset=["tran_date", "inv_date"])
        .withColumns(
            {
                "ship_month": F.trunc("tran_date", "month"),
                "value": F.datediff("inv_date", "tran_date"),
            }
        )
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("frequency"), F.sum("charge").alias("charge"))
    )
    is_late = f"value > {late_after_days}"
    return (
        with_cumulative_counts(delay_counts, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("charges"),
            F.expr("min(value) FILTER (WHERE 100 * up_to >= 50 * group_size)").alias(
                "median_days"
            ),
            F.expr("min(value) FILTER (WHERE 100 * up_to >= 95 * group_size)").alias(
                "p95_days"
            ),
            F.max("value").alias("max_days"),
            F.expr(f"sum(IF({is_late}, frequency, 0))").alias("late_charges"),
            sum_or_zero(f"IF({is_late}, charge, NULL)").alias("late_amount"),
        )
        .withColumn("ship_month", year_month("ship_month"))
    )
