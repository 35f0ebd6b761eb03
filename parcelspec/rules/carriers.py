"""Parcel weights and dimensions billed by FedEx, UPS and USPS, with packed boxes as the fallback.

The `*_lines` functions map each carrier's invoice lines to a common schema, row by row, and set
`lacks_<measure>` where a value should be filled from the box. `completion` returns all filled lines;
`billing` selects one per parcel without building that full set.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspec.columns import INVOICE_KEY, MEASURE_COLS, DIMENSION_COLS
from parcelspec.functions.arithmetic import zero_to_null
from parcelspec.functions.text import (
    has_text,
    is_blank,
    has_min_size_length,
    read_number,
    parse_dimensions,
)
from parcelspec.settings import Period

# Dimension sources for a UPS line, from most to least reliable.
MEASURED, KEYED, PACKED = 1, 2, 3

# UPS dimensional weight divisor, in cubic inches per pound.
UPS_VOLUME_DIVISOR = 139


def union_carriers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union carrier tables that share a schema, prepending a `carrier` column."""
    tagged = (
        df.selectExpr(f"'{carrier}' AS carrier", "*") for carrier, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged)


def fedex_parcels(invoices: DataFrame) -> DataFrame:
    """Add the common key columns. FedEx splits the tracking number across two fields and has no ship date."""
    tracking_expr = "concat(tracking_prefix, tracking_id) AS tracking_number"
    with_keys = invoices.selectExpr(
        "*", "invoice_date AS tran_date", "invoice_date AS inv_date", tracking_expr
    )
    return with_keys.filter(has_text("tracking_number"))


def ups_parcels(invoices: DataFrame) -> DataFrame:
    """Rename the date columns to the common key names and keep lines with a tracking number."""
    with_keys = invoices.withColumnsRenamed(
        {"transaction_date": "tran_date", "invoice_date": "inv_date"}
    )
    return with_keys.filter(has_text("tracking_number"))


def fedex_lines(invoices: DataFrame, period: Period) -> DataFrame:
    """Standardize FedEx lines. Blank dimensions fall back to the box; weight and malformed dimensions do not."""
    dimensions = {dim: read_number(f"dim_{dim}") for dim in DIMENSION_COLS}
    missing_flags = {f"lacks_{dim}": is_blank(f"dim_{dim}") for dim in DIMENSION_COLS}
    return (
        fedex_parcels(invoices)
        .filter(period.covers("inv_date"))
        .withColumns(dimensions | missing_flags)
        .selectExpr(
            *INVOICE_KEY,
            "actual_weight AS weight",
            *dimensions,
            "false AS lacks_weight",
            *missing_flags,
        )
    )


def usps_lines(transactions: DataFrame) -> DataFrame:
    """Standardize USPS lines. Null measures fall back to the box; zeros do not."""
    missing_flags = (
        f"{measure} IS NULL AS lacks_{measure}" for measure in MEASURE_COLS
    )
    return transactions.selectExpr(*INVOICE_KEY, *MEASURE_COLS, *missing_flags)


def ups_lines(invoices: DataFrame, period: Period) -> DataFrame:
    """Standardize UPS lines, preferring entered over billed weight. All dimensions come from one `dims_source`."""
    has_measured_dims = has_text("package_dimensions")
    has_keyed_dims = has_min_size_length("keyed_dimensions")
    dims_expr = f"CASE dims_source WHEN {MEASURED} THEN package_dimensions WHEN {KEYED} THEN keyed_dimensions END"
    weight = F.coalesce(zero_to_null("entered_weight"), zero_to_null("billed_weight"))
    missing_flags = (
        "weight IS NULL AS lacks_weight",
        *(f"dims_source = {PACKED} AS lacks_{dim}" for dim in DIMENSION_COLS),
    )
    return (
        ups_parcels(invoices)
        .filter(period.covers("inv_date"))
        .withColumn(
            "dims_source",
            F.when(has_measured_dims, MEASURED)
            .when(has_keyed_dims, KEYED)
            .otherwise(PACKED),
        )
        .withColumns(
            {"weight": weight, **dict(zip(DIMENSION_COLS, parse_dimensions(dims_expr)))}
        )
        .selectExpr(*INVOICE_KEY, *MEASURE_COLS, *missing_flags, "dims_source")
    )
