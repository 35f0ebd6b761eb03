"""Fill missing measures on FedEx and USPS invoice lines from every box of the same parcel.

A line's `gap` column is a null mask: a bitmask of the measures to take from the box. For one invoice and
mask, the filled rows are the Cartesian product of the lines' distinct known values and the distinct fill
candidates from the parcel's boxes. `fill_lines_from_boxes` materializes that product. `invoice_maxima` and
`invoice_totals` aggregate each side separately, so they stay linear even when a placeholder tracking number
is a hot key on both sides.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspec.columns import INVOICE_KEY, MEASURE_COLS, PARCEL_KEY
from parcelspec.operators.joins import skew_join
from parcelspec.rules.carriers import union_carriers
from parcelspec.storage.scratch import stage, stage_all

# The mask bit above the measure bits flags FedEx, whose filled rows are deduplicated by dimensions only.
_FEDEX_BIT = 1 << len(MEASURE_COLS)

# Invoice join key. Wrapping the dates in a struct makes their comparison null-safe.
_DATES_STRUCT = "struct(tran_date, inv_date) AS days"
_INVOICE_KEY = [*PARCEL_KEY, "days"]

_union_all = partial(reduce, partial(DataFrame.unionByName, allowMissingColumns=True))


def gapped_lines(lines_by_carrier: Mapping[str, DataFrame]) -> DataFrame:
    """Return distinct lines with their null mask in `gap`. FedEx lines differing only in weight keep the maximum."""
    bit_exprs = [
        f"IF(lacks_{name}, {1 << bit}, 0)" for bit, name in enumerate(MEASURE_COLS)
    ]
    mask_expr = " + ".join([*bit_exprs, f"IF(carrier = 'fedex', {_FEDEX_BIT}, 0)"])
    return _deduplicate_rows(
        union_carriers(lines_by_carrier).selectExpr(
            *INVOICE_KEY, f"{mask_expr} AS gap", *MEASURE_COLS
        ),
        "weight",
    )


def fill_lines_from_boxes(lines: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return every distinct filled row, with its `carrier` and its box's `order_number`.

    `lines` comes from `gapped_lines`. FedEx keeps one row per parcel, invoice date and size,
    with the maximum weight and order number. Cost scales with the output size. Both inputs are read
    more than once, so stage them first.
    """
    mask_rows = _union_all(
        [
            lines.selectExpr(*PARCEL_KEY, "shiftleft(1L, gap) AS gaps"),
            boxes.select(*PARCEL_KEY),
        ]
    )
    parcels = mask_rows.groupBy(*PARCEL_KEY).agg(
        F.bit_or("gaps").alias("gaps"), F.bool_or(F.isnull("gaps")).alias("boxed")
    )
    joined = skew_join(
        lines, _get_fill_candidates(parcels, boxes), [*PARCEL_KEY, "gap"]
    )
    fill_exprs = (f"coalesce(box_{name}, {name}) AS {name}" for name in MEASURE_COLS)
    filled = joined.selectExpr(
        f"gap & {_FEDEX_BIT} AS gap", *INVOICE_KEY, *fill_exprs, "order_number"
    )
    carrier_expr = f"IF(gap = {_FEDEX_BIT}, 'fedex', 'usps') AS carrier"
    return _deduplicate_rows(filled, "weight", "order_number").selectExpr(
        carrier_expr, *filled.columns[1:]
    )


def invoice_maxima(
    lines: DataFrame, boxes: DataFrame, complete_rows: DataFrame
) -> DataFrame:
    """Return the maximum of each measure per invoice, across the filled lines and `complete_rows`."""
    return _summarize_invoices(lines, boxes, complete_rows).select(
        *INVOICE_KEY, *MEASURE_COLS
    )


def invoice_totals(
    lines: DataFrame, boxes: DataFrame, complete_rows: DataFrame
) -> DataFrame:
    """Return `invoice_maxima` plus `corrections`, the count of filled and complete rows on a follow-up invoice.

    A follow-up invoice is dated after another for the same parcel and ship date. These are rare, and
    `corrections` is 0 for all other invoices.
    """
    is_follow_up = F.col("inv_date") > F.min("inv_date").over(
        Window.partitionBy(*PARCEL_KEY, "tran_date")
    )
    invoices = stage(
        _summarize_invoices(lines, boxes, complete_rows).select(
            "*", F.expr(_DATES_STRUCT), is_follow_up.alias("later")
        ),
        "invoices",
    )
    follow_ups = invoices.filter("later AND gaps IS NOT NULL")
    lines = skew_join(
        lines.selectExpr("*", _DATES_STRUCT),
        follow_ups.select(*_INVOICE_KEY, "gaps"),
        _INVOICE_KEY,
    )
    fills = _get_fill_candidates(
        follow_ups.groupBy(*PARCEL_KEY, "boxed").agg(F.bit_or("gaps").alias("gaps")),
        boxes,
    )
    duplicate_adjustments = []
    if not follow_ups.filter("bit_count(gaps) > 1").isEmpty():
        fills, overlapping_lines = stage_all(fills=fills, rivals=_rival_lines(lines))
        duplicate_adjustments.append(
            _find_duplicate_outcomes(overlapping_lines, fills).selectExpr(
                *_INVOICE_KEY, "-1L AS count"
            )
        )
    fill_counts = skew_join(
        lines, fills.groupBy(*PARCEL_KEY, "gap").count(), [*PARCEL_KEY, "gap"]
    ).select(*_INVOICE_KEY, "count")
    invoice_counts = (
        _union_all([fill_counts, *duplicate_adjustments])
        .groupBy(*_INVOICE_KEY)
        .agg(F.sum("count").alias("count"))
    )
    corrections_expr = "IF(later, complete_rows + coalesce(count, 0), 0) AS corrections"
    return invoices.join(invoice_counts, _INVOICE_KEY, "left").selectExpr(
        *INVOICE_KEY, *MEASURE_COLS, corrections_expr
    )


def _summarize_invoices(
    lines: DataFrame, boxes: DataFrame, complete_rows: DataFrame
) -> DataFrame:
    """Aggregate each invoice to its maximum measures, `gaps` bitset, `boxed` flag and `complete_rows` count."""
    box_maxima = boxes.groupBy(*PARCEL_KEY).agg(
        F.count("*").alias("boxes"), *(F.max(n).alias(f"box_{n}") for n in MEASURE_COLS)
    )
    fill_exprs = (
        f"IF(gap & {1 << bit} = 0, {name}, box_{name}) AS {name}"
        for bit, name in enumerate(MEASURE_COLS)
    )
    filled = skew_join(lines, box_maxima, PARCEL_KEY, "left").selectExpr(
        *INVOICE_KEY, "gap", "boxes", *fill_exprs
    )
    return (
        _union_all([filled, complete_rows])
        .groupBy(*INVOICE_KEY)
        .agg(
            *(F.max(name).alias(name) for name in MEASURE_COLS),
            F.expr("bit_or(shiftleft(1L, gap)) AS gaps"),
            F.expr("count(boxes) > 0 AS boxed"),
            F.expr("count_if(gap IS NULL) AS complete_rows"),
        )
    )


def _deduplicate_rows(df: DataFrame, *max_cols: str) -> DataFrame:
    """Drop duplicates, and merge FedEx rows that differ only in `max_cols` by taking the maximum of each."""
    key_cols = (name for name in df.columns if name not in max_cols)
    non_fedex_keys = (
        F.expr(f"IF(gap >= {_FEDEX_BIT}, NULL, {name})") for name in max_cols
    )
    return (
        df.groupBy(*key_cols, *non_fedex_keys)
        .agg(*(F.max(name).alias(name) for name in max_cols))
        .select(*df.columns)
    )


def _explode_null_masks(df: DataFrame, output_col: str) -> DataFrame:
    """Explode the `gaps` bitset into one row per null mask, replacing `gaps` with `output_col`."""
    explode_expr = f"explode(sequence(bit_count((gaps & -gaps) - 1), CAST(log2(gaps + 0.5D) AS INT))) AS {output_col}"
    return (
        df.selectExpr("*", explode_expr)
        .filter(f"bit_get(gaps, {output_col}) = 1")
        .drop("gaps")
    )


def _get_fill_candidates(parcels: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return the distinct box values for each null mask in a parcel's `gaps`, or nulls if it has no boxes."""
    parcel_masks = _explode_null_masks(
        parcels.filter("gaps IS NOT NULL AND tracking_number IS NOT NULL"), "gap"
    )
    box_exprs = (
        f"IF(gap & {1 << bit} = 0, NULL, {name}) AS box_{name}"
        for bit, name in enumerate(MEASURE_COLS)
    )
    box_fills = skew_join(parcel_masks.filter("boxed"), boxes, PARCEL_KEY).selectExpr(
        *PARCEL_KEY, "gap", *box_exprs, "order_number"
    )
    return _union_all(
        [
            _deduplicate_rows(box_fills, "order_number"),
            parcel_masks.filter("NOT boxed").drop("boxed"),
        ]
    )


def _masked_measures_sql(mask_expr: str, prefix: str = "") -> str:
    """Build a SQL array of the measures selected by a bitmask, for null-safe comparison."""
    elements = (
        f"IF(({mask_expr}) & {1 << bit} = 0, NULL, {prefix}{name})"
        for bit, name in enumerate(MEASURE_COLS)
    )
    return f"array({', '.join(elements)})"


def _join_within_parcel(
    left: DataFrame,
    left_expr: str,
    right: DataFrame,
    right_expr: str,
    how: str = "inner",
) -> DataFrame:
    """Join on `left_expr = right_expr`, the parcel and the mask pair, plus the invoice dates if `right` has them."""
    join_keys = [
        *PARCEL_KEY,
        "low",
        "high",
        "equal",
        *(["days"] if "days" in right.columns else []),
    ]
    left = left.withColumn("equal", F.expr(left_expr))
    right = right.withColumn("equal", F.expr(right_expr))
    return skew_join(
        left,
        right if how == "inner" else right.select(*join_keys).distinct(),
        join_keys,
        how,
    ).drop("equal")


def _rival_lines(lines: DataFrame) -> DataFrame:
    """Find lines on the same invoice that have different null masks but match on every measure both have.

    Overlaps are rare. A line appears once per overlapping mask, with the mask pair in `low` and `high`.
    """
    multi_mask_lines = lines.filter("bit_count(gaps) > 1").withColumn(
        "weight", F.expr(f"IF(gap < {_FEDEX_BIT}, weight, NULL)")
    )
    paired = _explode_null_masks(multi_mask_lines, "rival").filter(
        f"rival <> gap AND (rival < {_FEDEX_BIT}) = (gap < {_FEDEX_BIT})"
    )
    paired = paired.selectExpr(
        "*", "least(gap, rival) AS low", "greatest(gap, rival) AS high"
    )
    left_expr, right_expr = (
        f"struct({mask_col} AS gap, {_masked_measures_sql('~(low | high)')} AS shared)"
        for mask_col in ("rival", "gap")
    )
    return _join_within_parcel(paired, left_expr, paired, right_expr, "left_semi").drop(
        "rival"
    )


def _find_duplicate_outcomes(
    overlapping_lines: DataFrame, fills: DataFrame
) -> DataFrame:
    """Return each null mask's filled rows that a higher mask on the same invoice also produces.

    Overlapping lines become duplicates only if each has exactly the values the other's box supplies, and
    both boxes agree on the rest. Every join is an equi-join on those values, so only actual matches are built.
    """
    mask_pairs = overlapping_lines.select(*PARCEL_KEY, "gap", "low", "high").distinct()
    order_number = F.expr(f"IF(gap < {_FEDEX_BIT}, order_number, NULL)")
    pair_fills = skew_join(fills, mask_pairs, [*PARCEL_KEY, "gap"]).withColumn(
        "order_number", order_number
    )
    low_lines, high_lines, low_fills, high_fills = (
        df.filter(f"gap = {mask_col}").drop("gap")
        for df in (overlapping_lines, pair_fills)
        for mask_col in ("low", "high")
    )
    shared_fill_expr = f"struct({_masked_measures_sql('low & high', 'box_')} AS measures, order_number)"
    high_fill_matches = _join_within_parcel(
        low_lines,
        _masked_measures_sql("high & ~low"),
        high_fills,
        _masked_measures_sql("high & ~low", "box_"),
    )
    low_fill_matches = _join_within_parcel(
        high_fill_matches.selectExpr(*low_lines.columns, f"{shared_fill_expr} AS rest"),
        "rest",
        low_fills,
        shared_fill_expr,
    )
    filled = low_fill_matches.withColumns(
        {name: F.coalesce(f"box_{name}", name) for name in MEASURE_COLS}
    )
    duplicates = _join_within_parcel(
        filled,
        _masked_measures_sql("~high"),
        high_lines,
        _masked_measures_sql("~high"),
        "left_semi",
    )
    return duplicates.select(
        *_INVOICE_KEY, "low", *MEASURE_COLS, "order_number"
    ).distinct()
