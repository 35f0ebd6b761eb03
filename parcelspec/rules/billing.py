"""Select one invoice per parcel and fill its missing measures from the packed boxes.

Logically, the rules join every invoice line of a parcel to each of its boxes and take a maximum.
Lines with the same missing measures are filled the same way, so that maximum can be derived from the
maxima of each side. Lines and boxes are therefore unioned and aggregated once. This takes one shuffle with
partial aggregation and avoids join explosion, even for a placeholder tracking number shared by millions of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspec.columns import MEASURE_COLS, PARCEL_KEY, DIMENSION_COLS
from parcelspec.functions.arithmetic import AMOUNT_SQL_TYPE
from parcelspec.operators.parsing import with_columns_evaluated_once
from parcelspec.rules.carriers import PACKED

# Combinations of measures that a UPS line may need filled from a packed box.
UPS_NULL_PATTERNS = {
    "nothing": (),
    "weight": ("weight",),
    "size": DIMENSION_COLS,
    "both": MEASURE_COLS,
}


def _aggregate_by_parcel(agg_exprs: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Union the tables and aggregate by parcel. Expressions can use `kind` to identify a row's source table."""
    tagged = (df.selectExpr("*", f"'{kind}' AS kind") for kind, df in tables.items())
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
    return unioned.groupBy(*PARCEL_KEY).agg(*map(F.expr, agg_exprs))


def _max_struct_sql(fields: Sequence[str], condition: str, alias: str) -> str:
    """Build SQL for the maximum struct over matching rows. Fields are compared in order, with nulls lowest."""
    return f"max(struct({', '.join(fields)})) FILTER (WHERE {condition}) AS {alias}"


def _ups_candidate_exprs(condition: str = "kind = 'ups'") -> Iterator[str]:
    """Yield aggregates for the best UPS line with and without a weight. Lines missing dimensions rank last."""
    sort_fields = ("-dims_source AS trust", "inv_date", "tran_date", *MEASURE_COLS)
    yield _max_struct_sql(sort_fields, f"{condition} AND NOT lacks_weight", "weighed")
    yield _max_struct_sql(sort_fields, f"{condition} AND lacks_weight", "unweighed")


def _box_candidate_exprs(from_box: Sequence[str]) -> Iterator[str]:
    """Yield an aggregate for the best fallback box per UPS null pattern. Spark prunes the unused ones."""
    for pattern, missing_cols in UPS_NULL_PATTERNS.items():
        yield _max_struct_sql(
            (*missing_cols, *from_box), "kind = 'box'", f"box_for_{pattern}"
        )


def _best_ups_line(from_box: Sequence[str]) -> Column:
    """Select the best candidate after filling missing measures. `trust` is null for parcels without UPS lines."""

    def fill_from_box(line: str, pattern: str) -> str:
        box_cols = (*UPS_NULL_PATTERNS[pattern], *from_box)
        # Boxes are compared by weight first, so the maximum over all measures also has the maximum weight.
        box = "box_for_both" if box_cols == ("weight",) else f"box_for_{pattern}"
        fields = ("trust", "inv_date", "tran_date", *MEASURE_COLS, *from_box)
        return f"struct({', '.join(f'{box if name in box_cols else line}.{name}' for name in fields)})"

    candidates = (
        f"IF({line}.trust = -{PACKED}, {fill_from_box(line, without_dims)}, {fill_from_box(line, with_dims)})"
        for line, with_dims, without_dims in (
            ("weighed", "nothing", "size"),
            ("unweighed", "weight", "both"),
        )
    )
    return F.expr(f"greatest({', '.join(candidates)})")


def _encode_dates(inv_date: str, tran_date: str) -> str:
    """Build SQL that packs two dates into an order-preserving bigint, 32 bits each. Null if either is null."""
    return f"shiftleft(bigint(unix_date({inv_date})), 32) + (unix_date({tran_date}) + {1 << 31}L)"


def ups_shipments(lines: DataFrame, boxes: DataFrame) -> DataFrame:
    """Select one UPS line per parcel by most reliable dimension source, then latest dates, then largest measures."""
    from_box = ["order_number"]
    parcels = _aggregate_by_parcel(
        [*_ups_candidate_exprs(), *_box_candidate_exprs(from_box)], ups=lines, box=boxes
    )
    return (
        with_columns_evaluated_once(parcels, best=_best_ups_line(from_box))
        .select(*PARCEL_KEY, "best.*")
        .filter("trust IS NOT NULL")
        .selectExpr(
            "tran_date",
            "inv_date",
            *PARCEL_KEY,
            *MEASURE_COLS,
            *from_box,
            "-trust AS dims_source",
        )
    )


def _line_candidate_exprs(condition: str = "true") -> Iterator[str]:
    """Yield the UPS candidates and, per measure, other carriers' latest value and the latest dates it is missing."""
    yield from _ups_candidate_exprs(f"kind = 'ups' AND {condition}")
    for name in MEASURE_COLS:
        yield _max_struct_sql(
            ("days", name), f"kind = 'other' AND {condition}", f"own_{name}"
        )
        yield f"max(days) FILTER (WHERE lacks_{name} AND {condition}) AS gap_{name}"


def get_latest_billing(
    fedex: DataFrame,
    ups: DataFrame,
    usps: DataFrame,
    boxes: DataFrame,
    num_runs: int = 0,
) -> DataFrame:
    """Return each parcel's latest invoice that has a ship date, with the maximum of each billed measure.

    Takes invoice lines from all three carriers. Each measure has three candidates, ranked by date and then
    by value: the FedEx or USPS value, the box value where theirs is missing, and the best UPS line.

    If `num_runs` is set, the `runs` column is a bitmask of the runs each line belongs to, and the result
    has one row per parcel and `run`. Lines and boxes are still shuffled only once.
    """
    box_exprs = [
        f"max({dim}) FILTER (WHERE kind = 'box') AS box_{dim}"
        for dim in ("length", "width")
    ]
    run_structs = (
        f"struct({i} AS run, {', '.join(_line_candidate_exprs(f'bit_get(runs, {i}) = 1'))})"
        for i in range(num_runs)
    )
    line_exprs = (
        [f"array({', '.join(run_structs)}) AS by_run"]
        if num_runs
        else _line_candidate_exprs()
    )
    agg_exprs = [*line_exprs, *_box_candidate_exprs(from_box=()), *box_exprs]
    non_ups_lines = fedex.unionByName(usps).filter("tran_date IS NOT NULL")
    non_ups_lines = non_ups_lines.withColumn(
        "days", F.expr(_encode_dates("inv_date", "tran_date"))
    )
    parcels = _aggregate_by_parcel(agg_exprs, other=non_ups_lines, ups=ups, box=boxes)
    if num_runs:
        parcels = parcels.selectExpr("*", "inline(by_run)")
    parcels = with_columns_evaluated_once(parcels, ups=_best_ups_line(from_box=()))
    with_dates = parcels.withColumn(
        "ups_days", F.expr(_encode_dates("ups.inv_date", "ups.tran_date"))
    )
    with_dates = with_dates.withColumn(
        "days", F.greatest("own_weight.days", "ups_days")
    )
    measure_exprs = (
        f"""greatest(IF(own_{name}.days = days, own_{name}.{name}, NULL), IF(gap_{name} = days, {box_col}, NULL),
            IF(ups_days = days, ups.{name}, NULL)) AS {name}"""
        for name, box_col in zip(
            MEASURE_COLS,
            ("box_for_both.weight", "box_for_size.height", "box_length", "box_width"),
        )
    )
    return with_dates.filter("days IS NOT NULL").selectExpr(
        f"date_from_unix_date(int((days & {(1 << 32) - 1}L) - {1 << 31}L)) AS tran_date",
        "date_from_unix_date(int(shiftright(days, 32))) AS inv_date",
        *PARCEL_KEY,
        *measure_exprs,
        *(["run"] if num_runs else []),
    )


def audit_billed_weights(
    ups_parcels: DataFrame, boxes: DataFrame, divisor: Decimal
) -> DataFrame:
    """Compare each parcel's latest billed weight with the greater of its boxes' actual and dimensional weights.

    `divisor` is in cubic inches per pound. Expected weights are rounded up to whole pounds.
    """
    if divisor <= 0:
        raise ValueError("the volume divisor must be above 0")
    volume = " * ".join(f"CAST({dim} AS DECIMAL(9, 2))" for dim in DIMENSION_COLS)
    valid_boxes = boxes.filter(" AND ".join(f"{name} > 0" for name in MEASURE_COLS))
    agg_exprs = [
        _max_struct_sql(
            ("inv_date", "billed_weight"),
            "inv_date IS NOT NULL AND billed_weight > 0",
            "last",
        ),
        f"CAST(sum(net_amount) AS {AMOUNT_SQL_TYPE}) AS charge",
        "max(weight) AS scale_weight",
        "max(volume) AS volume",
    ]
    parcels = _aggregate_by_parcel(
        agg_exprs,
        ups=ups_parcels,
        box=valid_boxes.selectExpr(*PARCEL_KEY, "weight", f"{volume} AS volume"),
    )
    # Subtract the remainder before dividing to keep the ceiling exact, even very close to a whole pound.
    remainder = f"volume % {divisor:f}"
    billed_parcels = parcels.filter("last IS NOT NULL").selectExpr(
        "*",
        "last.*",
        f"(volume - {remainder}) / {divisor:f} + IF({remainder} > 0, 1, 0) AS bulk",
    )
    expected_weight = "greatest(ceil(scale_weight), bulk)"
    return billed_parcels.selectExpr(
        *PARCEL_KEY,
        "inv_date AS invoice_date",
        "billed_weight",
        "charge",
        "scale_weight",
        "CAST(bulk AS DECIMAL(38, 2)) AS dim_weight",
        f"CAST({expected_weight} AS DECIMAL(38, 2)) AS due_weight",
        f"""CASE WHEN bulk IS NULL THEN 'no_box' WHEN billed_weight > {expected_weight} THEN 'over'
            WHEN billed_weight < {expected_weight} THEN 'under' ELSE 'agree' END AS status""",
    )
