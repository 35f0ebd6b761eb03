"""Column expressions for box geometry."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelspec.columns import DIMENSION_COLS
from parcelspec.functions.arithmetic import HIGH_PRECISION_SQL_TYPE


def sort_dimensions(
    dimension_cols: Sequence[str] = DIMENSION_COLS,
) -> dict[str, Column]:
    """Return a `withColumns` mapping that sorts three non-null dimensions descending to normalise orientation."""
    a, b, c = dimension_cols
    return {
        a: F.expr(f"greatest({a}, {b}, {c})"),
        b: F.expr(f"greatest(least({a}, {b}), least(greatest({a}, {b}), {c}))"),
        c: F.expr(f"least({a}, {b}, {c})"),
    }


def sum_dimensions(dimension_cols: Sequence[str] = DIMENSION_COLS) -> Column:
    return F.expr(f"CAST({' + '.join(dimension_cols)} AS {HIGH_PRECISION_SQL_TYPE})")


def girth() -> Column:
    """Return the carriers' size measure: the longest dimension (`height`) plus twice the sum of the other two."""
    return F.expr(f"CAST(height + 2 * (length + width) AS {HIGH_PRECISION_SQL_TYPE})")


def box_bin(bin_width: Decimal | str) -> Column:
    """Return a box's bin label. `bin_width` is a number or a column; at width 2, 13 x 9.5 x 4 gives `6_4_2`."""
    bins = (f"CAST(floor({dim} / {bin_width}) AS BIGINT)" for dim in DIMENSION_COLS)
    return F.expr(f"concat_ws('_', {', '.join(bins)})")
