"""Exact decimal arithmetic, so that results do not depend on aggregation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Input and output type for weights, dimensions and monetary amounts.
AMOUNT = DecimalType(18, 2)
AMOUNT_SQL_TYPE = AMOUNT.simpleString()

# Medians and quartiles need more than two decimal places.
HIGH_PRECISION_SQL_TYPE = "decimal(18,6)"


def sum_or_zero(amount: str) -> Column:
    """Sum an amount column, returning 0 if there are no non-null values."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS {AMOUNT_SQL_TYPE})")


def sum_or_null(amount: str) -> Column:
    """Sum an amount column, returning null if there are no non-null values."""
    return F.expr(f"CAST(sum({amount}) AS {AMOUNT_SQL_TYPE})")


def round_half_even(value: str, decimals: int = 2) -> Column:
    """Round an amount half to even (banker's rounding), which keeps averages unbiased."""
    return F.expr(f"CAST(bround({value}, {decimals}) AS {AMOUNT_SQL_TYPE})")


def relative_change(new: str, old: str) -> Column:
    """Return (new - old) / old rounded half to even, or null when `old` is null or 0.

    For amounts the quotient has 19 decimal places before rounding, enough to distinguish exact ties from near ties.
    """
    return round_half_even(f"try_divide({new} - {old}, {old})")


def percentage(part: str, total: str) -> Column:
    """Return 100 * part / total rounded half to even, or null when `total` is null or 0."""
    return F.expr(
        f"CAST(100 * bround(try_divide({part}, {total}), 4) AS {AMOUNT_SQL_TYPE})"
    )


def zero_to_null(value: str) -> Column:
    """Replace 0 with null, since carriers report missing measurements as 0."""
    return F.expr(f"IF({value} = 0, NULL, {value})")
