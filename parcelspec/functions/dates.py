"""Date truncation and formatting. Weeks run from Monday to Sunday."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English ordinal suffixes and the days of the month that take them; all other days take "th".
ORDINAL_SUFFIX_DAYS = {"st": (1, 21, 31), "nd": (2, 22), "rd": (3, 23)}


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(date_col, "week")


def year_month(date_col: Column | str) -> Column:
    return F.date_format(date_col, "yyyy-MM")


def format_ordinal_date(date_col: Column | str) -> Column:
    """Format a date as month name and ordinal day, such as `May 22nd`."""
    day_of_month = F.dayofmonth(date_col)
    suffixes = [
        F.when(day_of_month.isin(*days), suffix)
        for suffix, days in ORDINAL_SUFFIX_DAYS.items()
    ]
    return F.concat(
        F.date_format(date_col, "MMMM d"), F.coalesce(*suffixes, F.lit("th"))
    )
