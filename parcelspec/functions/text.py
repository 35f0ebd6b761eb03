"""Parse the numbers, dates and box sizes that source systems store as free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelspec.functions.arithmetic import AMOUNT_SQL_TYPE, percentage

NUMBER_PATTERN = r" *(-?\d{1,7}(?:\.\d+)?) *"

_YEAR_PATTERN = r"(?!0000)(\d{4})"
_TIME_SUFFIX_PATTERN = r"(?s: .*)?\z"
ISO_DATE_PATTERN = rf"^ *{_YEAR_PATTERN}-\d\d-\d\d{_TIME_SUFFIX_PATTERN}"
US_DATE_PATTERN = rf"^ *(\d\d?)/(\d\d?)/{_YEAR_PATTERN}{_TIME_SUFFIX_PATTERN}"

# A size is split on its first two `x` separators. Each pattern extracts one dimension, even if the others are invalid.
_SKIP_DIMENSION_PATTERN = "[^xX]*[xX]"
DIMENSION_PATTERNS = (
    f"^{NUMBER_PATTERN}[xX]{_SKIP_DIMENSION_PATTERN}",
    f"^{_SKIP_DIMENSION_PATTERN}{NUMBER_PATTERN}[xX]",
    rf"^{_SKIP_DIMENSION_PATTERN}{_SKIP_DIMENSION_PATTERN}{NUMBER_PATTERN}\z",
)

MIN_SIZE_TEXT_LENGTH = len("1x1x1")


def has_text(text: str) -> Column:
    """Check whether text contains a non-space character. Returns null for null input, so use it as a predicate."""
    return F.expr(f"trim({text}) <> ''")


def is_blank(text: str) -> Column:
    """Check whether text is null, empty or only spaces. Never returns null."""
    return F.expr(f"coalesce(trim({text}), '') = ''")


def read_number(text: str) -> Column:
    """Parse a plain decimal number as an amount. Returns null for `N/A`, `1,5`, `$7.20` and `1e3`."""
    return F.expr(
        rf"CAST(IF({text} RLIKE r'^{NUMBER_PATTERN}\z', {text}, NULL) AS {AMOUNT_SQL_TYPE})"
    )


def read_date(text: str) -> Column:
    """Parse a `yyyy-MM-dd` or `M/d/yyyy` date, ignoring any trailing time. Returns null for invalid dates."""
    return F.expr(
        f"""try_cast(CASE WHEN {text} RLIKE r'{ISO_DATE_PATTERN}' THEN left(ltrim({text}), 10)
            WHEN {text} RLIKE r'{US_DATE_PATTERN}' THEN regexp_replace({text}, r'{US_DATE_PATTERN}', '$3-$1-$2') END AS DATE)"""
    )


def parse_dimensions(text: str) -> list[Column]:
    """Parse `HxLxW` into height, length and width. Each is null if invalid; all are null without two `x` separators."""
    dimension_exprs = (
        f"regexp_extract({text}, r'{pattern}')" for pattern in DIMENSION_PATTERNS
    )
    return [F.expr(f"try_cast({dim} AS {AMOUNT_SQL_TYPE})") for dim in dimension_exprs]


def has_min_size_length(text: str) -> Column:
    """Check whether text is long enough to contain three dimensions. Shorter values are notes such as `ENV`."""
    return F.expr(f"length(rtrim({text})) >= {MIN_SIZE_TEXT_LENGTH}")


def parse_boolean(text: str) -> Column:
    """Parse `true` or `false`, ignoring case. Other values, such as `Y` or `0`, intentionally return null."""
    return F.expr(
        f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    )


def normalise_key(text: str) -> Column:
    """Lowercase a key and trim trailing spaces, preserving accents and leading spaces."""
    return F.expr(f"lower(rtrim({text}))")


def format_percent(part: str, total: str) -> Column:
    """Format part / total as a percentage such as `12.50%`. Returns null when `total` is null or 0."""
    return F.concat(percentage(part, total), F.lit("%"))


def format_dollars(amount: str) -> Column:
    """Format an amount as dollars, such as `-$1,234.50`. Returns null for null input."""
    return F.expr(
        f"concat(IF({amount} < 0, '-$', '$'), format_number(abs({amount}), 2))"
    )
