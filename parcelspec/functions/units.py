"""Normalise unit of measure (UOM) spellings to canonical codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}"
_BEFORE_DIGIT = r"(?=\p{Nd})"
_WORD = r"[\p{L}\p{N}_]"

# Unit names and their abbreviations.
ABBREVIATIONS = {"EACH": "EA", "CASE": "CS", "PACK": "PK"}

# (pattern, replacement) pairs, applied in order to uppercased text.
UOM_REPLACEMENTS = (
    (rf"^{_SPACE}+|{_SPACE}+\z", ""),
    (rf"^CASE[_{_SPACE}]?{_BEFORE_DIGIT}", "CS_"),
    *(
        (rf"(?<!{_WORD}){word}(?!{_WORD})", code)
        for word, code in ABBREVIATIONS.items()
    ),
    ("/", "_"),
    ("^(PACK|PA)_", "PK_"),
    (rf"^(CS|PK) OF {_BEFORE_DIGIT}", "$1_"),
    ("(?s)^ACE.*", "EA"),
)

# Fast path: once trimmed and uppercased, most values are a canonical code or bare unit name and skip the replacements.
NORMALISED_UOM_PATTERN = r"^(EA|CS|PK)(_\d+)?\z"


def normalise_uom(uom_col: str = "uom_code") -> Column:
    """Normalise a UOM: `case 12`, `CASE OF 12` and `CS/12` all become `CS_12`. Unknown units are only uppercased."""
    replacement_sql = f"upper({uom_col})"
    for pattern, replacement in UOM_REPLACEMENTS:
        replacement_sql = (
            f"regexp_replace({replacement_sql}, r'{pattern}', '{replacement}')"
        )
    cleaned_sql = f"upper(trim({uom_col}))"
    when_clauses = " ".join(
        f"WHEN {cleaned_sql} = '{word}' THEN '{code}'"
        for word, code in ABBREVIATIONS.items()
    )
    return F.expr(
        f"CASE WHEN {cleaned_sql} RLIKE r'{NORMALISED_UOM_PATTERN}' THEN {cleaned_sql} {when_clauses} ELSE {replacement_sql} END"
    )
