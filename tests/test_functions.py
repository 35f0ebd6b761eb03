"""Example-based tests for column expressions. Malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from parcelspec.functions import arithmetic, boxes, dates, text, units
from parcelspec.session import configured
from tests.making import make_df


def check(spark, data_type, expression, cases):
    """Assert that `expression` maps each input in `cases`, passed as column `x`, to its expected value."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in cases])
    assert (
        dict(zip(cases, (row[0] for row in df.select(expression).collect()))) == cases
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(request, spark):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_number_parsing(any_mode):
    valid = {
        " 7 ": "7",
        "0012.5": "12.5",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "9999999.995": "10000000",
    }
    valid["1.004" + "9" * 60] = "1.00"
    invalid = [
        None,
        "",
        " ",
        "N/A",
        "1,5",
        "$7.20",
        "1e3",
        "+4",
        "4.",
        ".5",
        "12345678",
        "5\n",
        "\t5",
        "٣",
    ]
    cases = {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(
        invalid
    )
    check(any_mode, "string", text.read_number("x"), cases)


def test_date_parsing(any_mode):
    valid = [
        "2025-06-01",
        " 2025-06-01 25:61 ",
        "6/1/2025",
        "06/01/2025 9:05",
        "6/1/2025 two\nlines",
    ]
    invalid = [
        None,
        "",
        "2025-02-30",
        "2/29/2025",
        "45790",
        "2025-06-01T10:00",
        "0000-01-01",
        "6/1/25",
        "2025",
    ]
    cases = dict.fromkeys(valid, date(2025, 6, 1)) | dict.fromkeys(invalid)
    check(any_mode, "string", text.read_date("x"), cases)


def test_dimension_parsing(any_mode):
    cases = {
        "10X8x4": [10, 8, 4],
        " 10 x 8.5 x -4 ": [10, 8.5, -4],
        "10x8x4x2": [10, 8, None],
        "11xx4": [11, None, 4],
        "?x8x4": [None, 8, 4],
        "9x6": [None] * 3,
        None: [None] * 3,
    }
    check(any_mode, "string", F.array(*text.parse_dimensions("x")), cases)


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    check(
        spark,
        "string",
        text.is_blank("x"),
        {None: True, "": True, "  ": True, "\t": False, "0": False},
    )


def test_parse_boolean_returns_null_for_unrecognised_values(spark):
    check(
        spark,
        "string",
        text.parse_boolean("x"),
        {"TRUE": True, "False": False, " true": None, "Y": None, "0": None},
    )


def test_normalise_key_preserves_accents_and_leading_spaces(spark):
    check(
        spark,
        "string",
        text.normalise_key("x"),
        {"BAÑ-1  ": "bañ-1", " A": " a", "A\t": "a\t"},
    )


def test_percent_and_dollar_formatting(spark):
    percent_cases = {
        1: "12.50%",
        1.15: "14.38%",
        0.01: "0.12%",
        -16: "-200.00%",
        None: None,
    }
    check(
        spark,
        "decimal(18,2)",
        text.format_percent("x", "CAST(8 AS DECIMAL(18, 2))"),
        percent_cases,
    )
    check(
        spark,
        "decimal(18,2)",
        text.format_dollars("x"),
        {-1234.5: "-$1,234.50", 0: "$0.00", None: None},
    )


def test_uom_normalisation(spark):
    variants_by_code = {
        "EA": [" each", "EA", "ea ", "ACE-10", "ace\nx"],
        "CS_12": [
            "CASE_12",
            "case 12",
            "CASE12",
            "CASE OF 12",
            "CS/12",
            "case 12",
            "CS_12",
        ],
        "PK_6": ["PACK OF 6", "PACK_6", "PA_6", "pk_6\t", "pack/6"],
        "PK 6": ["PACK 6"],
        "EA-PK": ["each-pack"],
        "EACH_1": ["EACH_1"],
        "EA_1": ["EACH/1"],
        "CASE_A": ["CASE_A"],
        "AÑO_2": ["Año/2"],
        "ÑEACH": ["ñeach"],
        "CS_٣": ["case ٣"],
        "": ["", " "],
        None: [None],
    }
    check(
        spark,
        "string",
        units.normalise_uom("x"),
        {raw: code for code, variants in variants_by_code.items() for raw in variants},
    )


def test_ties_round_to_even(spark):
    check(
        spark,
        "decimal(18,3)",
        arithmetic.round_half_even("x", 0),
        {12.5: 12, 13.5: 14, -2.5: -2, 12.501: 13},
    )
    check(
        spark,
        "decimal(18,3)",
        arithmetic.round_half_even("x"),
        {1.025: Decimal("1.02"), 1.035: Decimal("1.04")},
    )


def test_relative_change_distinguishes_exact_rounding_ties_from_near_ties(spark):
    cases = {
        "9000000000": Decimal("0.12"),
        "9000000000.01": Decimal("0.13"),
        None: None,
    }
    check(
        spark,
        "decimal(18,2)",
        arithmetic.relative_change("x", "CAST(8000000000 AS DECIMAL(18, 2))"),
        cases,
    )
    check(spark, "decimal(18,2)", arithmetic.relative_change("1", "x"), {0: None})


def test_dimensions_sort_descending_for_any_input_order(spark):
    cases = {
        dims: sorted(dims, reverse=True)
        for box in ((1, 3, 2), (5, 5, -1))
        for dims in permutations(box)
    }
    check(
        spark,
        "array<int>",
        F.array(*boxes.sort_dimensions(["x[0]", "x[1]", "x[2]"]).values()),
        cases,
    )


def test_box_bins_round_down(spark):
    df = make_df(
        spark,
        "height decimal(9,2), length decimal(9,2), width decimal(9,2)",
        [(13, 9.5, 4), (0.6, 0, -3)],
    )
    bins = df.select(
        boxes.box_bin(Decimal(2)), boxes.box_bin(Decimal("0.2")), boxes.girth()
    ).collect()
    assert bins == [("6_4_2", "65_47_20", 40), ("0_0_-2", "3_0_-15", Decimal("-5.4"))]


def test_ordinal_date_formatting(spark):
    ordinals = {
        1: "1st",
        2: "2nd",
        3: "3rd",
        11: "11th",
        12: "12th",
        13: "13th",
        22: "22nd",
        31: "31st",
    }
    check(
        spark,
        "date",
        dates.format_ordinal_date("x"),
        {date(2025, 5, day): f"May {ordinal}" for day, ordinal in ordinals.items()},
    )
