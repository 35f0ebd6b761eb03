"""Example-based tests for business rules."""

from datetime import date
from decimal import Decimal

import pytest

from parcelspec import Settings
from parcelspec.plans import extract, model
from parcelspec.rules import box_model, compliance, postal, sales, views
from tests.comparing import assert_rows_equal
from tests.making import make_df, write_tables

pytestmark = pytest.mark.together

DAY = "2025-06-01"


def order_line_row(order_number, sku, **overrides):
    """Build a single-unit order line whose tracking number defaults to the order number."""
    defaults = {
        "order_date": DAY,
        "tracking_number": order_number,
        "uom_code": "EA",
        "uom_quantity": 1,
        "quantity": 1,
    }
    return {"order_number": order_number, "sku": sku, **defaults, **overrides}


def test_order_qualifies_on_recent_lines_and_returns_all_lines(spark, tmp_path):
    lines = [
        *(order_line_row("twice", "A"), order_line_row("twice", "A")),
        *(order_line_row("with fee", "A"), order_line_row("with fee", None)),
        *(order_line_row("mixed", "A"), order_line_row("mixed", "a")),
        *(
            order_line_row("reopened", "A"),
            order_line_row("reopened", "B", order_date="2025-02-15"),
        ),
        order_line_row("fee only", None),
        order_line_row("two units", "A", quantity=2),
        order_line_row("nothing", "A", uom_quantity=0, quantity=0),
    ]
    result_df = extract.single_unit_lines(
        spark, write_tables(tmp_path, shipping_lines=lines)
    )
    assert_rows_equal(
        result_df.select("order_number"), [("twice",), ("with fee",), ("reopened",)] * 2
    )


def test_ups_line_matches_box_with_largest_value_for_missing_measure(spark, tmp_path):
    lines = {
        "nothing": (2, 3, "9x9x9"),
        "weight": (0, None, "9x9x9"),
        "size": (0, 3, ""),
        "both": (None, 0, None),
    }
    boxes = [(8, "1x1x1", "heavy"), (1, "7x2x2", "large"), (4, "3x3x3", "newest")]
    source = write_tables(
        tmp_path,
        ups_invoices=[
            (parcel, DAY, DAY, *measures, "9x9", 5)
            for parcel, measures in lines.items()
        ],
        packed_boxes=[(parcel, DAY, *box) for parcel in lines for box in boxes],
    )
    result_df = extract.ups_shipments(spark, source).select(
        "tracking_number", "weight", "height", "order_number"
    )
    expected = [("nothing", 2, 9, "newest"), ("weight", 8, 9, "heavy")]
    expected += [("size", 3, 7, "large"), ("both", 8, 1, "heavy")]
    assert_rows_equal(result_df, expected)


def test_keeps_latest_invoice_without_backfilling_nulls(spark, tmp_path):
    statement_rows = [
        ("'P'", "5/1/2025", "5/2/2025", 9, 9, 9, 9, 5),
        ("'P'", "5/3/2025", "5/2/2025", 1, None, 2, 2, 5),
        ("'P'", "5/9/2025", "5/1/2025", 8, 8, 8, 8, 5),
        ("'P'", "pending", "5/30/2025", 7, 7, 7, 7, 5),
    ]
    lines = [order_line_row("P", "A", uom_code="each"), order_line_row("P", "A")]
    result_df = model.newest_invoices(
        spark, write_tables(tmp_path, usps_monthly=statement_rows, shipping_lines=lines)
    )
    assert_rows_equal(
        result_df.select("uom_code", "tran_date", "weight", "height"),
        [("EA", date(2025, 5, 3), 1, None)],
    )


def test_modal_box_is_ranked_by_count_then_girth_then_bin_name(spark):
    shipments = [
        ("count", 1.02, 12.5, 1, 1),
        ("count", 1.03, 12, 1, 1),
        ("count", 9, 40, 40, 40),
    ]
    shipments += [
        ("girth", 1, 20, 2, 2),
        ("girth", 2, 10, 8, 2),
        ("name", 1, 20, 2, 2),
        ("name", 2, 18, 3, 2),
    ]
    schema = "sku string, weight decimal(18,2), height decimal(18,2), length decimal(18,2), width decimal(18,2)"
    result_df = box_model.modal_boxes(
        make_df(spark, schema, shipments), Decimal(2), ["sku"]
    )
    expected = [
        ("count", "6_0_0", Decimal("1.02"), 12),
        ("girth", "5_4_1", 2, 10),
        ("name", "10_1_1", 1, 20),
    ]
    assert_rows_equal(result_df.select("sku", "box_bin", "weight", "height"), expected)


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (Settings(), ("5_2_2", 3, 2, 11)),
        (Settings(box_tolerance=5), ("2_0_0", 5, Decimal("2.5"), 13)),
        (Settings(box_tolerance=5, outlier_factor=8), ("2_0_0", 5, 6, 13)),
    ],
)
def test_tolerance_and_outlier_factor_affect_prediction(
    spark, tmp_path, settings, expected
):
    billed = {"A": (1, 10), "B": (2, 11), "C": (3, 11), "D": (4, 12), "E": (20, 13)}
    statement_rows = [
        (parcel, DAY, DAY, weight, height, 4, 4, 5)
        for parcel, (weight, height) in billed.items()
    ]
    source = write_tables(
        tmp_path,
        usps_weekly=statement_rows,
        shipping_lines=[order_line_row(parcel, "S") for parcel in billed],
    )
    result_df = model.modal_boxes(spark, source, settings)
    assert_rows_equal(
        result_df.select("box_bin", "shipments", "weight", "height"), [expected]
    )


def test_compliance_tolerances_change_at_one_pound(spark):
    df = make_df(
        spark,
        "supplier_weight decimal(18,2), supplier_height int",
        [(0.99, 10), (1, 10), (None, None)],
    )
    result_df = df.select(
        compliance.upper_limit("weight"), compliance.upper_limit("height")
    )
    assert_rows_equal(result_df, [(Decimal("1.30"), 13), (4, 15), (None, None)])


def test_trend_forward_fills_missing_months_only_after_first_sale(spark):
    months = ["2025-01", "2025-02", "2025-04", "2025-05"]
    series = {
        "0.50": [None, 4, None, 8],
        "0.17": [10, None, 15, None],
        "0.00": [None, None, None, 5],
    }
    rows = [
        (trend, "EA", *sale)
        for trend, amounts in series.items()
        for sale in zip(months, amounts)
        if sale[1]
    ]
    monthly_df = make_df(
        spark,
        "sku string, uom_norm string, year_month string, total_sales decimal(18,2)",
        rows,
    )
    result_df = sales.sales_by_unit(monthly_df, months, ["2025-04"]).select(
        "trend", "sales_2025_04", "months_sold"
    )
    assert_rows_equal(
        result_df, [(Decimal("0.50"), 0, 2), (Decimal("0.17"), 15, 2), (0, 0, 1)]
    )


def test_request_week_is_last_full_week(spark):
    df = make_df(
        spark, "run_day date", [("2025-05-12",), ("2025-05-18",), ("2025-01-06",)]
    )
    periods = [row.period_text for row in postal.with_request_week(df).collect()]
    assert periods == [
        "May 5th thru May 11th",
        "May 5th thru May 11th",
        "December 30th thru January 5th",
    ]


def test_share_labels_round_half_even_and_drop_trailing_zero(spark):
    flags_df = make_df(
        spark,
        "weight_flag string, dim_flag string",
        [("rare", "all")] + [("usual", "all")] * 15,
    )
    assert_rows_equal(
        views.flag_shares(flags_df).select("label"),
        [("1 (6.2%)",), ("15 (93.8%)",), ("16 (100%)",)],
    )


def test_empty_filters_return_all_rows(spark):
    df = make_df(spark, "sku string, week int", [("A", 1), ("A", 2), ("AB", 1)])
    assert_rows_equal(views.apply_filters(df, sku="", week=[]), df.collect())
    assert_rows_equal(views.apply_filters(df, sku="A", week=[1, 1, 7]), [("A", 1)])


def test_filters_accept_scalar_dates_and_numbers_including_zero(spark):
    first = (0, date(2025, 6, 2))
    second = (23, date(2025, 6, 8))
    df = make_df(spark, "week int, day date", [first, second, (None, None)])
    assert_rows_equal(views.apply_filters(df, week=0), [first])
    assert_rows_equal(views.apply_filters(df, week=23), [second])
    assert_rows_equal(views.apply_filters(df, week=None, day=date(2025, 6, 2)), [first])
