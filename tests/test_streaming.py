"""Streaming jobs with late-arriving and duplicate rows, and failures injected before and after a commit."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from parcelspec.plans import incremental
from parcelspec.sources.streams import Inbox
from tests.comparing import assert_rows_equal
from tests.making import write_parquet_file, write_tables
from tests.stopping import stopped_at

pytestmark = pytest.mark.together

MAY, JUNE = date(2025, 5, 5), date(2025, 6, 2)
LONG_AGO = date(2020, 1, 6)


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """Provide a helper that runs a job on two batches, failing twice on the second, and returns its output table."""

    def run_with_failures(job, table, first_batch, second_batch):
        inbox = tmp_path_factory.mktemp("inbox")
        output = tmp_path_factory.mktemp("output")
        run_job = partial(
            job, spark, inbox=Inbox(str(inbox), state_partitions=2), output=output
        )
        for name, rows in first_batch.items():
            write_parquet_file(inbox / name / "first.parquet", name, rows)
        run_job()
        for name, rows in second_batch.items():
            write_parquet_file(inbox / name / "second.parquet", name, rows)
        for after_commit in (False, True):
            with stopped_at(output / table, after_commit=after_commit):
                run_job()
        return run_job()

    return run_with_failures


def record(tracking_number, invoiced, weight, dimensions=(4, 3, 2), sku="A", unit="EA"):
    return tracking_number, LONG_AGO, invoiced, sku, unit, 1, weight, *dimensions


def test_postal_transactions_are_deduplicated(feed):
    def make_row(tracking_number, day):
        return tracking_number, None, day, None, 3, 2, 1, 5

    first = {
        "usps_monthly": [],
        "usps_weekly": [make_row("'P'", "6/2/2025 9:00")] * 2
        + [make_row("Q", "1/6/2020")],
    }
    late = [
        make_row("P", "2025-06-02"),
        make_row("Q", "2020-01-06"),
        make_row("R", "1/6/2020"),
        make_row("''", "1/6/2020"),
    ]
    actual = feed(
        incremental.stream_usps_statements,
        "postal_transactions",
        first,
        {"usps_monthly": late},
    )
    assert_rows_equal(
        actual.select("tracking_number", "inv_date"),
        [("P", JUNE), ("Q", LONG_AGO), ("R", LONG_AGO)],
    )


def test_late_arriving_invoice_does_not_overwrite_newer_invoice(feed):
    first = [
        record("P", JUNE, None),
        record("Q", MAY, 1),
        record("R", MAY, 1),
        record(None, MAY, 1),
    ]
    second = [
        record("P", MAY, 9, unit="each"),
        record("Q", JUNE, 0),
        record("Q", JUNE, None),
    ]
    actual = feed(
        incremental.stream_newest_invoices,
        "newest_invoices",
        {"shipment_archive": first},
        {"shipment_archive": second},
    )
    expected = [("P", JUNE, None, 2), ("Q", JUNE, 0, 3), ("R", MAY, 1, 1)]
    assert_rows_equal(
        actual.select("tracking_number", "inv_date", "weight", "records"), expected
    )


def test_late_arriving_line_is_aggregated_by_invoice_week(feed):
    def ups_row(day, amount):
        return {"invoice_date": day, "net_amount": amount}

    first = {
        "fedex_invoices": [{"invoice_date": JUNE}],
        "ups_invoices": [ups_row("2025-06-08", 4), ups_row(LONG_AGO, 7)],
    }
    second = {
        "ups_invoices": [
            ups_row(LONG_AGO, -2),
            ups_row(LONG_AGO, -2),
            ups_row(None, 100),
        ]
    }
    actual = feed(
        incremental.stream_weekly_carrier_spend, "weekly_spend", first, second
    )
    assert_rows_equal(
        actual,
        [
            ("fedex", JUNE, 1, 0, 0, None),
            ("ups", JUNE, 1, 0, 4, 4),
            ("ups", LONG_AGO, 3, 2, 3, 7),
        ],
    )


def test_modal_box_changes_only_when_outranked(feed):
    small, large = (2, 4, 3), (9, 12.5, 8)
    first = [
        record("P", MAY, 1.02, dimensions, sku)
        for sku in "AB"
        for dimensions in (small, small, large)
    ]
    second = [
        record("P", MAY, 1.03, large, "A"),
        record("P", MAY, 5, (30, 30, 30), "B"),
    ]
    actual = feed(
        incremental.stream_modal_boxes,
        "modal_boxes",
        {"shipment_archive": first},
        {"shipment_archive": second},
    )
    weight = Decimal("1.02")
    assert_rows_equal(
        actual,
        [
            ("A", "EA", "6_4_4", 2, weight, 12, 9, 8),
            ("B", "EA", "2_1_1", 2, weight, 4, 3, 2),
        ],
    )


def test_each_out_of_range_shipment_emits_weight_alert(feed, tmp_path):
    specs = [
        {"sku": "a ", "uom_code": "ea", "base_unit": "TRUE", "supplier_weight": text}
        for text in ("0.5", "0.9")
    ]
    job = partial(
        incremental.stream_weight_alerts,
        source=write_tables(tmp_path / "source", sku_specs=specs),
    )
    first = [
        record("on the limit", MAY, 1.21),
        record("heavy", MAY, 1.22),
        record("unweighed", MAY, 0),
    ]
    second = [
        record("heavy", MAY, 1.22),
        record("light", MAY, 0.89),
        record("unknown", MAY, 50, sku="B"),
    ]
    actual = feed(
        job, "weight_alerts", {"shipment_archive": first}, {"shipment_archive": second}
    )
    expected = [
        ("heavy", "Overweight"),
        ("heavy", "Overweight"),
        ("light", "Underweight"),
    ]
    assert_rows_equal(actual.select("tracking_number", "weight_flag"), expected)


def test_invoices_and_lines_join_regardless_of_arrival_order(feed):
    def invoice(tracking_number, day):
        return {
            "tracking_number": tracking_number,
            "invoice_date": day,
            "net_amount": 5,
        }

    def line(tracking_number, day, quantity=1):
        return "O", day, "F", tracking_number, "A", "EA", 1, quantity, "4.5"

    first = {
        "ups_invoices": [
            invoice("invoice first", "2025-05-01"),
            invoice("together", MAY),
        ],
        "shipping_lines": [
            line("line first", "2025-01-01"),
            line("too late", "2025-01-01"),
            line("together", MAY),
        ],
    }
    first["shipping_lines"] += [
        line("together", "0001-01-01"),
        line("together", "9999-12-31"),
    ]
    second = {
        "ups_invoices": [
            invoice("line first", "2025-05-01"),
            invoice("too late", "2025-05-02"),
            invoice("together", MAY),
        ],
        "shipping_lines": [
            line("invoice first", "2025-01-01"),
            line("together", MAY),
            line("together", MAY, 2),
        ],
    }
    actual = feed(
        incremental.stream_invoice_line_match, "invoice_matches", first, second
    )
    assert_rows_equal(
        actual.select("tracking_number"),
        [("invoice first",), ("line first",)] + [("together",)] * 4,
    )
