"""End-to-end job tests on small synthetic datasets, checked against hand-computed results and schemas."""

import csv
import json
from decimal import Decimal

import pytest

from parcelspec.plans import audits, dashboard, extract, model, studies, weekly
from parcelspec.sinks.outputs import Outputs
from tests.comparing import assert_table_equal
from tests.making import write_tables

pytestmark = pytest.mark.together

MAY, JUNE = "2025-05-05", "2025-06-10"
MEASUREMENT_COLUMNS = "weight AMOUNT, height AMOUNT, length AMOUNT, width AMOUNT"
INVOICE_COLUMNS = "tran_date date, inv_date date, tracking_number string"
UNIT_COLUMNS = "sku string, uom_code string"


def order_line_row(tracking_number, sku="A", unit="EA", pieces=1, estimate=None):
    return (
        f"order {tracking_number}",
        MAY,
        "F",
        tracking_number,
        sku,
        unit,
        pieces,
        pieces,
        estimate,
    )


def ups_invoice_row(
    tracking_number, amount=None, invoiced=JUNE, weight=2, size="9x6x3", ship_date=MAY
):
    return tracking_number, ship_date, invoiced, None, weight, size, None, amount


def fedex_invoice_row(
    tracking_number,
    amount=None,
    invoiced=JUNE,
    dimensions=("9", "6", "3"),
    prefix="",
    weight=2,
):
    return tracking_number, prefix, invoiced, weight, *dimensions, amount


def usps_transaction_row(
    tracking_number, amount=None, charged=JUNE, measures=(2, 9, 6, 3)
):
    return tracking_number, MAY, charged, *measures, amount


def packed_box_row(tracking_number, weight, size, order_number="O"):
    return tracking_number, MAY, weight, size, order_number


def sku_spec_row(sku, weight, dimensions=(9, 6, 3), base="True", unit="EA"):
    return sku, unit, "1", base, *map(str, (weight, *dimensions)), *[None] * 4


def shipment_archive_row(ship_date, weight, dimensions, sku="A"):
    return "P", ship_date, ship_date, sku, "EA", 1, weight, *dimensions


def prediction_log_row(run_date, weight, dimensions=(9, 6, 3)):
    return "A", "EA", run_date, 1, weight, *dimensions, *[None] * 4


def test_carrier_charges_apply_carrier_specific_aggregation(spark, tmp_path):
    source = write_tables(
        tmp_path,
        fedex_invoices=[
            fedex_invoice_row("1", 4, prefix="0"),
            fedex_invoice_row("01", 9),
            fedex_invoice_row("01", -2, None),
            fedex_invoice_row("2", 5, prefix=None),
        ],
        ups_invoices=[
            ups_invoice_row("U", 4),
            ups_invoice_row("U", 4),
            ups_invoice_row("U", -1.5),
            ups_invoice_row("V", invoiced="2001-01-01"),
            ups_invoice_row(" ", 9),
        ],
        usps_monthly=[
            usps_transaction_row("'P", 3),
            usps_transaction_row("Q", 1, "2025-02-16"),
            usps_transaction_row("Q", 2, "2025-02-17"),
        ],
        usps_weekly=[
            usps_transaction_row("P'", 3, "6/10/2025 9:00"),
            usps_transaction_row("P", -3),
            usps_transaction_row("R", 1, "4/16/2025"),
            usps_transaction_row("''", 1),
        ],
    )
    assert_table_equal(
        extract.carrier_charges(spark, source),
        f"carrier string, {INVOICE_COLUMNS}, charge AMOUNT",
        [
            ("fedex", JUNE, JUNE, "01", 9),
            ("fedex", None, None, "01", -2),
            ("ups", MAY, JUNE, "U", 6.5),
            ("ups", MAY, "2001-01-01", "V", None),
            ("usps", MAY, JUNE, "P", 3),
            ("usps", MAY, JUNE, "P", -3),
            ("usps", MAY, "2025-02-17", "Q", 2),
        ],
    )


def test_shipment_costs_savings_and_claims(spark, tmp_path):
    order_lines = [
        order_line_row("half", estimate="8"),
        order_line_row("cent", estimate="50"),
        order_line_row("free", "B", "each", estimate="0"),
    ]
    order_lines += [
        order_line_row("twice", estimate="9"),
        order_line_row("twice", estimate="10"),
        order_line_row("limit", estimate="N/A"),
    ]
    invoices = [
        ups_invoice_row("half", 8.2),
        ups_invoice_row("cent", 49.99),
        ups_invoice_row("free", -1, size="ENV"),
        ups_invoice_row("twice", 3),
        ups_invoice_row("no order", 1),
    ]
    invoices += [
        ups_invoice_row("limit", 1, "2025-06-02"),
        ups_invoice_row("limit", 2, "2025-06-03"),
    ]
    source = write_tables(tmp_path, shipping_lines=order_lines, ups_invoices=invoices)
    schema = f"""inv_date date, tracking_number string, fulfillment_number string, {UNIT_COLUMNS}, uom_quantity int,
        uom_norm string, cost AMOUNT, estimated_cost AMOUNT, cost_change AMOUNT, iso_week int"""
    expected_costs = [
        (JUNE, "half", "F", "A", "EA", 1, "EA", 8.2, 8, 0.02, 24),
        (JUNE, "cent", "F", "A", "EA", 1, "EA", 49.99, 50, 0, 24),
        (JUNE, "twice", "F", "A", "EA", 1, "EA", 6, 10, -0.4, 24),
        ("2025-06-03", "limit", "F", "A", "EA", 1, "EA", 2, None, None, 23),
        (JUNE, "free", "F", "B", "each", 1, "EA", -1, 0, None, 24),
    ]
    assert_table_equal(weekly.shipment_costs(spark, source), schema, expected_costs)
    assert [
        row.tracking_number
        for row in weekly.weekly_cost_savings(spark, source).collect()
    ] == ["twice", "cent"]
    schema = """tracking_number string, shipper_reference string, package_height AMOUNT, package_length AMOUNT,
        package_width AMOUNT, billed_weight AMOUNT, net_charge AMOUNT"""
    expected_claims = [
        (row[1], "F", 9, 6, 3, 2, row[7]) for row in expected_costs[:4]
    ] + [("free", "F", *[None] * 4, -1)]
    assert_table_equal(weekly.claim_export(spark, source), schema, expected_claims)


def test_usps_shipments_deduplicate_rows_after_filling_missing_measurements(
    spark, tmp_path
):
    measurements = [(1, 9, 6, 3), (None, 9, 6, 3), (1, None, None, None), (0, 9, 6, 3)]
    source = write_tables(
        tmp_path,
        usps_weekly=[
            *(
                usps_transaction_row("P", measures=measures)
                for measures in measurements
            ),
            usps_transaction_row("P", charged=MAY),
        ],
        packed_boxes=[
            packed_box_row("P", 1, "8x6x3", "X"),
            packed_box_row("P", 5, "9x6x3", "X"),
            packed_box_row("P", 7, "9x6x3", "Y"),
        ],
        shipping_lines=[order_line_row("P"), order_line_row("P")],
    )
    # The first three transactions all resolve to (1, 9, 6, 3) for order X, and two do for Y: ten rows minus three duplicates.
    june_rows = [
        (*measures, order_number)
        for measures in ((1, 9, 6, 3), (0, 9, 6, 3))
        for order_number in "XY"
    ]
    june_rows += [(5, 9, 6, 3, "X"), (7, 9, 6, 3, "Y"), (1, 8, 6, 3, "X")]
    expected_rows = [(MAY, JUNE, "P", *row) for row in june_rows] + [
        (MAY, MAY, "P", 2, 9, 6, 3, order_number) for order_number in "XY"
    ]
    assert_table_equal(
        extract.usps_shipments(spark, source),
        f"{INVOICE_COLUMNS}, {MEASUREMENT_COLUMNS}, order_number string",
        expected_rows,
    )
    schema = f"{INVOICE_COLUMNS}, {UNIT_COLUMNS}, uom_quantity int, {MEASUREMENT_COLUMNS}, invoice_rank bigint"
    assert_table_equal(
        extract.single_unit_shipments(spark, source),
        schema,
        [
            (MAY, JUNE, "P", "A", "EA", 1, 7, 9, 6, 3, 1),
            (MAY, MAY, "P", "A", "EA", 1, 2, 9, 6, 3, 1 + 7 * 2),
        ],
    )


def test_revenue_and_margins(spark, tmp_path):
    sales = [("P", "A", "2025-02-16 00:00", "Sold", 20, 12)] * 2 + [
        ("P", "A", "2025-02-15 23:59", "Sold", 99, 0)
    ]
    sales += [
        ("P", None, "2025-05-05 10:00", "Fee", 1, 0),
        ("Q", "a", "2025-05-05 10:00", "Sold", 99, 0),
    ]
    source = write_tables(
        tmp_path,
        shipping_lines=[
            order_line_row("P"),
            order_line_row("P", None),
            order_line_row("Q"),
        ],
        ups_invoices=[ups_invoice_row("P", 8), ups_invoice_row("Q", 1)],
        order_revenue=sales,
    )
    sales_columns = "sales_status string, total_sales AMOUNT, total_cost AMOUNT"
    expected_sales = [("P", "A", "Sold", 20, 12)] * 2 + [
        ("P", None, "Fee", 1, 0),
        ("Q", "A", None, None, None),
    ]
    assert_table_equal(
        extract.shipments_with_revenue(spark, source),
        f"{INVOICE_COLUMNS}, {UNIT_COLUMNS}, uom_quantity int, weight AMOUNT, {sales_columns}",
        [
            (MAY, JUNE, tracking_number, sku, "EA", 1, 2, *sales_values)
            for tracking_number, sku, *sales_values in expected_sales
        ],
    )
    schema = """sku string, uom_norm string, shipments bigint, total_sales AMOUNT, total_cost AMOUNT,
        total_shipping AMOUNT, margin AMOUNT, losing_shipments bigint"""
    assert_table_equal(
        model.sku_margin_after_shipping(spark, source),
        schema,
        [("A", "EA", 2, 20, 12, 9, -1, 1)],
    )


def test_supplier_specs_and_compliance_at_boundary_values(spark, tmp_path):
    shipments = [
        ("light", 1.3, "12x9x6"),
        ("light", 1.31, "12x9x6"),
        ("pound", 4.01, "9x6x2"),
        ("zero", 1, "9x6x3"),
    ]
    shipments += [("case", 2, "9x6x3"), ("unknown", 2, "9x6x3")]
    specs = [
        sku_spec_row("LIGHT ", 0.99, (3, 9, 6)),
        sku_spec_row("pound", 1),
        sku_spec_row("pound", 50, base="False"),
        sku_spec_row("pound", 0.5),
    ]
    specs += [
        sku_spec_row("zero", "N/A", (0, 0, 0)),
        sku_spec_row("case", 7, base="false"),
    ]
    source = write_tables(
        tmp_path,
        shipping_lines=[
            order_line_row(str(i), sku, pieces=9 - i)
            for i, (sku, _, _) in enumerate(shipments)
        ],
        ups_invoices=[
            ups_invoice_row(str(i), weight=weight, size=size)
            for i, (_, weight, size) in enumerate(shipments)
        ],
        sku_specs=specs,
    )
    supplier_columns = ", ".join(
        f"supplier_{column}" for column in MEASUREMENT_COLUMNS.split(", ")
    )
    assert_table_equal(
        model.supplier_specs(spark, source),
        f"{UNIT_COLUMNS}, uom_quantity int, base_unit boolean, {supplier_columns}",
        [
            ("light", "EA", 8, True, 0.99, 9, 6, 3),
            ("pound", "EA", 7, True, 1, 9, 6, 3),
            ("zero", "EA", 6, True, 0, 0, 0, 0),
            ("case", "EA", 5, False, 7, 9, 6, 3),
            ("unknown", "EA", 4, True, 0, 0, 0, 0),
        ],
    )
    schema = """sku string, uom_norm string, base_unit boolean, weight AMOUNT, min_weight AMOUNT, max_weight AMOUNT,
        sum_dims AMOUNT, min_dims AMOUNT, max_dims AMOUNT, weight_flag string, dim_flag string"""
    no_spec_values = (
        "EA",
        False,
        2,
        None,
        None,
        18,
        None,
        None,
        "No EJD Dims",
        "No EJD Dims",
    )
    assert_table_equal(
        model.compliance_metrics(spark, source),
        schema,
        [
            (
                "light",
                "EA",
                True,
                1.3,
                0.99,
                1.3,
                27,
                18,
                27,
                "Within range",
                "Within range",
            ),
            ("pound", "EA", True, 4.01, 1, 4, 17, 18, 33, "Overweight", "Under"),
            ("zero", "EA", True, 1, 0, 0.31, 18, 0, 9, "Overweight", "Over"),
            ("case", *no_spec_values),
            ("unknown", *no_spec_values),
        ],
    )


def test_prediction_versions_backtest_and_box_drift(spark, tmp_path):
    predictions = [
        prediction_log_row("2025-01-06", 2),
        prediction_log_row("2025-01-20", 2),
        prediction_log_row("2025-01-20", 1),
    ]
    predictions += [
        prediction_log_row("2025-01-27", 3),
        prediction_log_row("2025-03-03", 2),
    ]
    shipments = [
        shipment_archive_row("2025-01-06", 9, (9, 6, 3)),
        shipment_archive_row("2025-01-27", 1, (3, 11, 6)),
    ]
    shipments += [
        shipment_archive_row("2025-01-28", 6, (11.01, 6, 3)),
        shipment_archive_row("2025-01-28", 0, (9, 6, 3)),
    ]
    shipments += [
        shipment_archive_row("2025-03-04", 2, (9, 6, 3)),
        shipment_archive_row("2025-03-05", 2, (7, 7, 4)),
    ]
    source = write_tables(
        tmp_path, prediction_log=predictions, shipment_archive=shipments
    )
    schema = f"{UNIT_COLUMNS}, version_no int, valid_from date, valid_to date, runs int, {MEASUREMENT_COLUMNS}"
    assert_table_equal(
        studies.prediction_versions(spark, source),
        schema,
        [
            ("A", "EA", 1, "2025-01-06", "2025-01-27", 2, 2, 9, 6, 3),
            ("A", "EA", 2, "2025-01-27", "2025-03-03", 1, 3, 9, 6, 3),
            ("A", "EA", 3, "2025-03-03", None, 1, 2, 9, 6, 3),
        ],
    )
    schema = "week_start date, shipments long, predicted long, weight_mae double, weight_bias double, box_hits long"
    assert_table_equal(
        studies.prediction_backtest(spark, source),
        schema,
        [
            ("2025-01-06", 1, 0, None, None, 0),
            ("2025-01-27", 2, 2, 2, -1, 1),
            ("2025-03-03", 2, 2, 0, 0, 2),
        ],
    )
    schema = f"""{UNIT_COLUMNS}, year_month string, shipments long, box_bin string, modal_shipments long,
        previous_bin string, changed boolean"""
    assert_table_equal(
        studies.monthly_box_drift(spark, source),
        schema,
        [
            ("A", "EA", "2025-01", 3, "5_3_1", 2, None, False),
            ("A", "EA", "2025-03", 2, "3_3_2", 1, "5_3_1", True),
        ],
    )


def test_invoice_audits(spark, tmp_path):
    source = write_tables(
        tmp_path,
        usps_monthly=[
            usps_transaction_row("'same", 3),
            usps_transaction_row("same", 3),
            usps_transaction_row("same", 1),
            usps_transaction_row("other", 2),
            usps_transaction_row("late", None, MAY),
        ],
        usps_weekly=[
            usps_transaction_row("same", 4, "6/10/2025"),
            usps_transaction_row("other", 2.01),
        ],
        ups_invoices=[
            ups_invoice_row("U", 5, "2025-05-19"),
            ups_invoice_row("U", 7, "2025-05-20"),
            ups_invoice_row("V", 1, "2025-05-04"),
        ],
        shipping_lines=[
            order_line_row("U"),
            order_line_row("U"),
            order_line_row("V"),
            order_line_row("V", "B"),
            order_line_row("unbilled"),
            order_line_row(" "),
        ],
    )
    schema = "tracking_number string, inv_date date, monthly_amount AMOUNT, weekly_amount AMOUNT, status string"
    assert_table_equal(
        audits.usps_feed_reconciliation(spark, source),
        schema,
        [
            ("same", JUNE, 4, 4, "agree"),
            ("other", JUNE, 2, 2.01, "differ"),
            ("late", MAY, None, None, "monthly_only"),
        ],
    )
    schema = "carrier string, status string, parcels long, total_charge AMOUNT"
    assert_table_equal(
        audits.invoice_match_audit(spark, source),
        schema,
        [
            ("ups", "single_unit", 1, 12),
            ("ups", "other_order", 1, 1),
            ("usps", "no_order", 3, 12.01),
            ("none", "not_invoiced", 1, 0),
        ],
    )
    schema = """carrier string, ship_month string, charges long, median_days int, p95_days int, max_days int,
        late_charges long, late_amount AMOUNT"""
    assert_table_equal(
        audits.invoice_delay_profile(spark, source),
        schema,
        [
            ("ups", "2025-05", 3, 14, 15, 15, 1, 7),
            ("usps", "2025-05", 6, 36, 36, 36, 5, 12.01),
        ],
    )


def test_data_quality_audits_and_quarantine(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        packed_boxes=[
            ("P", "2025-02-30", 0, "ENV", " "),
            ("Q", " ", None, "ENV", None),
            packed_box_row("R", 1, "1x2x3"),
        ],
        shipping_lines=[
            order_line_row("P", sku)
            for sku in ("fine", "gone", "gone", "torn", "weightless")
        ],
        sku_specs=[
            sku_spec_row("FINE", 1),
            sku_spec_row("fine ", 1),
            sku_spec_row("torn", 1),
            sku_spec_row("torn", 2),
            sku_spec_row("weightless", 0),
        ],
    )
    schema = "table_name string, column_name string, bad_text string, expected string, cell_count long"
    assert_table_equal(
        audits.source_rejects(spark, source, tmp_path),
        schema,
        [
            ("packed_boxes", "order_date", "2025-02-30", "date", 1),
            ("packed_boxes", "dimensions", "ENV", "size", 2),
        ],
    )
    multi_error_row, single_error_row = (
        Outputs(spark, tmp_path).quarantine().read().orderBy("record").collect()
    )
    assert [cell.column_name for cell in multi_error_row.bad_cells] == [
        "order_date",
        "dimensions",
    ]
    assert list(json.loads(single_error_row.record).values()) == [
        "Q",
        " ",
        None,
        "ENV",
        None,
    ]
    null_audit_df = audits.source_null_audit(spark, source).filter(
        "table_name = 'packed_boxes' AND null_count > 0"
    )
    schema = "column_name string, row_count long, null_count long, blank_count long, zero_count long"
    assert_table_equal(
        null_audit_df.drop("table_name"),
        schema,
        [("weight", 3, 1, 0, 1), ("order_number", 3, 1, 1, 0)],
    )
    schema = f"{UNIT_COLUMNS}, line_count long, spec_versions long, problem string"
    assert_table_equal(
        audits.spec_coverage_gaps(spark, source),
        schema,
        [
            ("gone", "EA", 2, 0, "missing"),
            ("torn", "EA", 1, 2, "conflicting"),
            ("weightless", "EA", 1, 1, "no_weight"),
        ],
    )


def test_billed_weight_audit_compares_scale_and_dimensional_weight(spark, tmp_path):
    invoices = [
        ups_invoice_row("bulky", 5, MAY, 50),
        ups_invoice_row("bulky", 1, weight=3),
        ups_invoice_row("bulky", weight=2),
        ups_invoice_row("bulky", 2, None, 0),
    ]
    invoices += [
        ups_invoice_row("even", weight=2),
        ups_invoice_row("heavy", weight=7.01),
        ups_invoice_row("loose"),
        ups_invoice_row("unweighed", 1, weight=0),
    ]
    boxes = [
        packed_box_row("bulky", 1, "10x10x3.01"),
        packed_box_row("even", 2, "10x10x2"),
        packed_box_row("heavy", 6.01, "1x1x1"),
    ]
    boxes += [
        packed_box_row("heavy", 1, "10x10x1"),
        packed_box_row("loose", 9, "ENV"),
        packed_box_row("vast", 1, "9000000x9000000x9000000.01"),
    ]
    invoices += [ups_invoice_row("vast")]
    actual_df = audits.billed_weight_audit(
        spark, write_tables(tmp_path, ups_invoices=invoices, packed_boxes=boxes), 100
    )
    schema = """tracking_number string, invoice_date date, billed_weight AMOUNT, charge AMOUNT, scale_weight AMOUNT,
        dim_weight decimal(38,2), due_weight decimal(38,2), status string"""
    assert_table_equal(
        actual_df,
        schema,
        [
            ("bulky", JUNE, 3, 8, 1, 4, 4, "under"),
            ("even", JUNE, 2, None, 2, 2, 2, "agree"),
            ("heavy", JUNE, 7.01, None, 6.01, 1, 7, "over"),
            ("loose", JUNE, 2, None, None, None, None, "no_box"),
            ("vast", JUNE, 2, None, 1, *[7_290_000_008_100_000_000] * 2, "under"),
        ],
    )


def test_freight_allocation_uses_weight_and_falls_back_to_units(spark, tmp_path):
    order_lines = [
        order_line_row("A"),
        order_line_row("B", "B"),
        order_line_row("both"),
        order_line_row("both"),
        order_line_row("both", "B"),
        order_line_row("new"),
        order_line_row("new", "C"),
    ]
    invoices = [
        ups_invoice_row("A", weight=1),
        ups_invoice_row("B", weight=6),
        ups_invoice_row("both", 12),
        ups_invoice_row("both", -2),
        ups_invoice_row("new", 3),
        ups_invoice_row("lost", 4),
    ]
    actual_df = weekly.freight_cost_allocation(
        spark, write_tables(tmp_path, shipping_lines=order_lines, ups_invoices=invoices)
    )
    schema = f"""tracking_number string, order_number string, {UNIT_COLUMNS}, units double, basis string, share double,
        parcel_charge AMOUNT, allocated AMOUNT"""
    assert_table_equal(
        actual_df,
        schema,
        [
            ("both", "order both", "A", "EA", 2, "weight", 0.25, 10, 2.5),
            ("both", "order both", "B", "EA", 1, "weight", 0.75, 10, 7.5),
            ("new", "order new", "A", "EA", 1, "units", 0.5, 3, 1.5),
            ("new", "order new", "C", "EA", 1, "units", 0.5, 3, 1.5),
            ("lost", None, None, None, None, "unmatched", 1, 4, 4),
        ],
    )


def test_freight_allocations_sum_to_parcel_charge_on_messy_data(spark, messy):
    unallocated = {}
    for row in weekly.freight_cost_allocation(spark, messy).collect():
        assert abs(row.allocated - Decimal(row.share) * row.parcel_charge) < Decimal(
            "0.01"
        )
        unallocated[row.tracking_number] = (
            unallocated.get(row.tracking_number, row.parcel_charge) - row.allocated
        )
    assert len(unallocated) > 200 and not any(unallocated.values())


@pytest.mark.parametrize(
    ("job", "parcels"),
    [
        (dashboard.cost_over_estimate, ["double", "bit", "free"]),
        (dashboard.cost_under_estimate, ["credit", "cent"]),
    ],
)
def test_cost_exports_are_sorted(spark, tmp_path, job, parcels):
    costs = {
        "bit": (11, 10),
        "free": (1, 0),
        "double": (4, 2),
        "cent": (9.99, 10),
        "credit": (-1, 2),
        "same": (3, 3),
    }
    cost_log = [
        (tracking_number, JUNE, JUNE, "F", "A", "EA", 1, *amounts)
        for tracking_number, amounts in costs.items()
    ]
    job(
        spark,
        write_tables(tmp_path / "source", cost_log=cost_log),
        output=tmp_path / "output",
    )
    (export_path,) = (tmp_path / "output").rglob("*_2025-06-16_1.csv")
    assert [
        row["tracking_number"]
        for row in csv.DictReader(export_path.read_text().splitlines())
    ] == parcels
