"""Test stock carton selection for synthetic products against hand-calculated results."""

from decimal import Decimal

import pytest

from parcelspec.plans.model import carton_right_sizing
from tests.comparing import assert_table_equal
from tests.making import write_tables
from tests.test_worked_examples import (
    UNIT_COLUMNS,
    packed_box_row,
    order_line_row,
    sku_spec_row,
    ups_invoice_row,
)

pytestmark = pytest.mark.together

COLUMNS = f"""{UNIT_COLUMNS}, shipments bigint, carton_height AMOUNT, carton_length AMOUNT, carton_width AMOUNT,
    status string, saved_volume double"""
NO_CARTON = (None, None, None)


def write_product_tables(folder, products, box_sizes):
    """Write the input tables. Each product is (SKU, supplier dimensions or None, *shipped box sizes)."""
    shipments = [
        (f"{sku} {n}", sku, size)
        for sku, _, *shipped_sizes in products
        for n, size in enumerate(shipped_sizes)
    ]
    return write_tables(
        folder,
        shipping_lines=[order_line_row(parcel, sku) for parcel, sku, _ in shipments],
        ups_invoices=[
            ups_invoice_row(parcel, size=size) for parcel, _, size in shipments
        ],
        sku_specs=[
            sku_spec_row(sku, 1, dimensions)
            for sku, dimensions, *_ in products
            if dimensions
        ],
        packed_boxes=[packed_box_row(None, 1, size) for size in box_sizes],
    )


def test_selects_smallest_stock_carton_that_fits_each_unit(spark, tmp_path):
    # With 200 valid boxes, a size used twice meets the 1% threshold; one used once does not. Three cartons tie at 144 cubic inches.
    box_sizes = (
        ["10x10x10"] * 191
        + ["4x6x6", "6x4x6"]
        + ["9x4x4"] * 2
        + ["9x8x2"] * 2
        + ["4.5x1.01x3"] * 2
        + ["5x5x5"]
    )
    products = [
        ("lowest", (4, 2, 4), "10x10x10", "10x10x10", "10x10x10"),
        ("shortest", (2, 7, 3), "12x12x2"),
        ("flat", (8, 2, 9), "12x12x1"),
        ("tiny", (1, 1, 1), "4x2x2", "4x2x2"),
        ("rare size", (5, 5, 5), "5x5x5"),
        ("too long", (10.01, 1, 1), "12x2x2"),
        ("sheet", (9, 6, 0), "9x6x3"),
        ("unknown", None, "9x6x3"),
        ("unmeasured", (1, 1, 1), "0x6x3"),
    ]
    assert_table_equal(
        carton_right_sizing(
            spark,
            write_product_tables(tmp_path, products, [*box_sizes, "ENV", "5x5x0"]),
        ),
        COLUMNS,
        [
            ("lowest", "EA", 3, 6, 6, 4, "downsize", 2568.0),
            ("shortest", "EA", 1, 9, 4, 4, "downsize", 144.0),
            ("flat", "EA", 1, 9, 8, 2, "keep", 0.0),
            ("tiny", "EA", 2, 4.5, 3, 1.01, "downsize", 4.73),
            ("rare size", "EA", 1, 10, 10, 10, "keep", 0.0),
            ("too long", "EA", 1, *NO_CARTON, "no_fit", 0.0),
            ("sheet", "EA", 1, *NO_CARTON, "no_size", 0.0),
            ("unknown", "EA", 1, *NO_CARTON, "no_size", 0.0),
            ("unmeasured", "EA", 1, *NO_CARTON, "no_size", 0.0),
        ],
    )


@pytest.mark.parametrize("sizes", [[], ["3x3x3", "4x4x4", "5x5x5"]])
def test_returns_no_fit_without_stock_cartons(spark, tmp_path, sizes):
    source = write_product_tables(tmp_path, [("A", (1, 1, 1), "9x6x3")], sizes)
    result_df = carton_right_sizing(spark, source, least_share=Decimal("0.34"))
    assert_table_equal(result_df, COLUMNS, [("A", "EA", 1, *NO_CARTON, "no_fit", 0.0)])
    assert "NestedLoop" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_rejects_zero_minimum_share(spark, empty):
    with pytest.raises(ValueError):
        carton_right_sizing(spark, empty, least_share=Decimal(0))
