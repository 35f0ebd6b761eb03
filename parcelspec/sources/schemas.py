"""Source table schemas. Weights are in pounds, dimensions in inches and monetary amounts in dollars."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from parcelspec.columns import (
    MEASURE_COLS,
    PUBLISHED_MEASURE_COLS,
    SUPPLIER_MEASURE_COLS,
)

TEXT = StringType()
DATE = DateType()
INT = IntegerType()
BIGINT = LongType()
FLAG = BooleanType()
MEASURE = DecimalType(9, 2)
MONEY = DecimalType(12, 2)


def columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def fields_of_type(names: Iterable[str], data_type: DataType) -> Mapping[str, DataType]:
    return dict.fromkeys(names, data_type)


POSTAL_STATEMENT_SCHEMA = columns(
    tracking_number=TEXT,
    postmark_date=TEXT,
    transaction_date=TEXT,
    weight_lb=MEASURE,
    package_height=MEASURE,
    package_length=MEASURE,
    package_width=MEASURE,
    transaction_amount=MONEY,
)

# Tables populated by the carriers and the warehouse's own systems.
FEED_SCHEMAS = {
    "fedex_invoices": columns(
        tracking_id=TEXT,
        tracking_prefix=TEXT,
        invoice_date=DATE,
        actual_weight=MEASURE,
        dim_height=TEXT,
        dim_length=TEXT,
        dim_width=TEXT,
        net_charge=MONEY,
    ),
    "ups_invoices": columns(
        tracking_number=TEXT,
        transaction_date=DATE,
        invoice_date=DATE,
        entered_weight=MEASURE,
        billed_weight=MEASURE,
        package_dimensions=TEXT,
        keyed_dimensions=TEXT,
        net_amount=MONEY,
    ),
    "usps_monthly": POSTAL_STATEMENT_SCHEMA,
    "usps_weekly": POSTAL_STATEMENT_SCHEMA,
    "packed_boxes": columns(
        tracking_number=TEXT,
        order_date=TEXT,
        weight=MEASURE,
        dimensions=TEXT,
        order_number=TEXT,
    ),
    "shipping_lines": columns(
        order_number=TEXT,
        order_date=DATE,
        fulfillment_number=TEXT,
        tracking_number=TEXT,
        sku=TEXT,
        uom_code=TEXT,
        uom_quantity=INT,
        quantity=INT,
        estimated_cost=TEXT,
    ),
    "sku_specs": columns(
        sku=TEXT,
        uom_code=TEXT,
        uom_quantity=TEXT,
        base_unit=TEXT,
        **fields_of_type(SUPPLIER_MEASURE_COLS, TEXT),
        **fields_of_type(PUBLISHED_MEASURE_COLS, TEXT),
    ),
    "order_revenue": columns(
        tracking_number=TEXT,
        parent_sku=TEXT,
        ordered_at=TimestampNTZType(),
        sales_status=TEXT,
        total_sales=MONEY,
        total_cost=MONEY,
    ),
}

# Historical tables: archived shipments and logs from previous weekly runs.
RECORD_SCHEMAS = {
    "shipment_archive": columns(
        tracking_number=TEXT,
        tran_date=DATE,
        inv_date=DATE,
        sku=TEXT,
        uom_code=TEXT,
        uom_quantity=INT,
        **fields_of_type(MEASURE_COLS, MEASURE),
    ),
    "cost_log": columns(
        tracking_number=TEXT,
        run_date=DATE,
        inv_date=DATE,
        fulfillment_number=TEXT,
        sku=TEXT,
        uom_code=TEXT,
        uom_quantity=INT,
        cost=MONEY,
        estimated_cost=MONEY,
    ),
    "prediction_log": columns(
        sku=TEXT,
        uom_code=TEXT,
        run_date=DATE,
        uom_quantity=INT,
        **fields_of_type(MEASURE_COLS, MEASURE),
        **fields_of_type(PUBLISHED_MEASURE_COLS, MEASURE),
    ),
}

SCHEMAS = FEED_SCHEMAS | RECORD_SCHEMAS
