"""Column name groups and keys shared across the package."""

DIMENSION_COLS = ("height", "length", "width")
MEASURE_COLS = ("weight", *DIMENSION_COLS)

SUPPLIER_DIMENSION_COLS = tuple(f"supplier_{dim}" for dim in DIMENSION_COLS)
SUPPLIER_MEASURE_COLS = ("supplier_weight", *SUPPLIER_DIMENSION_COLS)

PUBLISHED_DIMENSION_COLS = tuple(f"published_{dim}" for dim in DIMENSION_COLS)
PUBLISHED_MEASURE_COLS = ("published_weight", *PUBLISHED_DIMENSION_COLS)

PARCEL_KEY = ("tracking_number",)

# Identifies one billing event for a parcel by its shipment or correction date and its invoice date.
INVOICE_KEY = ("tran_date", "inv_date", *PARCEL_KEY)

# Product unit keys, using the raw unit of measure from the order or its normalised form.
UNIT_KEY = ("sku", "uom_code")
NORMALISED_UNIT_KEY = ("sku", "uom_norm")

# Identifies one product unit shipped in one parcel.
SHIPMENT_KEY = (*PARCEL_KEY, *NORMALISED_UNIT_KEY)

# Identifies one order line charged on one invoice date: the grain of the cost report.
CHARGED_LINE_KEY = (
    "inv_date",
    *PARCEL_KEY,
    "fulfillment_number",
    *UNIT_KEY,
    "uom_quantity",
)
