"""Parse packing station records, the fallback for measures missing from carrier invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspec.columns import MEASURE_COLS, PARCEL_KEY, DIMENSION_COLS
from parcelspec.functions.boxes import sort_dimensions
from parcelspec.functions.text import has_min_size_length, read_date, parse_dimensions
from parcelspec.operators.parsing import with_columns_evaluated_once


def parse_packed_boxes(packed_boxes: DataFrame) -> DataFrame:
    """Parse the boxes that have a valid date. Dimensions are 0 if no size was entered and null if it is malformed."""
    has_size = has_min_size_length("dimensions")
    dimensions = {
        name: F.when(has_size, dim).otherwise(0)
        for name, dim in zip(DIMENSION_COLS, parse_dimensions("dimensions"))
    }
    dated_boxes = with_columns_evaluated_once(
        packed_boxes, order_date=read_date("order_date")
    ).filter("order_date IS NOT NULL")
    return dated_boxes.withColumns(dimensions).select(
        *PARCEL_KEY, "order_date", *MEASURE_COLS, "order_number"
    )


def filter_valid_sizes(df: DataFrame) -> DataFrame:
    """Keep rows whose three dimensions are all positive, and sort the dimensions within each row."""
    return df.filter("height > 0 AND length > 0 AND width > 0").withColumns(
        sort_dimensions()
    )


def get_box_sizes(packed_boxes: DataFrame) -> DataFrame:
    """Return the sorted dimensions of every box with a valid date and size."""
    sizes = parse_packed_boxes(packed_boxes).select(*DIMENSION_COLS)
    return filter_valid_sizes(
        with_columns_evaluated_once(
            sizes, **{dim: F.col(dim) for dim in DIMENSION_COLS}
        )
    )
