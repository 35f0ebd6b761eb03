"""Helpers for building small test tables and DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelspec.sources.schemas import SCHEMAS


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    """Coerce a literal to its column type, so tests can use 1.5 for a decimal and "2025-06-01" for a date."""
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value


def make_arrow_table(
    schema: StructType, rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build an Arrow table. Each row is a tuple of all columns, or a dict whose omitted columns are null."""
    arrow_schema = to_arrow_schema(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    coerced = [
        {
            name: _coerce_value(value, arrow_schema.field(name).type)
            for name, value in row.items()
        }
        for row in records
    ]
    return pa.Table.from_pylist(coerced, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    struct_type = spark.sql(f"SELECT CAST(NULL AS STRUCT<{schema}>)").schema[0].dataType
    return spark.createDataFrame(make_arrow_table(struct_type, rows))


def write_parquet_file(
    path: Path, table_name: str, rows: Iterable[Mapping | Sequence]
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), path)


def write_tables(folder: Path, **rows_by_table: Iterable[Mapping | Sequence]) -> str:
    """Write every source table to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_parquet_file(
            folder / f"{table_name}.parquet",
            table_name,
            rows_by_table.pop(table_name, []),
        )
    assert not rows_by_table, f"no such tables: {list(rows_by_table)}"
    return str(folder)
