"""Helpers for comparing results regardless of row order and running reference SQL queries."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from parcelspec.functions.arithmetic import AMOUNT_SQL_TYPE
from tests.making import make_arrow_table


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    rows = [tuple(row) for row in rows]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        # Sort by non-float columns first so that floating-point error cannot change the order.
        column_order = sorted(range(len(row)), key=float_indices.__contains__)
        return [(0,) if row[i] is None else (1, row[i]) for i in column_order]

    return sorted(rows, key=sort_key)


def _values_equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-12, abs_tol=1e-12)
    return found == expected


def assert_rows_equal(
    result: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = sort_rows(
        result.collect() if isinstance(result, DataFrame) else result
    )
    expected_rows = sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_table_equal(
    result: DataFrame, schema_ddl: str, expected: Iterable[tuple]
) -> None:
    """Assert that the schema and rows match, converting the expected rows to the schema's types.

    `AMOUNT` in `schema_ddl` is shorthand for `AMOUNT_SQL_TYPE`.
    """
    schema = StructType.fromDDL(schema_ddl.replace("AMOUNT", AMOUNT_SQL_TYPE))
    assert result.schema.simpleString() == schema.simpleString()
    assert_rows_equal(
        result, (row.values() for row in make_arrow_table(schema, expected).to_pylist())
    )


def run_sql(sql: str, folder: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in `folder` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, folder: str | Path) -> None:
    expected_columns, expected_rows = run_sql(sql, folder)
    assert result.columns == expected_columns
    assert_rows_equal(result, expected_rows)
