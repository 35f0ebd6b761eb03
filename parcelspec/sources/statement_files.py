"""Streaming readers for weekly postal statements that arrive in a landing folder as CSV or XLSX files.

Both formats share one output schema: the file's `path`, `size` and `modified_ms`, the statement
columns as strings, `row_no` if the file provides it, `is_header`, the `cell_count` and file `block`
offset of a CSV line, and `damage`, the error that aborted parsing of a workbook.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import batched, count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from parcelspec.operators.joins import skew_join
from parcelspec.sources import xlsx
from parcelspec.sources.schemas import (
    BIGINT,
    FLAG,
    INT,
    POSTAL_STATEMENT_SCHEMA,
    TEXT,
    columns,
    fields_of_type,
)
from parcelspec.sources.streams import create_file_stream_reader
from parcelspec.sources.tables import HEADER_ALIASES
from parcelspec.storage.files import escape_glob
from parcelspec.storage.scratch import stage

STATEMENT_COLUMNS = tuple(POSTAL_STATEMENT_SCHEMA.names)

# Maps the postal service's workbook headers to column names.
SHEET_HEADERS = {
    "Tracking Number": "tracking_number",
    "Postmark Date": "postmark_date",
    "Transaction Date (GMT)": "transaction_date",
    "Weight (lb)": "weight_lb",
    "Package Height": "package_height",
    "Package Length": "package_length",
    "Package Width": "package_width",
    "Transaction Amount": "transaction_amount",
}

LINE_SCHEMA = columns(
    path=TEXT,
    size=BIGINT,
    modified_ms=BIGINT,
    **fields_of_type(STATEMENT_COLUMNS, TEXT),
    row_no=INT,
    is_header=FLAG,
    cell_count=INT,
    block=BIGINT,
    damage=TEXT,
)

# The path is a URI, so escape plus signs to stop url_decode from turning them into spaces.
_FILE_METADATA_EXPRS = (
    "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
    "_metadata.file_size AS size",
    "unix_millis(_metadata.file_modification_time) AS modified_ms",
)

_LINES_PER_BATCH = 10_000

# Pickle task functions by value so that executors don't need the package installed.
for _module in (xlsx, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)


def _is_header_cell(column: str) -> Column:
    """Check whether a cell matches its column's name or an alias, ignoring case, whitespace and punctuation."""
    aliases = [alias for alias, name in HEADER_ALIASES.items() if name == column]
    normalized = F.regexp_replace(F.lower(column), "[^a-z0-9]", "")
    return normalized.isin([name.replace("_", "") for name in (column, *aliases)])


def csv_lines(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Stream the folder's `.csv` files, which have the eight statement columns and an optional trailing `row_no`.

    The header is read as a data row, so a file with unexpected columns is rejected without failing
    the stream. If no cell can contain line breaks, set `line_breaks=False` to read large files in parallel.
    """
    schema = columns(**fields_of_type([*STATEMENT_COLUMNS, "misfit"], TEXT))
    reader = (
        create_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .option("pathGlobFilter", "*.csv")
    )
    # A line with too many or too few fields is also kept verbatim in the corrupt record column, `misfit`.
    lines = reader.csv(
        escape_glob(folder),
        escape='"',
        multiLine=line_breaks,
        columnNameOfCorruptRecord="misfit",
    )
    delimiter_count = """length(regexp_replace(misfit, '"[^"]*"|[^,]', ''))"""
    is_header = F.lit(True)
    for column in STATEMENT_COLUMNS:
        is_header &= _is_header_cell(column)
    return lines.withColumn("is_header", is_header.eqNullSafe(True)).selectExpr(
        *_FILE_METADATA_EXPRS,
        *STATEMENT_COLUMNS,
        r"""try_cast(regexp_extract(misfit, r',"?(-?\d+)"?\s*$') AS INT) AS row_no""",
        "is_header",
        f"coalesce({delimiter_count} + 1, {len(STATEMENT_COLUMNS)}) AS cell_count",
        "_metadata.file_block_start AS block",
        "CAST(NULL AS STRING) AS damage",
    )


def assign_row_numbers(lines: DataFrame) -> DataFrame:
    """Materialize a batch and fill each missing `row_no` with the line's position after its file's header.

    Lines are numbered within each file block, then offset by the line counts of the preceding blocks.
    """
    staged = stage(
        lines.withColumn("serial", F.monotonically_increasing_id()), "statement-lines"
    )
    block_stats = staged.groupBy("path", "block").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last")
    )
    offset = (
        F.sum("lines").over(Window.partitionBy("path").orderBy("block"))
        - F.col("last")
        - 1
    )
    joined = skew_join(
        staged,
        block_stats.select("path", "block", offset.alias("shift")),
        ["path", "block"],
        "left",
    )
    return joined.withColumn(
        "row_no", F.expr("coalesce(row_no, int(serial + shift))")
    ).select(*lines.columns)


def workbook_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from every statement sheet in the folder's `.xlsx` files, matching columns by header.

    A workbook is a zip archive and is not splittable, but the format limits a sheet to about a million
    rows. Each workbook is parsed in a single task and emitted in small batches.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = (
        create_file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(schema)
    )
    workbooks = reader.option("pathGlobFilter", "*.xlsx").load(escape_glob(folder))
    return workbooks.selectExpr(*_FILE_METADATA_EXPRS, "content").mapInArrow(
        _parse_workbooks, LINE_SCHEMA
    )


def _parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(LINE_SCHEMA)
    for batch in batches:
        for row_index in range(batch.num_rows):
            file = batch.slice(row_index, 1).to_pylist()[0]
            for lines in batched(
                statement_lines(file.pop("content")), _LINES_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(
                    [file | line for line in lines], schema
                )


def statement_lines(content: bytes) -> Iterator[dict]:
    """Yield non-blank statement rows numbered from 1, then a record indicating whether a statement sheet was found.

    A statement sheet starts with all `SHEET_HEADERS`, in any order; other sheets and columns are ignored.
    A parse error in any sheet, even partway through, ends the output with an error record that rejects the file.
    """
    has_statement, row_numbers = False, count(1)
    try:
        for rows in xlsx.read_sheets(content):
            non_empty_rows = (cells for _, cells in rows if cells)
            column_positions = {
                SHEET_HEADERS.get(text): column
                for column, text in next(non_empty_rows, {}).items()
            }
            has_statement |= (
                is_statement := column_positions.keys() >= set(STATEMENT_COLUMNS)
            )
            for cells in non_empty_rows:
                line = {
                    name: cells.get(column_positions[name], "")
                    for name in STATEMENT_COLUMNS
                    if is_statement
                }
                if "".join(line.values()).strip(" "):
                    yield {**line, "row_no": next(row_numbers), "is_header": False}
        yield {"is_header": has_statement}
    except MemoryError:
        raise
    except Exception as error:
        # The content is already in memory, so any other error indicates a corrupt file.
        yield {"is_header": False, "damage": f"damaged workbook: {error!a}"}
