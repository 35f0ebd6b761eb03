"""Ingest weekly postal statements from a drop folder, loading each file atomically and exactly once.

Streaming checkpoints track files by name only, but a corrected statement keeps its name and the next
week's statement may reuse it. Each checkpoint is therefore scoped to one set of pending files, and the
receipts table tracks ingestion: a file counts as loaded once rows are stored for its name and content.
"""

from __future__ import annotations

import hashlib
import posixpath
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from parcelspec.functions.text import has_text, read_number
from parcelspec.operators.joins import skew_join
from parcelspec.rules.audits import is_malformed
from parcelspec.session import run_concurrently
from parcelspec.sinks.outputs import INITIAL_PART, Outputs
from parcelspec.sources.schemas import POSTAL_STATEMENT_SCHEMA
from parcelspec.sources.statement_files import (
    STATEMENT_COLUMNS,
    csv_lines,
    assign_row_numbers,
    workbook_lines,
)
from parcelspec.storage.files import File, HadoopFileSystem
from parcelspec.streaming.batches import batch_part_name, process_available_batches

NUMERIC_COLUMNS = tuple(
    column.name
    for column in POSTAL_STATEMENT_SCHEMA
    if isinstance(column.dataType, DecimalType)
)

# The file ID is the last number in the file name, e.g. 12 for `statement_12.csv`.
FILE_ID_PATTERN = r"((?<=_)-\d+|\d+)[^\d/]*$"

EMPTY_FILE_REASON = "the file is empty, or changed while it was read"


@dataclass(frozen=True)
class DropFolder:
    """Configuration of the drop folder for incoming statements.

    Attributes:
        path: Folder to ingest from. It does not have to exist.
        archive: Destination for loaded files, on the same file system. Defaults to `<path>/_loaded`.
        files_per_batch: Maximum number of files per micro-batch. Defaults to all pending files.
        line_breaks: Whether CSV fields can be multiline. If false, large files are read in parallel.
    """

    path: str
    archive: str | None = None
    files_per_batch: int | None = None
    line_breaks: bool = True


def initialize_weekly_table(outputs: Outputs, usps_weekly: DataFrame) -> None:
    """Seed the weekly table with previously loaded rows. Subsequent calls have no effect."""
    null_file_columns = {
        "file_id": F.lit(None).cast("bigint"),
        "row_no": F.lit(None).cast("int"),
    }
    outputs.usps_weekly().append_once(
        usps_weekly.withColumns(null_file_columns), INITIAL_PART
    )


def read_ingested_rows(outputs: Outputs) -> DataFrame:
    """Return the statement rows ingested from the drop folder across all runs."""
    return (
        outputs.usps_weekly()
        .read(_list_stored_batches(outputs))
        .select(*STATEMENT_COLUMNS)
    )


def load_statements(
    spark: SparkSession, drop_folder: DropFolder, outputs: Outputs, run_date: date
) -> dict[str, str]:
    """Append pending statements to the weekly table and archive them under the run date.

    A file with a malformed number or truncated line is rejected entirely and left in place. Rejected file
    names and reasons are recorded and returned. Files are archived only after all rows are written.
    """
    if outputs.is_dry_run:
        raise ValueError(
            "loading a drop folder needs an output folder, or archived files' rows would be lost"
        )
    fs = HadoopFileSystem(spark, drop_folder.path)
    readers = {
        "csv": partial(csv_lines, line_breaks=drop_folder.line_breaks),
        "xlsx": workbook_lines,
    }
    errors: dict[File, str | None] = {}
    for suffix, reader in readers.items():
        if pending_files := fs.find(drop_folder.path, f"[!._]*.{suffix}"):
            errors |= _load(
                reader(spark, drop_folder.path, drop_folder.files_per_batch),
                pending_files,
                outputs,
            )
    loaded_files = [file for file, error in errors.items() if error is None]
    archive_file = partial(
        _archive_file,
        fs,
        drop_folder.archive or f"{drop_folder.path}/_loaded",
        run_date,
    )
    run_concurrently(spark, (partial(archive_file, file) for file in loaded_files))
    rejected = {file.name: error for file, error in errors.items() if error}
    outputs.record(
        "drop_folder",
        "loaded",
        run_date=run_date,
        files=len(loaded_files),
        rejected=rejected,
    )
    return rejected


def _list_stored_batches(outputs: Outputs) -> list[str]:
    return [part for part in outputs.usps_weekly().parts() if part != INITIAL_PART]


def _load(
    lines: DataFrame, pending_files: list[File], outputs: Outputs
) -> dict[File, str | None]:
    """Ingest the pending files and map each to its rejection reason, or to None if it is loaded."""
    delivery = "drop-" + hashlib.sha256(repr(pending_files).encode()).hexdigest()[:16]
    process_available_batches(
        lines,
        outputs.usps_weekly().path,
        partial(_store_batch, outputs, delivery),
        feed=delivery,
    )
    receipts_df = outputs.receipts().read(
        [part for part in _list_stored_batches(outputs) if part.startswith(delivery)]
    )
    errors = {
        File(row.path, row.size, row.modified_ms): row.problem
        for row in receipts_df.toLocalIterator()
    }
    return {file: errors.get(file, EMPTY_FILE_REASON) for file in pending_files}


def _store_batch(
    outputs: Outputs, delivery: str, lines: DataFrame, number: int
) -> None:
    part = batch_part_name(number, delivery)
    receipts = outputs.receipts()
    lines = assign_row_numbers(lines)
    receipts.append_once(_validate_files(lines), part)
    loaded_files_df = receipts.read(_list_stored_batches(outputs)).filter(
        "problem IS NULL"
    )
    new_files_df = (
        receipts.read([part])
        .filter("problem IS NULL")
        .join(loaded_files_df, "fingerprint", "left_anti")
    )
    accepted_df = skew_join(lines, new_files_df.select("path"), ["path"], "left_semi")
    outputs.usps_weekly().append_once(_parse_rows(accepted_df), part)


def _validate_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with a fingerprint of its name and content, and any rejection reason."""
    numeric_errors = (
        F.when(
            is_malformed(name, "number"),
            F.format_string(f"{name} is not a number: '%s'", name),
        )
        for name in NUMERIC_COLUMNS
    )
    hash_inputs = ", ".join(f"coalesce({name}, '')" for name in STATEMENT_COLUMNS)
    agg_exprs = (
        f"substring_index(path, '/', -1) || ':' || sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(20))) AS fingerprint",
        "count_if(NOT is_header) AS row_count",
        f"""CASE
            WHEN count(damage) > 0 THEN min(damage)
            WHEN count_if(is_header) <> 1 THEN 'expected one header of the columns {", ".join(STATEMENT_COLUMNS)}'
            WHEN max(cell_count) > max(cell_count) FILTER (WHERE is_header) THEN 'a row has more cells than the header'
            WHEN min(cell_count) < max(cell_count) THEN 'a row has fewer cells than the header'
            ELSE min(coalesce('row ' || row_no || ': ', '') || fault) FILTER (WHERE NOT is_header)
        END AS problem""",
    )
    return (
        lines.withColumn("fault", F.coalesce(*numeric_errors))
        .groupBy(*File._fields)
        .agg(*map(F.expr, agg_exprs))
    )


def _parse_rows(lines: DataFrame) -> DataFrame:
    columns = {
        name: (
            read_number(name)
            if name in NUMERIC_COLUMNS
            else F.when(has_text(name), F.col(name))
        )
        for name in STATEMENT_COLUMNS
    }
    file_id = F.regexp_extract("path", FILE_ID_PATTERN, 1).try_cast("bigint")
    return lines.filter("NOT is_header").withColumns({**columns, "file_id": file_id})


def _archive_file(
    files: HadoopFileSystem, archive: str, run_date: date, file: File
) -> None:
    """Move a file to the archive, appending the run date to its name and a counter on name collisions."""
    stem, suffix = posixpath.splitext(file.name)
    candidate_paths = (
        f"{archive}/{stem}_{run_date}{f'_{n}' if n > 1 else ''}{suffix}"
        for n in count(1)
    )
    files.make_folder(archive)
    files.move(
        file.path, next(path for path in candidate_paths if not files.exists(path))
    )
