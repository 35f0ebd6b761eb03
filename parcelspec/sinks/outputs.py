"""Everything that the jobs store: the layout of the output folder and each dataset's declared columns."""

from __future__ import annotations

import json
import logging
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from parcelspec.columns import (
    CHARGED_LINE_KEY,
    MEASURE_COLS,
    PUBLISHED_MEASURE_COLS,
    DIMENSION_COLS,
    SUPPLIER_MEASURE_COLS,
    UNIT_KEY,
)
from parcelspec.functions.arithmetic import AMOUNT
from parcelspec.rules.compliance import FAIL_MEASURES, MAX_MEASURES, MEDIAN_COLUMNS
from parcelspec.sinks.datasets import CsvDataset, Dataset, KeyedDataset
from parcelspec.sources.schemas import (
    BIGINT,
    DATE,
    FLAG,
    INT,
    TEXT,
    columns,
    fields_of_type,
)
from parcelspec.storage.files import HadoopFileSystem
from parcelspec.storage.scratch import new_scratch_folder

log = logging.getLogger(__name__)

Folder = str | PathLike | None

# The part that seeds a log with records predating this output folder.
INITIAL_PART = "opening"

HISTORY_SCHEMA = columns(
    **fields_of_type(["tracking_number", "sku", "uom_norm", "uom_code"], TEXT),
    uom_quantity=INT,
    tran_date=DATE,
    inv_date=DATE,
    **fields_of_type(MEASURE_COLS, AMOUNT),
    base_unit=FLAG,
    **fields_of_type(SUPPLIER_MEASURE_COLS, AMOUNT),
    sales_status=TEXT,
    total_sales=AMOUNT,
    total_cost=AMOUNT,
)
PREDICTIONS_SCHEMA = columns(
    **fields_of_type([*UNIT_KEY, "uom_norm"], TEXT),
    uom_quantity=INT,
    base_unit=FLAG,
    **fields_of_type([*MEASURE_COLS, *SUPPLIER_MEASURE_COLS, *MAX_MEASURES], AMOUNT),
    **fields_of_type(FAIL_MEASURES, INT),
)
_PROPOSAL_FIELDS = {
    **fields_of_type(UNIT_KEY, TEXT),
    "uom_quantity": INT,
    **fields_of_type(MEASURE_COLS, AMOUNT),
}
UPLOAD_SCHEMA = columns(**_PROPOSAL_FIELDS)
PREDICTION_HISTORY_SCHEMA = columns(run_date=DATE, **_PROPOSAL_FIELDS)
CHANGE_LOG_SCHEMA = columns(
    run_date=DATE,
    iso_week=INT,
    **_PROPOSAL_FIELDS,
    **fields_of_type(
        [
            *PUBLISHED_MEASURE_COLS,
            "sum_dims",
            "published_sum_dims",
            "weight_change",
            "dims_change",
        ],
        AMOUNT,
    ),
)
_CHARGED_LINE_FIELDS = {
    **fields_of_type(CHARGED_LINE_KEY, TEXT),
    "inv_date": DATE,
    "uom_quantity": INT,
}
COST_LOG_SCHEMA = columns(
    **_CHARGED_LINE_FIELDS,
    uom_norm=TEXT,
    **fields_of_type(["cost", "estimated_cost", "cost_change"], AMOUNT),
    iso_week=INT,
    run_date=DATE,
)
COST_LEDGER_SCHEMA = columns(
    **_CHARGED_LINE_FIELDS, run_date=DATE, cost=AMOUNT, estimated_cost=AMOUNT
)
CATALOG_SCHEMA = columns(
    **fields_of_type(UNIT_KEY, TEXT),
    **fields_of_type(MEASURE_COLS, AMOUNT),
    outcome=TEXT,
)
REPLAYED_RUNS_SCHEMA = columns(
    run_date=DATE,
    **fields_of_type([*UNIT_KEY, "box_bin"], TEXT),
    shipments=BIGINT,
    **fields_of_type(MEASURE_COLS, AMOUNT),
)
USPS_WEEKLY_SCHEMA = columns(
    file_id=BIGINT,
    row_no=INT,
    **fields_of_type(["tracking_number", "postmark_date", "transaction_date"], TEXT),
    **fields_of_type(
        [
            "weight_lb",
            *(f"package_{dimension}" for dimension in DIMENSION_COLS),
            "transaction_amount",
        ],
        AMOUNT,
    ),
)
RECEIPTS_SCHEMA = columns(
    path=TEXT,
    size=BIGINT,
    modified_ms=BIGINT,
    fingerprint=TEXT,
    row_count=BIGINT,
    problem=TEXT,
)
QUARANTINE_SCHEMA = columns(
    table_name=TEXT,
    bad_cells=ArrayType(columns(column_name=TEXT, bad_text=TEXT, expected=TEXT)),
    record=TEXT,
)


def build_compliance_schema(sales_columns: Sequence[str]) -> StructType:
    """Build the compliance schema, which has one sales column per month and so varies by run."""
    return columns(
        sku=TEXT,
        uom_norm=TEXT,
        base_unit=FLAG,
        **fields_of_type(MEDIAN_COLUMNS, AMOUNT),
        weight_flag=TEXT,
        dim_flag=TEXT,
        **fields_of_type([*sales_columns, "trend"], AMOUNT),
    )


def _sanitize_filename(text: str) -> str:
    """Sanitize text for use in a file name. If it is altered, append a checksum to avoid collisions."""
    slug = re.sub("[^A-Za-z0-9-]+", "-", text)[:48]
    return slug if slug and slug == text else f"{slug}-{zlib.crc32(text.encode()):08x}"


class Outputs:
    """The datasets of one output folder. Without a folder, a dry run into the session's scratch space.

    What people and the dashboard open is CSV; what only jobs read again is Parquet.
    """

    def __init__(self, spark: SparkSession, folder: Folder = None) -> None:
        self.spark = spark
        self.is_dry_run = not folder
        self.folder = str(folder or new_scratch_folder(spark, "output"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def history(self) -> CsvDataset:
        return CsvDataset(self.spark, self.path("history"), HISTORY_SCHEMA)

    def predictions(self) -> CsvDataset:
        return CsvDataset(self.spark, self.path("predictions"), PREDICTIONS_SCHEMA)

    def compliance(self, sales_columns: Sequence[str] = ()) -> CsvDataset:
        return CsvDataset(
            self.spark, self.path("compliance"), build_compliance_schema(sales_columns)
        )

    def change_log(self) -> CsvDataset:
        return CsvDataset(self.spark, self.path("change_log"), CHANGE_LOG_SCHEMA)

    def cost_log(self) -> CsvDataset:
        return CsvDataset(self.spark, self.path("cost_log"), COST_LOG_SCHEMA)

    def catalog_upload(self, run_date: date) -> CsvDataset:
        return CsvDataset(
            self.spark,
            self.path("catalog_upload"),
            UPLOAD_SCHEMA,
            f"{run_date:%Y%m%d}_catalog_upload",
        )

    def prediction_history(self) -> Dataset:
        return self.table("prediction_history", PREDICTION_HISTORY_SCHEMA)

    def catalog(self) -> Dataset:
        return self.table("catalog", CATALOG_SCHEMA)

    def cost_ledger(self) -> KeyedDataset:
        return KeyedDataset(
            self.spark,
            self.path("cost_ledger"),
            COST_LEDGER_SCHEMA,
            CHARGED_LINE_KEY,
            [F.desc("run_date")],
        )

    def replayed_runs(self) -> Dataset:
        return self.table("replayed_runs", REPLAYED_RUNS_SCHEMA)

    def usps_weekly(self) -> Dataset:
        return self.table("usps_weekly", USPS_WEEKLY_SCHEMA)

    def receipts(self) -> Dataset:
        return self.table("statement_receipts", RECEIPTS_SCHEMA)

    def quarantine(self) -> Dataset:
        return self.table("quarantine", QUARANTINE_SCHEMA)

    def table(self, name: str, schema: StructType) -> Dataset:
        return Dataset(self.spark, self.path(name), schema)

    def export(
        self, name: str, report_date: date, df: DataFrame, subject: Sequence[str] = ()
    ) -> DataFrame:
        """Write a CSV report and read it back, overwriting any with the same date and `subject`.

        File names include the report name, subject and date.
        """
        part = "_".join([*map(_sanitize_filename, subject), str(report_date)])
        report = CsvDataset(self.spark, self.path(name), df.schema, f"{name}_{part}")
        report.overwrite(df, part)
        return report.read([part])

    @contextmanager
    def journal(self, job: str, **metadata: object) -> Iterator[None]:
        """Record a job's start, followed by its completion or failure."""
        self.record(job, "started", **metadata)
        try:
            yield
        except Exception as error:
            self.record(job, "failed", error=repr(error), **metadata)
            raise
        self.record(job, "finished", **metadata)

    def record(self, job: str, event: str, **metadata: object) -> None:
        """Log a job event and write it as a JSON file to the output folder's journal."""
        now = datetime.now(UTC)
        entry = json.dumps(
            {"at": now, "job": job, "event": event, **metadata},
            default=str,
            ensure_ascii=False,
        )
        log.info("%s", entry)
        filename = f"{now:%Y%m%dT%H%M%S%f}-{job}-{event}-{uuid.uuid4().hex[:4]}.json"
        HadoopFileSystem(self.spark, self.folder).write_text(
            self.path(f"journal/{filename}"), entry + "\n"
        )
