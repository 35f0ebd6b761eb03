"""Publish a run's results. Each step is idempotent and returns its rows as read back from storage."""

from __future__ import annotations

import re
import uuid
from datetime import date
from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspec.columns import UNIT_KEY
from parcelspec.operators.ranking import ntile_bucket, number_rows
from parcelspec.plans.run import WeeklyRun
from parcelspec.rules import audits, sales
from parcelspec.settings import Settings
from parcelspec.sinks.datasets import Dataset
from parcelspec.sinks.outputs import INITIAL_PART, Outputs
from parcelspec.storage.scratch import stage


def _sales_columns(columns: list[str]) -> list[str]:
    return [name for name in columns if re.fullmatch(r"sales_\d+_\d+", name)]


def select_report_months(compliance: DataFrame, settings: Settings) -> DataFrame:
    """Drop sales columns outside the report months from the compliance dataset."""
    report_cols = {sales.month_column(month) for month in settings.report_months}
    return compliance.drop(
        *(
            name
            for name in _sales_columns(compliance.columns)
            if name not in report_cols
        )
    )


def publish_history(run: WeeklyRun, outputs: Outputs) -> DataFrame:
    dataset = outputs.history()
    dataset.overwrite(run.history)
    return dataset.read()


def publish_predictions(run: WeeklyRun, outputs: Outputs) -> DataFrame:
    dataset = outputs.predictions()
    dataset.overwrite(run.predictions)
    return dataset.read()


def publish_compliance(run: WeeklyRun, outputs: Outputs) -> DataFrame:
    """Overwrite the compliance dataset and record null counts per metrics column to track catalog coverage gaps."""
    dataset = outputs.compliance(_sales_columns(run.compliance.columns))
    dataset.overwrite(run.compliance)
    published = dataset.read()
    missing_counts = audits.count_missing_values(
        {"compliance": published.select(*run.metrics.columns)}
    ).collect()
    outputs.record(
        "compliance_report",
        "audited",
        null_counts={row.column_name: row.null_count for row in missing_counts},
    )
    return published


def publish_upload(run: WeeklyRun, outputs: Outputs) -> DataFrame:
    """Overwrite the upload files for the run date. Each file is written by a separate task."""
    run_date = run.settings.run_date
    dataset = outputs.catalog_upload(run_date)
    part = str(run_date)
    # Stage first, or the sort would compute the predictions twice: once to sample and once to sort.
    proposals = stage(run.proposals, "proposals")
    row_count = proposals.count()
    if file_count := ceil(row_count / run.settings.upload_rows):
        bucket = ntile_bucket("row_no", row_count, file_count)
        partitioned = number_rows(proposals, UNIT_KEY, "row_no").repartitionById(
            file_count, bucket - 1
        )
        dataset.overwrite(partitioned.sortWithinPartitions(*UNIT_KEY), part)
    else:
        dataset.clear(part)
    file_number = F.regexp_extract(F.input_file_name(), r"(\d+)\.csv$", 1)
    return dataset.read([part]).withColumn("piece", file_number.cast("int"))


def open_prediction_history(run: WeeklyRun, outputs: Outputs) -> None:
    outputs.prediction_history().append_once(run.tables["prediction_log"], INITIAL_PART)


def open_cost_log(run: WeeklyRun, outputs: Outputs) -> None:
    outputs.cost_log().append_once(run.logged_costs, INITIAL_PART)


def open_change_log(run: WeeklyRun, outputs: Outputs) -> None:
    outputs.change_log().append_once(run.logged_changes, INITIAL_PART)


def append_predictions(run: WeeklyRun, outputs: Outputs) -> DataFrame:
    """Append proposals for units not yet stored for the run date and return the full prediction history."""
    history = outputs.prediction_history()
    run_date = run.settings.run_date
    existing_keys = (
        history.read()
        .filter(F.col("run_date") == run_date)
        .select(*UNIT_KEY)
        .distinct()
    )
    new_rows = run.proposals.join(
        existing_keys, list(UNIT_KEY), "left_anti"
    ).withColumn("run_date", F.lit(run_date))
    history.append_once(new_rows, f"{run_date}-{uuid.uuid4().hex[:8]}")
    return history.read()


def append_costs(run: WeeklyRun, outputs: Outputs) -> DataFrame:
    return _append_run_if_absent(
        outputs.cost_log(), run.shipment_costs, run.settings.run_date
    )


def append_changes(run: WeeklyRun, outputs: Outputs) -> DataFrame:
    return _append_run_if_absent(
        outputs.change_log(), run.proposed_changes, run.settings.run_date
    )


def _append_run_if_absent(log: Dataset, df: DataFrame, run_date: date) -> DataFrame:
    """Append `df` unless the log already has rows for `run_date`, and return the stored rows for that date.

    Only the initial part and the run date's part can contain these rows, so other parts are not read.
    """
    if log.has(INITIAL_PART):
        existing = log.read([INITIAL_PART]).filter(F.col("run_date") == run_date)
        if not existing.isEmpty():
            return existing
    log.append_once(df, str(run_date))
    return log.read([str(run_date)])


class PublishedDatasets:
    """The five published datasets used by the dashboard, exposed under their `WeeklyRun` attribute names."""

    def __init__(self, outputs: Outputs) -> None:
        required = (
            outputs.history,
            outputs.predictions,
            outputs.compliance,
            outputs.change_log,
            outputs.cost_log,
        )
        for dataset in (open_dataset() for open_dataset in required):
            if not dataset.parts():
                raise FileNotFoundError(f"nothing is published in {dataset.path}")
        self.outputs = outputs

    @cached_property
    def filled(self) -> DataFrame:
        return self.outputs.history().read()

    @cached_property
    def predictions(self) -> DataFrame:
        return self.outputs.predictions().read()

    @cached_property
    def compliance(self) -> DataFrame:
        return self.outputs.compliance(
            _sales_columns(self.outputs.compliance().header())
        ).read()

    @property
    def metrics(self) -> DataFrame:
        return self.compliance

    @cached_property
    def logged_changes(self) -> DataFrame:
        return self.outputs.change_log().read()

    @cached_property
    def logged_costs(self) -> DataFrame:
        return self.outputs.cost_log().read()
