"""Jobs for requesting and ingesting weekly USPS statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelspec.rules import postal
from parcelspec.settings import DEFAULTS, Settings
from parcelspec.sinks.outputs import Folder, Outputs
from parcelspec.sources.tables import Source, open_tables
from parcelspec.streaming.drop_folder import (
    DropFolder,
    load_statements,
    initialize_weekly_table,
)


def statement_request(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the statement week to request on the run date and whether any of its data is already loaded."""
    return postal.build_request_calendar(
        open_tables(spark, source)["usps_weekly"], settings.run_date
    )


def statement_request_weeks(spark: SparkSession, source: Source) -> DataFrame:
    """For each day, return a label for the statement week to request and how much of its data is loaded."""
    return postal.build_request_calendar(open_tables(spark, source)["usps_weekly"])


def statement_ingest(
    spark: SparkSession,
    source: Source,
    drop: DropFolder,
    output: Folder,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load pending CSV files and workbooks from the drop folder and return the full weekly table."""
    outputs = Outputs(spark, output)
    initialize_weekly_table(outputs, open_tables(spark, source)["usps_weekly"])
    load_statements(spark, drop, outputs, settings.run_date)
    return outputs.usps_weekly().read()
