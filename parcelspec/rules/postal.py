"""Parse and reconcile USPS transactions from two overlapping feeds: delayed monthly and on-request weekly statements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspec.columns import DIMENSION_COLS
from parcelspec.functions.arithmetic import sum_or_null
from parcelspec.functions.dates import format_ordinal_date, week_start
from parcelspec.functions.text import has_text, read_date
from parcelspec.operators.parsing import with_columns_evaluated_once
from parcelspec.settings import Settings


def parse_transactions(statement: DataFrame) -> DataFrame:
    """Parse either feed, keeping rows with a tracking number and a valid date. Stateless, so it supports streaming.

    Tracking numbers come wrapped in apostrophes, which keep spreadsheets from reading them as numbers.
    """
    dated_lines = with_columns_evaluated_once(
        statement, inv_date=read_date("transaction_date")
    ).filter("inv_date IS NOT NULL")
    transactions = with_columns_evaluated_once(
        dated_lines, tran_date=read_date("postmark_date")
    ).selectExpr(
        "tran_date",
        "inv_date",
        r"replace(tracking_number, '\'') AS tracking_number",
        "weight_lb AS weight",
        *(f"package_{dim} AS {dim}" for dim in DIMENSION_COLS),
        "transaction_amount AS amount",
    )
    return transactions.filter(has_text("tracking_number"))


def get_recent_transactions(
    monthly: DataFrame, weekly: DataFrame, settings: Settings
) -> DataFrame:
    """Union both feeds, each filtered to its own lookback period. Overlapping rows are not deduplicated."""
    recent_monthly = parse_transactions(monthly).filter(
        settings.postal_monthly_period.covers("inv_date")
    )
    recent_weekly = parse_transactions(weekly).filter(
        settings.postal_weekly_period.covers("inv_date")
    )
    return recent_monthly.unionByName(recent_weekly)


def reconcile(monthly: DataFrame, weekly: DataFrame) -> DataFrame:
    """Compare the two feeds' total charges per parcel and date. Duplicate amounts count once."""
    combined = parse_transactions(monthly).withColumn("monthly", F.lit(True))
    combined = combined.unionByName(
        parse_transactions(weekly).withColumn("monthly", F.lit(False))
    )
    amounts = combined.groupBy("tracking_number", "inv_date", "amount").agg(
        F.bool_or("monthly").alias("in_monthly"),
        F.bool_or(~F.col("monthly")).alias("in_weekly"),
    )
    monthly_amount = sum_or_null("IF(in_monthly, amount, NULL)")
    weekly_amount = sum_or_null("IF(in_weekly, amount, NULL)")
    status = (
        F.when(~F.bool_or("in_weekly"), "monthly_only")
        .when(~F.bool_or("in_monthly"), "weekly_only")
        .when(monthly_amount.eqNullSafe(weekly_amount), "agree")
        .otherwise("differ")
    )
    return amounts.groupBy("tracking_number", "inv_date").agg(
        monthly_amount.alias("monthly_amount"),
        weekly_amount.alias("weekly_amount"),
        status.alias("status"),
    )


def with_request_week(run_days: DataFrame) -> DataFrame:
    """Add the last full week before each `run_day`, and its formatted date range for the statement request."""
    return (
        run_days.withColumn("week_start", F.date_sub(week_start("run_day"), 7))
        .withColumn("week_end", F.date_add("week_start", 6))
        .withColumn(
            "period_text",
            F.concat_ws(
                " thru ",
                format_ordinal_date("week_start"),
                format_ordinal_date("week_end"),
            ),
        )
    )


def build_request_calendar(weekly: DataFrame, run_day: date | None = None) -> DataFrame:
    """Return the week to request and its loaded row count, for `run_day` or by default every date in the feed."""
    run_days = (
        weekly.groupBy(read_date("transaction_date").alias("run_day")).count().dropna()
    )
    weekly_counts = run_days.groupBy(week_start("run_day").alias("week_start")).agg(
        F.sum("count").alias("loaded")
    )
    if run_day is not None:
        run_days = weekly.sparkSession.sql("SELECT :day AS run_day", {"day": run_day})
    return (
        with_request_week(run_days)
        .join(weekly_counts, "week_start", "left")
        .select(
            "run_day",
            "week_start",
            "week_end",
            "period_text",
            F.zeroifnull("loaded").alias("loaded_rows"),
        )
    )
