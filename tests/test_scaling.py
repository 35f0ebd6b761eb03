"""Query plan properties that matter at scale, reproduced on small tables."""

import re
from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from parcelspec.learning import anomalies
from parcelspec.operators.distributions import replace_outliers
from parcelspec.operators.ranking import number_rows
from parcelspec.plans import extract, model, weekly
from parcelspec.plans.run import INVOICE_TABLES, WeeklyRun, build_batched_runs
from parcelspec.rules import catalog
from parcelspec.session import configured
from parcelspec.settings import Settings
from tests.comparing import assert_rows_equal
from tests.making import make_df, write_tables

# Disable automatic broadcast joins and lower the AQE skew threshold to a few kilobytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large(spark):
    with configured(
        spark, {**LARGE_DATA_CONF, "spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield spark


def test_replace_outliers_spreads_skewed_key_across_tasks(large):
    df = large.range(60_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id % 2000) AS key",
        "CAST(IF(id % 41 = 0, 500, pmod(hash(id), 90)) AS DECIMAL(18, 2)) AS a",
    )
    cleaned_df = replace_outliers(df, ["key"], ["a"], Decimal("1.5")).withColumn(
        "task", F.spark_partition_id()
    )
    # A downstream groupBy on the key prevents AQE from splitting the skewed partition of a plain join.
    task_counts = (
        cleaned_df.groupBy("key", "task").agg(F.count("a").alias("rows")).collect()
    )
    hot_key_counts = [row.rows for row in task_counts if row.key == 0]
    assert sum(hot_key_counts) >= 20_000
    assert max(hot_key_counts) < sum(hot_key_counts) / 2


def test_join_unit_versions_spreads_skewed_key_across_tasks(large):
    def make_units_df(row_count, sku_expr):
        return large.range(row_count, numPartitions=8).selectExpr(
            "id", f"string({sku_expr}) AS sku", "'EA' AS uom_code"
        )

    specs_df = catalog.with_normalized_unit(
        make_units_df(60_000, "IF(id % 3 = 0, 0, id)")
    )
    catalog_df = specs_df.withColumns(
        dict.fromkeys(catalog.SUPPLIER_COLUMNS, F.hash("id"))
    )
    # Unit 0 is the hot key, unit 3 is missing from the catalog, and unit 4 has a null SKU.
    shipments_df = make_units_df(5, "nullif(id, 4)")
    joined_df = catalog.join_unit_versions(
        shipments_df, catalog.get_unit_versions(catalog_df, shipments_df)
    )
    by_task = joined_df.withColumn("task", F.spark_partition_id()).groupBy("id", "task")
    task_counts = by_task.agg(
        F.count("*").alias("rows"), F.count("supplier_weight").alias("known")
    ).collect()
    hot_key_counts = [row.rows for row in task_counts if row.id == 0]
    assert (
        sum(hot_key_counts) == 20_000 and max(hot_key_counts) < sum(hot_key_counts) / 2
    )
    other_key_counts = sorted(
        (row.id, row.rows, row.known) for row in task_counts if row.id
    )
    assert other_key_counts == [(1, 1, 1), (2, 1, 1), (3, 1, 0), (4, 1, 0)]


def test_placeholder_tracking_number_does_not_explode_courier_joins(spark, tmp_path):
    """A many-to-many join of either carrier's invoice lines with these boxes would produce 900 million rows."""
    count, day = 30_000, "2025-06-01"
    source = write_tables(
        tmp_path,
        ups_invoices=[
            ("PICKUP", day, day, None, Decimal(n) / 100, "", "", 5)
            for n in range(count)
        ],
        fedex_invoices=[
            ("PICKUP", "", "2025-05-01", 1, str(n), "2", "", 5) for n in range(count)
        ],
        packed_boxes=[("PICKUP", day, 1, f"{n}x2x1", f"O{n}") for n in range(count)],
        shipping_lines=[
            (f"O{n}", day, "F", "PICKUP", "A", "EA", 1, 1, "5") for n in range(count)
        ],
    )
    actual = model.newest_invoices(spark, source).select("weight", "height").collect()
    assert actual == [(Decimal(count - 1) / 100, count - 1)]
    assert (
        extract.fedex_shipments(spark, source)
        .filter("width = 1 AND order_number = 'O9999'")
        .count()
        == count
    )


def test_placeholder_tracking_number_with_null_measures_does_not_explode_postal_joins(
    spark, tmp_path
):
    """The later invoice has 900 million line-box combinations, which are counted without being materialized."""
    count, day = 30_000, "2025-06-01"

    def make_measures(n):
        return [None if n % 15 >> bit & 1 else n for bit in range(4)]

    source = write_tables(
        tmp_path,
        usps_weekly=[
            ("PICKUP", day, "2025-06-02" if n else day, *make_measures(n), 5)
            for n in range(count + 1)
        ],
        packed_boxes=[
            ("PICKUP", day, n, f"{n}x{n}x{n}", f"O{n}") for n in range(count)
        ],
        shipping_lines=[("O", day, "F", "PICKUP", "A", "EA", 1, 1, "5")],
    )
    for job in (extract.single_unit_shipments, extract.shipment_weights_extract):
        assert_rows_equal(
            job(spark, source).select("weight", "invoice_rank"),
            [(count, 1), (0, 1 + count * count)],
        )
    assert_rows_equal(
        extract.shipments_with_revenue(spark, source).select("weight"), [(count,), (0,)]
    )


@pytest.mark.parametrize(
    "job", [extract.carrier_shipments, extract.single_unit_shipments]
)
def test_invoice_and_box_tables_are_scanned_once(large, messy, job):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        plans.append(get_executed_plan(job(large, messy)))
    assert [
        "".join(plans).count(f"{table}.parquet")
        for table in (*INVOICE_TABLES, "packed_boxes")
    ] == [1] * 5


def test_row_numbers_are_consecutive_across_partitions(large):
    df = large.range(3000, numPartitions=5).select(
        (F.col("id") * 7919 % 1000).alias("value")
    )
    assert_rows_equal(
        number_rows(df, ["value"], "place"), [(n + 1, n // 3) for n in range(3000)]
    )


def test_lookback_filters_are_pushed_down_to_scans(large, messy):
    run = WeeklyRun(large, messy)
    assert (
        get_executed_plan(run.newest).count(
            "GreaterThanOrEqual(invoice_date,2025-03-17)"
        )
        == 2
    )
    assert "GreaterThanOrEqual(order_date,2025-02-16)" in get_executed_plan(run.newest)
    assert (
        get_executed_plan(run.shipment_costs).count(
            "GreaterThanOrEqual(invoice_date,2025-06-03)"
        )
        == 2
    )
    assert "GreaterThanOrEqual(ordered_at,2025-02-16" in get_executed_plan(run.revenue)


def test_sku_lookup_filters_lines_and_invoices_before_shuffle(spark, messy):
    run = WeeklyRun(spark, messy, sku="HW-2")
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "EqualTo(sku,HW-2)" in get_executed_plan(run.single_unit_lines)
    assert (
        len(re.findall("BroadcastHashJoin .* LeftSemi", get_executed_plan(run.newest)))
        >= 4
    )


def test_box_model_scans_sources_once_and_prunes_cost_columns(large, messy):
    plan = get_executed_plan(WeeklyRun(large, messy).newest)
    assert plan.count("packed_boxes.parquet") == plan.count("ups_invoices.parquet") == 1
    assert not re.search(
        "ReadSchema: .*(net_amount|net_charge|transaction_amount|estimated_cost)", plan
    )


def test_box_dimensions_are_parsed_once_per_row(large, messy):
    assert (
        get_executed_plan(extract.box_dimensions(large, messy)).count("regexp_replace")
        == 1
    )


def test_weekly_run_avoids_python_udfs_cross_joins_broadcasts_and_single_partitions(
    large, messy
):
    run = WeeklyRun(large, messy)
    for step in (
        "single_unit_shipments",
        "newest",
        "history",
        "metrics",
        "proposed_changes",
        "shipment_costs",
    ):
        assert not re.search(
            "Python|Cartesian|Broadcast|SinglePartition",
            get_executed_plan(getattr(run, step)),
        ), step


def test_parcel_candidates_are_partially_aggregated_before_shuffle(large, messy):
    """Expect eight aggregates: two UPS lines, two boxes, and the other carriers' value for each of four measures."""
    assert (
        get_executed_plan(WeeklyRun(large, messy).newest).count("partial_max(struct(")
        == 8
    )


def test_replayed_dates_share_one_scan_per_source(spark, messy):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
            weekly.past_runs_replay(spark, messy)
    assert [
        "".join(plans).count(f"{table}.parquet")
        for table in (*INVOICE_TABLES, "packed_boxes")
    ] == [1] * 5


def test_batched_runs_match_standalone_runs(spark, messy):
    settings = [
        Settings(run_date=date(2025, 5, 31), ignore_later_invoices=True),
        Settings(),
    ]
    for run in build_batched_runs(spark, messy, settings):
        assert_rows_equal(
            run.newest,
            expected := WeeklyRun(spark, messy, run.settings).newest.collect(),
        )
        assert expected


def test_multi_unit_parcel_lines_exclude_unscored_and_single_unit_parcels(spark):
    expected = [
        ("two lines", 0.5),
        ("two lines", 0.75),
        ("repeat", 1.0),
        ("repeat", 1.0),
        ("one line", 1.5),
    ]
    excluded = [("one unit", 1.0), ("half a unit", 0.5), ("unscored", 3.0)]
    lines_df = make_df(
        spark, "tracking_number string, units double", expected + excluded
    )
    scored_df = lines_df.filter("tracking_number <> 'unscored'").select(
        "tracking_number"
    )
    assert_rows_equal(
        anomalies.get_multi_unit_parcel_lines(lines_df, scored_df), expected
    )
