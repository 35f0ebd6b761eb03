"""Test the iterative jobs and the monthly pivot against brute-force reference implementations."""

import re
from decimal import Decimal

import pytest

from parcelspec.plans import audits, model, studies
from parcelspec.plans.sql import EXPECTED_SQL
from tests import brute_force
from tests.comparing import assert_rows_equal, run_sql
from tests.making import write_tables

pytestmark = pytest.mark.together


@pytest.fixture(scope="module")
def source(messy_rows, tmp_path_factory):
    """Write the messy tables plus a unit whose long-tailed weights need many outlier-trimming iterations."""
    weights = [round(Decimal(400) / rank, 2) ** 2 for rank in range(1, 400)]
    long_tail = [
        {"sku": "long tail", "uom_code": "EA", "weight": round(weight, 2)}
        for weight in weights
    ]
    tables = {
        **messy_rows,
        "shipment_archive": messy_rows["shipment_archive"] + long_tail,
    }
    tables["shipping_lines"] = tables["shipping_lines"][:450]
    return write_tables(tmp_path_factory.mktemp("groups"), **tables)


def test_weight_outliers_are_trimmed_until_convergence(spark, source):
    valid_filter = "weight > 0 AND sku IS NOT NULL AND uom_code IS NOT NULL"
    _, rows = run_sql(
        f"SELECT sku, uom_code, weight FROM shipment_archive WHERE {valid_filter}",
        source,
    )
    expected = []
    for unit, weights in brute_force.group_by_key(
        rows, lambda row: row[:2], lambda row: row[2]
    ).items():
        inliers, iterations = brute_force.trim_outliers_iteratively(
            weights, Decimal("1.5")
        )
        mean = float(sum(inliers) / len(inliers))
        expected.append(
            (
                *unit,
                len(inliers),
                len(weights) - len(inliers),
                iterations,
                min(inliers),
                max(inliers),
                mean,
            )
        )
    assert max(row[4] for row in expected) > 8
    assert_rows_equal(studies.iterated_outlier_trim(spark, source), expected)


def test_box_sizes_use_single_linkage_clustering(spark, source):
    measured_sql = f"SELECT sku, uom_code, height, length, width, weight FROM ({EXPECTED_SQL['measured_records']})"
    expected = []
    for unit, records in brute_force.group_by_key(
        run_sql(measured_sql, source)[1], lambda row: row[:2]
    ).items():
        weights_by_size = brute_force.group_by_key(
            records, lambda row: row[2:5], lambda row: row[5]
        )
        for cluster_id, sizes in enumerate(
            brute_force.cluster_by_distance(weights_by_size, Decimal(2)), start=1
        ):
            weights = [weight for size in sizes for weight in weights_by_size[size]]
            expected.append(
                (
                    *unit,
                    cluster_id,
                    len(weights),
                    *map(max, zip(*sizes)),
                    float(sum(weights) / len(weights)),
                )
            )
    assert_rows_equal(studies.box_size_clusters(spark, source), expected)


def test_orders_sharing_parcels_form_connected_components(spark, source):
    _, lines = run_sql(
        "SELECT order_number, tracking_number FROM shipping_lines", source
    )
    edges = [
        (("order", order), ("parcel", parcel))
        for order, parcel in lines
        if (order or "").strip(" ") and re.search("[0-9]", parcel or "")
    ]
    expected = []
    for component in brute_force.components(
        {node for edge in edges for node in edge}, edges
    ):
        orders = [node_id for node_type, node_id in component if node_type == "order"]
        if len(orders) > 1:
            expected += [
                (order, min(orders), len(orders), len(component) - len(orders))
                for order in orders
            ]
    assert len({row[1] for row in expected}) > 10
    assert_rows_equal(audits.shared_parcel_groups(spark, source), expected)


def test_pivot_has_a_column_for_every_month(spark, messy):
    _, monthly_rows = run_sql(EXPECTED_SQL["monthly_sales"], messy)
    sales_by_key = {row[:3]: row[-1] for row in monthly_rows}
    months = sorted(
        {row[2] for row in monthly_rows} | {"2025-03", "2025-04", "2025-05", "2025-06"}
    )
    expected = [
        (
            sku,
            uom,
            *(sales_by_key.get((sku, uom, month), 0) for month in months),
            *trend,
        )
        for sku, uom, *trend in run_sql(EXPECTED_SQL["sales_trend"], messy)[1]
    ]
    result_df = model.monthly_sales_pivot(spark, messy)
    assert result_df.columns[2:-2] == [
        f"sales_{month.replace('-', '_')}" for month in months
    ]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize(
    "job",
    [
        studies.iterated_outlier_trim,
        studies.box_size_clusters,
        audits.shared_parcel_groups,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()
