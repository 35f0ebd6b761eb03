"""Check the error bounds of approximate jobs against exact results."""

import pytest

from parcelspec.plans import studies
from parcelspec.plans.sql import EXPECTED_SQL
from tests import brute_force
from tests.comparing import run_sql


@pytest.fixture(params=["messy", "empty", "sf0.1"])
def source(request, samples):
    return (
        samples / request.param
        if request.param.startswith("sf")
        else request.getfixturevalue(request.param)
    )


def test_quartile_rank_error_is_within_one_percent(spark, source):
    unpivot_sql = f"""SELECT sku, uom_code, measure, value::DOUBLE FROM ({EXPECTED_SQL["measured_records"]})
        UNPIVOT (value FOR measure IN (weight, height, length, width))"""
    groups = brute_force.group_by_key(
        run_sql(unpivot_sql, source)[1], lambda row: row[:3], lambda row: row[3]
    )
    actual = studies.approx_measure_quartiles(spark, source).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row[:3]]
        assert row.shipments == len(values)
        assert row.high_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
        for probability, quartile in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert quartile in values
            assert sum(value < quartile for value in values) <= (
                probability + 0.01
            ) * len(values)
            assert sum(value <= quartile for value in values) >= (
                probability - 0.01
            ) * len(values)


def test_distinct_counts_are_within_five_percent(spark, source):
    columns = ("sku", "order_number", "tracking_number")
    count_exprs = (
        f"count(DISTINCT {name}) FILTER (trim({name}, ' ') <> '')" for name in columns
    )
    exact_sql = f"""SELECT date_trunc('week', order_date)::DATE AS week, count(*), {", ".join(count_exprs)}
        FROM shipping_lines WHERE order_date IS NOT NULL GROUP BY ROLLUP (week)"""
    expected = {row[:2]: row[2:] for row in run_sql(exact_sql, source)[1]}
    actual = {
        row[:2]: row[2:]
        for row in studies.approx_weekly_distinct_counts(spark, source).collect()
    }
    assert actual == {
        week: pytest.approx(counts, rel=0.05) for week, counts in expected.items()
    }


def test_frequent_box_sizes_include_heavy_hitters_and_exclude_rare_sizes(spark, source):
    exact_sql = f"""SELECT list_sort([height, length, width], 'DESC'), count(*) FROM ({EXPECTED_SQL["box_dimensions"]})
        WHERE height > 0 AND length > 0 AND width > 0 GROUP BY ALL"""
    exact_counts = {tuple(size): count for size, count in run_sql(exact_sql, source)[1]}
    total = sum(exact_counts.values())
    actual = studies.approx_frequent_box_sizes(spark, source).collect()
    assert {row[:3] for row in actual} >= {
        size for size, count in exact_counts.items() if count >= total / 100
    }
    for row in actual:
        assert row.total_boxes == total
        assert (
            exact_counts[row[:3]]
            >= total / 200
            >= abs(row.boxes - exact_counts[row[:3]])
        )
