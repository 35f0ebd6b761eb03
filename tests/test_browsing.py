"""Tests for search, filtering, pagination and export of dashboard tables."""

import csv

import pytest

from parcelspec.operators.browsing import Between, TableView
from parcelspec.plans import dashboard
from parcelspec.plans.sql import EXPECTED_SQL
from tests.comparing import assert_rows_equal, run_sql
from tests.making import make_df

pytestmark = pytest.mark.together

ROWS = [
    ("HW-1", "EA", "2025-06-01", 10),
    ("hw-2", "cs", None, 10.01),
    ("50%_off", None, "2025-06-02", None),
]


@pytest.mark.parametrize(
    ("view", "skus"),
    [
        (TableView(), ["50%_off", "HW-1", "hw-2"]),
        (TableView(" hW-  eA"), ["HW-1"]),
        (TableView("%_"), ["50%_off"]),
        (TableView("06-02"), ["50%_off"]),
        (TableView("null"), []),
        (TableView(filters={"amount": Between(0, 10)}), ["HW-1"]),
        (TableView(filters={"day": Between("2025-06-02"), "unit": []}), ["50%_off"]),
        (TableView(filters={"amount": ["10", "3"], "unit": "EA"}), ["HW-1"]),
        (TableView(order=["-amount"]), ["hw-2", "HW-1", "50%_off"]),
        (TableView(order=["day"], page_size=2, page=2), ["hw-2"]),
    ],
)
def test_view_searches_filters_sorts_and_paginates(spark, view, skus):
    df = make_df(spark, "sku string, unit string, day date, amount decimal(18,2)", ROWS)
    assert [row.sku for row in view.one_page(df).collect()] == skus


@pytest.mark.parametrize(
    "job", [dashboard.spec_change_table, dashboard.cost_under_estimate]
)
def test_pages_and_export_contain_every_row_exactly_once(spark, messy, tmp_path, job):
    all_rows = job(
        spark, messy, output=tmp_path, view=TableView("hw", order=["sku"])
    ).collect()
    page_size = len(all_rows) // 3 + 1
    pages = [
        job(
            spark,
            messy,
            view=TableView("hw", order=["sku"], page_size=page_size, page=n),
        )
        for n in (1, 2, 3, 4)
    ]
    assert [row for page in pages for row in page.collect()] == all_rows
    assert_rows_equal(
        [row[1:] for row in all_rows],
        job(spark, messy).filter("lower(sku) LIKE '%hw%'").collect(),
    )
    with open(next(tmp_path.rglob("*_1.csv")), newline="", encoding="utf-8") as file:
        header, *exported_rows = csv.reader(file)
    assert header == list(all_rows[0].asDict())
    assert [int(row[0]) for row in exported_rows] == list(range(1, len(all_rows) + 1))


@pytest.mark.parametrize(
    ("job", "choice", "everything"),
    [
        (dashboard.compliance_table, {}, "compliance_report"),
        (dashboard.cost_table_page, {}, "cost_over_estimate"),
        (dashboard.spec_change_detail, {}, "spec_change_table"),
        (dashboard.spec_change_detail, {"sku": "HW-2"}, "spec_change_table"),
        (
            dashboard.sku_history_download,
            {"sku": "HW-2", "view": TableView()},
            "filled_shipments",
        ),
        (dashboard.sku_prediction_download, {"sku": "HW-2"}, "sku_predictions"),
    ],
)
def test_omitted_filters_are_not_applied(spark, messy, job, choice, everything):
    condition = f"sku = '{choice['sku']}'" if choice else "true"
    _, expected = run_sql(
        f"SELECT sku FROM ({EXPECTED_SQL[everything]}) WHERE {condition}", messy
    )
    assert_rows_equal(job(spark, messy, **choice).select("sku"), expected)


@pytest.mark.parametrize(
    ("filters", "kept"),
    [
        ({"flag": False}, [0]),
        ({"n": 0}, [0]),
        ({"n": 1}, [1]),
        ({"n": None, "flag": ()}, [0, 1, 2]),
    ],
)
def test_scalar_filter_applies_even_when_false_or_zero(spark, filters, kept):
    df = make_df(spark, "n int, flag boolean", [(0, False), (1, True), (2, None)])
    assert [
        row.n for row in TableView(filters=filters, page_size=5).one_page(df).collect()
    ] == kept
