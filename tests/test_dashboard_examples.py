"""Tests for dashboard queries on small synthetic inputs with hand-calculated expected results.

Parametrized tests run twice: against the source tables and against the CSV datasets published from them.
"""

from datetime import date

import pytest

from parcelspec.plans import bookmarks, dashboard, model, publishing, studies
from parcelspec.plans.run import WeeklyRun
from parcelspec.sinks.outputs import Outputs
from tests.comparing import assert_table_equal
from tests.making import write_tables
from tests.test_worked_examples import (
    JUNE,
    UNIT_COLUMNS,
    order_line_row,
    sku_spec_row,
    ups_invoice_row,
)

pytestmark = pytest.mark.together

# The first two dates fall in ISO week 1 of different years; the last two fall in the same week.
NEW_YEAR_24 = "2024-01-03"
NEW_YEAR_25 = "2024-12-30"
MARCH = "2025-03-03"
MONDAY = "2025-06-02"
SUNDAY = "2025-06-08"
BEST = bookmarks.BEST_SELLER_SKU
AWKWARD = ' a,"b"\n'

COST_KPIS = (
    "scope string, inv_date date, iso_week int, over_count bigint, under_count bigint"
)
COST_TOTALS = "total_cost AMOUNT, total_estimated AMOUNT, deviation_pct AMOUNT"
CHANGE_KPIS = """scope string, run_date date, iso_week int, sku_count bigint,
    weight_up bigint, weight_down bigint, dims_up bigint, dims_down bigint"""

parametrize_source_and_published = pytest.mark.parametrize(
    "way", ["source", "published"]
)


def cost_log_row(
    inv_date, cost, estimate, sku="HW-1", tracking_number="P", run="2025-06-09"
):
    return tracking_number, run, inv_date, "F", sku, "EA", 1, cost, estimate


def prediction_log_row(
    run_date,
    sku,
    weight,
    published_weight,
    height=100,
    published_sides=(100, 60, 40),
    unit="EA",
):
    return (
        sku,
        unit,
        run_date,
        1,
        weight,
        height,
        60,
        40,
        published_weight,
        *published_sides,
    )


COST_LOG = [
    *[cost_log_row(NEW_YEAR_24, 12, 10)] * 2,
    cost_log_row(NEW_YEAR_24, 7, 10),
    cost_log_row(NEW_YEAR_25, 5, 0),
    cost_log_row(MARCH, None, None),
    cost_log_row(MONDAY, None, 8),
    cost_log_row(MONDAY, 3, None),
    cost_log_row(MONDAY, 4, 4),
    cost_log_row(MONDAY, -1, 4, sku=None),
    cost_log_row(SUNDAY, 200.01, 200),
]
PREDICTION_LOG = [
    *[prediction_log_row(NEW_YEAR_24, "HW-1", 3, 2, 80)] * 2,
    prediction_log_row(NEW_YEAR_24, "hw-1", 1, 2, 150, unit="CS"),
    prediction_log_row(NEW_YEAR_25, "HW-1", 2.01, 2, 99),
    prediction_log_row(NEW_YEAR_25, "HW-1 ", 1.97, 2, 101.02, unit="CS"),
    prediction_log_row(MARCH, "unpublished", 9, 2, published_sides=(100, 60, None)),
    prediction_log_row(MONDAY, "HW-1", 3, 0, 150, (None, 60, 40)),
    prediction_log_row(SUNDAY, "B", 3, None, 150, (0, 0, 0)),
    prediction_log_row(SUNDAY, "B", 2, 2, unit="CS"),
]
SHIPMENTS = [
    (BEST, "EA", 6, "20x6x3"),
    (BEST, "EA", 6, "20x6x3"),
    (BEST, "each", 11, "20x12x3"),
    (BEST, "CASE OF 6", 12, "9x6x3"),
    ("HW-2", "EA", 0.4, "9x5x3"),
    ("hw-2", "EA", 0.81, "12x9x6"),
    (AWKWARD, "", 1, "9x6x3"),
]


@pytest.fixture(scope="module")
def ways(spark, tmp_path_factory):
    """Return the job kwargs for each input mode: source tables or published datasets."""
    source = write_tables(
        tmp_path_factory.mktemp("source"),
        cost_log=COST_LOG,
        prediction_log=PREDICTION_LOG,
        shipping_lines=[
            order_line_row(str(n), sku, unit)
            for n, (sku, unit, _, _) in enumerate(SHIPMENTS)
        ],
        ups_invoices=[
            ups_invoice_row(str(n), weight=weight, size=size)
            for n, (_, _, weight, size) in enumerate(SHIPMENTS)
        ],
        sku_specs=[
            sku_spec_row(BEST, 2, (5, 4, 3)),
            sku_spec_row(BEST, 9, base="False", unit="CASE OF 6"),
            sku_spec_row("HW-2", 0.5),
        ],
    )
    published_folder = str(tmp_path_factory.mktemp("published"))
    run = WeeklyRun(spark, source)
    outputs = Outputs(spark, published_folder)
    for step in (
        "publish_history",
        "publish_predictions",
        "publish_compliance",
        "open_change_log",
        "open_cost_log",
    ):
        getattr(publishing, step)(run, outputs)
    return {
        "source": {"source": source},
        "published": {"source": None, "published": published_folder},
    }


@parametrize_source_and_published
def test_cost_kpis_in_all_three_scopes(spark, ways, way):
    assert_table_equal(
        dashboard.cost_kpis(spark, **ways[way]),
        f"{COST_KPIS}, {COST_TOTALS}",
        [
            ("all", None, None, 4, 2, 242.01, 246, -1.62),
            ("date", NEW_YEAR_24, None, 2, 1, 31, 30, 3.33),
            ("date", NEW_YEAR_25, None, 1, 0, 5, 0, None),
            ("date", MARCH, None, 0, 0, 0, 0, None),
            ("date", MONDAY, None, 0, 1, 6, 16, -62.5),
            # The deviation is exactly 0.005 percent, which half-even rounding takes to 0.
            ("date", SUNDAY, None, 1, 0, 200.01, 200, 0),
            ("week", None, 1, 3, 1, 36, 30, 20),
            ("week", None, 10, 0, 0, 0, 0, None),
            ("week", None, 23, 1, 1, 206.01, 216, -4.62),
        ],
    )


@parametrize_source_and_published
def test_cost_headlines_apply_both_date_and_week_filters(spark, ways, way):
    dates = [date.fromisoformat(day) for day in (NEW_YEAR_25, MARCH, MONDAY)]
    actual_df = dashboard.cost_headlines(spark, **ways[way], dates=dates, weeks=[1, 23])
    assert_table_equal(
        actual_df,
        f"{COST_KPIS}, {COST_TOTALS.replace('AMOUNT', 'string')}",
        [
            ("all", None, None, 1, 1, "$11.00", "$16.00", "-31.25%"),
            ("date", NEW_YEAR_25, None, 1, 0, "$5.00", "$0.00", None),
            ("date", MONDAY, None, 0, 1, "$6.00", "$16.00", "-62.50%"),
            ("week", None, 1, 1, 0, "$5.00", "$0.00", None),
            ("week", None, 23, 0, 1, "$6.00", "$16.00", "-62.50%"),
        ],
    )


@parametrize_source_and_published
def test_empty_selection_still_returns_grand_total_row(spark, ways, way):
    costs_df, changes_df = (
        job(spark, **ways[way], weeks=[40])
        for job in (dashboard.cost_kpis, dashboard.spec_change_kpis)
    )
    assert_table_equal(
        costs_df, f"{COST_KPIS}, {COST_TOTALS}", [("all", None, None, 0, 0, 0, 0, None)]
    )
    assert_table_equal(changes_df, CHANGE_KPIS, [("all", None, None, 0, 0, 0, 0, 0)])


@parametrize_source_and_published
def test_statuses_are_derived_from_rounded_changes(spark, ways, way):
    schema = f"""run_date date, iso_week int, {UNIT_COLUMNS}, weight_change AMOUNT, dims_change AMOUNT,
        weight_status string, dims_status string"""
    assert_table_equal(
        dashboard.spec_change_table(spark, **ways[way]),
        schema,
        [
            (NEW_YEAR_24, 1, "HW-1", "EA", 0.5, -0.1, "Subió Peso", "Bajó Dimensiones"),
            (NEW_YEAR_24, 1, "HW-1", "EA", 0.5, -0.1, "Subió Peso", "Bajó Dimensiones"),
            (
                NEW_YEAR_24,
                1,
                "hw-1",
                "CS",
                -0.5,
                0.25,
                "Bajó Peso",
                "Subió Dimensiones",
            ),
            (NEW_YEAR_25, 1, "HW-1", "EA", 0, 0, "Sin Cambio", "Sin Cambio"),
            (
                NEW_YEAR_25,
                1,
                "HW-1 ",
                "CS",
                -0.02,
                0.01,
                "Bajó Peso",
                "Subió Dimensiones",
            ),
            (MONDAY, 23, "HW-1", "EA", None, None, "Sin Cambio", "Sin Cambio"),
            (SUNDAY, 23, "B", "EA", None, None, "Sin Cambio", "Sin Cambio"),
            (SUNDAY, 23, "B", "CS", 0, 0, "Sin Cambio", "Sin Cambio"),
        ],
    )


@parametrize_source_and_published
def test_spec_change_kpis_count_changed_rows_and_distinct_raw_skus(spark, ways, way):
    assert_table_equal(
        dashboard.spec_change_kpis(spark, **ways[way]),
        CHANGE_KPIS,
        [
            ("all", None, None, 4, 2, 2, 2, 2),
            ("date", NEW_YEAR_24, None, 2, 2, 1, 1, 2),
            ("date", NEW_YEAR_25, None, 2, 0, 1, 1, 0),
            ("date", MONDAY, None, 1, 0, 0, 0, 0),
            ("date", SUNDAY, None, 1, 0, 0, 0, 0),
            ("week", None, 1, 3, 2, 2, 2, 2),
            ("week", None, 23, 2, 0, 0, 0, 0),
        ],
    )


@parametrize_source_and_published
def test_dashboard_load_returns_options_for_all_eight_filters(spark, ways, way):
    top_level_filters = {
        "sku": {BEST: 4, "HW-2": 1, "hw-2": 1, AWKWARD: 1},
        "weight_flag": {
            "Overweight": 1,
            "Underweight": 1,
            "Within range": 1,
            "No EJD Dims": 3,
        },
        "dim_flag": {"Over": 1, "Under": 1, "Within range": 1, "No EJD Dims": 3},
        "change_date": {NEW_YEAR_24: 3, NEW_YEAR_25: 2, MONDAY: 1, SUNDAY: 2},
        "change_week": {"1": 5, "23": 3},
        "cost_date": {NEW_YEAR_24: 3, NEW_YEAR_25: 1, MARCH: 1, MONDAY: 4, SUNDAY: 1},
        "cost_week": {"1": 4, "10": 1, "23": 5},
    }
    expected = [
        (name, None, choice, count)
        for name, choices in top_level_filters.items()
        for choice, count in choices.items()
    ]
    expected += [
        ("uom", BEST, "EA", 3),
        ("uom", BEST, "CS_6", 1),
        ("uom", AWKWARD, "", 1),
    ]
    expected += [("uom", "HW-2", "EA", 1), ("uom", "hw-2", "EA", 1)]
    schema = "filter_name string, parent string, choice string, row_count bigint"
    assert_table_equal(dashboard.dashboard_load(spark, **ways[way]), schema, expected)


@parametrize_source_and_published
def test_spec_limits_returns_predictions_with_bounds_and_alerts(spark, ways, way):
    expected_limits = {
        (BEST, "EA"): [
            (6, 2, 5, True),
            (20, 5, 10, True),
            (6, 4, 9, False),
            (3, 3, 8, False),
        ],
        (BEST, "each"): [
            (11, 0, 0.31, False),
            (20, 0, 3, False),
            (12, 0, 3, False),
            (3, 0, 3, False),
        ],
        (BEST, "CASE OF 6"): [
            (predicted, None, None, False) for predicted in (12, 9, 6, 3)
        ],
        ("HW-2", "EA"): [
            (0.4, 0.5, 0.81, True),
            (9, 9, 12, False),
            (5, 6, 9, True),
            (3, 3, 6, False),
        ],
        ("hw-2", "EA"): [
            (0.81, 0.5, 0.81, False),
            (12, 9, 12, False),
            (9, 6, 9, False),
            (6, 3, 6, False),
        ],
        (AWKWARD, ""): [
            (1, 0, 0.31, False),
            (9, 0, 3, False),
            (6, 0, 3, False),
            (3, 0, 3, False),
        ],
    }
    measures = ("weight", "height", "length", "width")
    assert_table_equal(
        dashboard.spec_limits(spark, **ways[way]),
        f"{UNIT_COLUMNS}, measure string, predicted AMOUNT, lower_limit AMOUNT, upper_limit AMOUNT, alert boolean",
        [
            (*key, measure, *values)
            for key, rows in expected_limits.items()
            for measure, values in zip(measures, rows)
        ],
    )


def test_dashboard_table_views_combines_four_tables(spark, ways):
    schema = "table_name string, row_no bigint, page bigint, sku string, unit string, day date, amount AMOUNT"
    assert_table_equal(
        bookmarks.dashboard_table_views(spark, **ways["source"]),
        schema,
        [
            ("history", 1, 1, BEST, "EA", JUNE, 6),
            ("history", 2, 1, BEST, "EA", JUNE, 6),
            ("compliance", 1, 1, BEST, "EA", None, 6),
            ("compliance", 2, 1, "HW-2", "EA", None, 0.4),
            ("changes", 1, 1, "HW-1", "EA", NEW_YEAR_24, 0.5),
            ("changes", 2, 1, "HW-1", "EA", NEW_YEAR_24, 0.5),
            ("changes", 3, 1, "HW-1", "EA", NEW_YEAR_25, 0),
            ("savings", 1, 1, "HW-1", "EA", NEW_YEAR_24, 7),
        ],
    )


def test_tolerance_sweep_reports_modal_share_for_raw_and_normalised_units(
    spark, tmp_path
):
    shipments = [
        ("EA", "8x4x1"),
        ("EA", "9x4x1"),
        ("each", "10x4x1"),
        ("each", "11x4x1"),
    ]
    source = write_tables(
        tmp_path,
        shipping_lines=[
            order_line_row(str(n), unit=unit) for n, (unit, _) in enumerate(shipments)
        ],
        ups_invoices=[
            ups_invoice_row(str(n), size=size) for n, (_, size) in enumerate(shipments)
        ],
    )
    schema = """box_tolerance int, unit_key string, units bigint, box_type_count bigint, modal_shipments bigint,
        modal_share double, tied_units bigint"""
    assert_table_equal(
        model.box_tolerance_sweep(spark, source),
        schema,
        [
            (1, "raw", 2, 4, 2, 0.5, 2),
            (2, "raw", 2, 2, 4, 1.0, 0),
            (3, "raw", 2, 3, 3, 0.75, 1),
            (4, "raw", 2, 2, 4, 1.0, 0),
            (1, "normalised", 1, 4, 1, 0.25, 1),
            (2, "normalised", 1, 2, 2, 0.5, 1),
            (3, "normalised", 1, 2, 3, 0.75, 0),
            (4, "normalised", 1, 1, 4, 1.0, 0),
        ],
    )


def test_overrun_ranking_uses_latest_record_per_shipment(spark, tmp_path):
    log = [
        cost_log_row(MONDAY, 99, 5, "b", run=MONDAY),
        cost_log_row(MONDAY, 8, 5, "b"),
        cost_log_row(MONDAY, 7, 1, "b"),
    ]
    log += [
        cost_log_row(SUNDAY, 4, 5, "b"),
        cost_log_row(SUNDAY, 3, 1, "C"),
        cost_log_row(SUNDAY, 5, 5, "even"),
    ]
    log += [cost_log_row(SUNDAY, 9, 0, "C", "free"), cost_log_row(SUNDAY, 9, 1, None)]
    log += [
        cost_log_row(SUNDAY, 9, 1, "withdrawn", run=MONDAY),
        cost_log_row(SUNDAY, None, 1, "withdrawn"),
    ]
    log += [cost_log_row(NEW_YEAR_24, 30 - n, 1, f"S{n}") for n in range(1, 23)]
    schema = """week_start date, place int, sku string, shipments bigint, total_cost AMOUNT, total_estimated AMOUNT,
        overrun AMOUNT"""
    assert_table_equal(
        studies.sku_cost_overrun_ranking(spark, write_tables(tmp_path, cost_log=log)),
        schema,
        [
            (MONDAY, 1, "C", 1, 3, 1, 2),
            (MONDAY, 2, "b", 2, 12, 10, 2),
            *(("2024-01-01", n, f"S{n}", 1, 30 - n, 1, 29 - n) for n in range(1, 21)),
        ],
    )
