"""Check invoice outcome counts computed by multiplication against full enumeration."""

from random import Random

from pyspark.sql import functions as F

from parcelspec.columns import INVOICE_KEY, MEASURE_COLS
from parcelspec.plans.run import WeeklyRun
from parcelspec.plans.sql import EXPECTED_SQL
from parcelspec.rules import completion
from tests.brute_force import group_by_key
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.making import write_tables


def test_totals_match_enumerated_outcomes_with_overlapping_nulls(spark, tmp_path):
    """Each measure is null or one of two values, so most outcomes result from several input combinations."""
    rng, day = Random(1), "2025-06-01"

    def make_tracking_number(num_parcels=40):
        return str(rng.randrange(num_parcels))

    def make_size_str():
        return "x".join(rng.choices("12?", k=3))

    source = write_tables(
        tmp_path,
        usps_weekly=[
            (
                make_tracking_number(),
                rng.choice([day, None]),
                day,
                *rng.choices([1, 2, None], k=4),
                5,
            )
            for _ in range(900)
        ],
        usps_monthly=[
            (
                make_tracking_number(),
                rng.choice([day, None]),
                "2025-05-01",
                1,
                1,
                1,
                1,
                5,
            )
            for _ in range(200)
        ],
        fedex_invoices=[
            (
                make_tracking_number(),
                "",
                day,
                rng.randrange(3),
                *rng.choices(["1", "2", "", "?"], k=3),
                5,
            )
            for _ in range(400)
        ],
        ups_invoices=[
            (make_tracking_number(), day, day, None, 3, make_size_str(), None, 5)
            for _ in range(20)
        ],
        packed_boxes=[
            (
                make_tracking_number(35),
                day,
                rng.choice([1, 2, None]),
                make_size_str(),
                rng.choice(["X", "Y", None]),
            )
            for _ in range(200)
        ],
    )
    run = WeeklyRun(spark, source)
    assert_matches_sql(run.carrier_shipments, EXPECTED_SQL["carrier_shipments"], source)
    aggregates = (
        run.carrier_shipments.groupBy(*INVOICE_KEY)
        .agg(*map(F.max, MEASURE_COLS), F.count("*"))
        .collect()
    )
    invoice_dates = group_by_key(
        aggregates,
        lambda row: (row.tracking_number, row.tran_date),
        lambda row: row.inv_date,
    )
    expected_totals = [
        (
            *row[:-1],
            row[-1]
            * (row.inv_date > min(invoice_dates[row.tracking_number, row.tran_date])),
        )
        for row in aggregates
    ]
    assert sum(row[-1] > 20 for row in expected_totals) > 30
    assert_rows_equal(completion.invoice_totals(*run.parsed_feeds), expected_totals)
    assert_rows_equal(
        completion.invoice_maxima(*run.parsed_feeds), [row[:-1] for row in aggregates]
    )
