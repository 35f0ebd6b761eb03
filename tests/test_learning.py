"""Test that the models outperform simple baselines on holdout data without data leakage."""

import json
from datetime import date, timedelta
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parcelspec.learning import anomalies, shipping_weight
from parcelspec.learning.regression import fit_huber_regression
from parcelspec.plans import learned
from parcelspec.plans.sql import EXPECTED_SQL, render_query
from tests.brute_force import group_by_key
from tests.comparing import assert_rows_equal, sort_rows, run_sql
from tests.making import make_df, write_parquet_file, write_tables

pytestmark = pytest.mark.together

UNIT_WEIGHTS_SQL = f"""
SELECT sku, uom_code, supplier_weight, actual_weight, first_day < '2024-12-01' AS training
FROM (
    SELECT sku, uom_code, median(weight::DOUBLE) AS actual_weight, min(tran_date) AS first_day
    FROM shipment_archive WHERE weight > 0 AND tran_date IS NOT NULL GROUP BY ALL
) JOIN (
    SELECT sku, uom_code, max(supplier_weight) AS supplier_weight FROM ({EXPECTED_SQL["typed_specs"]}) GROUP BY ALL
) USING (sku, uom_code)
WHERE supplier_weight > 0"""

FIRST_INVOICES_SQL = """
SELECT tracking_number, invoice_date, max(billed_weight) AS pounds, sum(net_amount) AS charge,
    invoice_date < '2025-05-19' AS training
FROM (
    SELECT * FROM ups_invoices WHERE trim(tracking_number, ' ') <> ''
    QUALIFY invoice_date = min(invoice_date) OVER (PARTITION BY tracking_number)
) GROUP BY tracking_number, invoice_date HAVING pounds > 0 AND charge > 0"""

RECENT_MEANS_SQL = """
SELECT parent_sku, week, coalesce(sum(total_sales) FILTER (ordered_at::DATE - week BETWEEN 0 AND 6), 0),
    greatest(coalesce(sum(total_sales) FILTER (ordered_at >= '2025-03-24' AND ordered_at < '2025-05-19'), 0) / 8, 0)
FROM (SELECT *, DATE '2025-05-19' + unnest([0, 7, 14, 21]) AS week FROM order_revenue)
WHERE parent_sku IS NOT NULL AND total_sales IS NOT NULL
GROUP BY parent_sku, week HAVING min(ordered_at) < '2025-05-19'"""

WEIGHED_CONTENTS_SQL = render_query("""
SELECT tracking_number, sku, @uom(uom_code), sum(quantity / uom_quantity), pounds, day < '2025-05-19'
FROM shipping_lines JOIN (
    SELECT tracking_number, min(order_date) AS day, max(weight)::DOUBLE AS pounds FROM box_dimensions GROUP BY ALL
) USING (tracking_number)
WHERE regexp_matches(tracking_number, '[0-9]') AND pounds > 0
    AND sku IS NOT NULL AND uom_code IS NOT NULL AND quantity > 0 AND uom_quantity > 0
GROUP BY ALL""")


def column_to_array(rows, index):
    return np.array([float(row[index]) for row in rows])


def read_recorded_mae(output):
    return json.loads(next((output / "journal").glob("*.json")).read_text())[
        "mean_absolute_error"
    ]


@pytest.mark.parametrize(
    ("job", "examples", "scale"),
    [
        (learned.learned_shipping_weight, UNIT_WEIGHTS_SQL, np.log),
        (learned.learned_freight_charge, FIRST_INVOICES_SQL, np.array),
    ],
    ids=["weight", "charge"],
)
def test_regressions_outperform_least_squares_baseline(
    spark, samples, tmp_path, job, examples, scale
):
    _, rows = run_sql(examples, samples / "sf0.1")
    train_rows = [row for row in rows if row[4]]
    results = job(spark, samples / "sf0.1", tmp_path).collect()
    assert_rows_equal(
        [row[:4] for row in results], [row[:4] for row in rows if not row[4]]
    )
    baseline_coeffs = np.polyfit(
        scale(column_to_array(train_rows, 2)), scale(column_to_array(train_rows, 3)), 1
    )
    feature, actual, predicted = (
        scale(column_to_array(results, index)) for index in (2, 3, 4)
    )
    mae = np.abs(predicted - actual).mean()
    assert mae < np.abs(np.polyval(baseline_coeffs, feature) - actual).mean()
    assert read_recorded_mae(tmp_path) == pytest.approx(mae)


def test_forecast_outperforms_recent_mean_baseline(spark, samples, tmp_path):
    baseline = sort_rows(run_sql(RECENT_MEANS_SQL, samples / "sf0.01")[1])
    results = sort_rows(
        learned.sku_sales_forecast(spark, samples / "sf0.01", tmp_path).collect()
    )
    assert [row[:3] for row in results] == [row[:3] for row in baseline]
    mae = np.abs(column_to_array(results, 3) - column_to_array(results, 2)).mean()
    assert (
        mae < np.abs(column_to_array(baseline, 3) - column_to_array(baseline, 2)).mean()
    )
    assert read_recorded_mae(tmp_path) == pytest.approx(mae)


def make_tables_with_holdout(holdout_value):
    """Build small tables spanning every train/test cutoff, with `holdout_value` as the holdout weight or amount."""
    cases = [(f"S{n}", n < 6, 1 + n % 4) for n in range(9)]
    mondays = [date(2025, 6, 9) - timedelta(weeks=weeks_ago) for weeks_ago in range(16)]
    sales = [
        (sku, monday, size) for sku, _, size in cases for monday in mondays[::size]
    ]
    return {
        "sku_specs": [
            {"sku": sku, "uom_code": "EA", "supplier_weight": str(size)}
            for sku, _, size in cases
        ],
        "shipment_archive": [
            (
                sku,
                "2024-11-30" if is_train else "2024-12-01",
                None,
                sku,
                "EA",
                1,
                size + 0.5 if is_train else holdout_value,
                1,
                1,
                1,
            )
            for sku, is_train, size in cases
        ],
        "ups_invoices": [
            (
                sku,
                None,
                "2025-05-18" if is_train else "2025-05-19",
                None,
                size,
                None,
                "",
                7 + size if is_train else holdout_value,
            )
            for sku, is_train, size in cases
        ],
        "order_revenue": [
            (
                None,
                sku,
                str(day),
                None,
                size if day < date(2025, 5, 19) else holdout_value,
                0,
            )
            for sku, day, size in sales
        ],
    }


PREDICTION_JOBS = [
    learned.learned_shipping_weight,
    learned.learned_freight_charge,
    learned.sku_sales_forecast,
]


@pytest.mark.parametrize("job", PREDICTION_JOBS)
def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path, job):
    original, perturbed = (
        sort_rows(
            job(
                spark,
                write_tables(tmp_path / str(value), **make_tables_with_holdout(value)),
            ).collect()
        )
        for value in (3, 900)
    )
    assert len(original) >= 3
    assert column_to_array(original, -1) == pytest.approx(
        column_to_array(perturbed, -1)
    )


@pytest.mark.parametrize("job", PREDICTION_JOBS)
@pytest.mark.parametrize(
    "cutoff",
    [date(1899, 12, 25), date(2025, 2, 17)],
    ids=["nothing earlier", "little earlier"],
)
def test_predictions_stay_finite_on_messy_tables(spark, messy, job, cutoff):
    predicted = column_to_array(job(spark, messy, cutoff=cutoff).collect(), -1)
    assert np.isfinite(predicted).all() and (predicted >= 0).all()


def test_carton_clustering_assigns_nearest_centroid_and_converges(spark, samples):
    results = learned.learned_carton_sizes(spark, samples / "sf0.01").collect()
    sizes, assigned = (
        np.array([row[start : start + 3] for row in results], float) for start in (0, 5)
    )
    box_counts = column_to_array(results, 3)
    cluster_ids = column_to_array(results, 4)
    cartons = np.unique(assigned, axis=0)
    assert len(cartons) == len(set(cluster_ids)) and set(cluster_ids) <= set(
        range(1, 13)
    )

    def loss(centroids):
        return ((sizes - centroids) ** 2).sum(axis=1) @ box_counts

    nearest = cartons[((sizes[:, None] - cartons) ** 2).sum(axis=2).argmin(axis=1)]
    means = {
        cluster_id: np.average(sizes, 0, box_counts * (cluster_ids == cluster_id))
        for cluster_id in set(cluster_ids)
    }
    assert loss(assigned) == pytest.approx(loss(nearest))
    assert loss(assigned) <= loss(np.average(sizes, 0, box_counts)) / 4
    assert loss(
        np.array([means[cluster_id] for cluster_id in cluster_ids])
    ) >= 0.99 * loss(assigned)


def test_each_size_gets_own_carton_when_fewer_sizes_than_clusters(spark, tmp_path):
    boxes = [
        ("P", "6/1/2025", 1, size, "O")
        for size in ("4x9x6", "9x6x4", "20x8x8", "ENV", "0x1x1")
    ]
    result_df = learned.learned_carton_sizes(
        spark, write_tables(tmp_path, packed_boxes=boxes)
    )
    assert_rows_equal(result_df, [(9, 6, 4, 2, 1, 9, 6, 4), (20, 8, 8, 1, 2, 20, 8, 8)])


def test_injected_billing_errors_score_highest(spark):
    """Parcels and errors are synthetic. In the last error, weight and charge are each plausible in isolation."""
    rng = Random(2)

    def make_parcel(parcel_id, sku, weight, charge):
        return parcel_id, sku, "EA", round(weight, 2), 12, 9, 6, round(charge, 2)

    parcels = [
        ("no figures", "S1", "EA", *[None] * 5),
        make_parcel("only one", "rare", 2.5, 12.4),
    ]
    for n in range(1200):
        weight_lb = (1 + n % 6) * rng.lognormvariate(0, 0.15)
        parcels.append(
            make_parcel(
                f"P{n}",
                f"S{1 + n % 6}",
                weight_lb,
                5 * weight_lb * rng.lognormvariate(0, 0.02),
            )
        )
    parcels += [
        make_parcel(parcel_id, "few", 2, 10)
        for parcel_id in ("one of three", "two of three")
    ]
    parcels += [make_parcel("shared", sku, 9, 45) for sku in ("S1", "S4")] + [
        ("roomy carton", "S2", "EA", 2, 30, 20, 9, 10)
    ]
    errors = [
        make_parcel("ounces", "S2", 32, 10),
        make_parcel("doubled", "S3", 3, 30),
        make_parcel("three of three", "few", 32, 160),
    ]
    errors += [
        make_parcel("alone", "new", 2, 70),
        make_parcel("alone and heavy", "newer", 5, 25),
    ]
    errors += [
        make_parcel("shared badly", "S1", 32, 160),
        make_parcel("mismatch", "S4", 3.2, 25),
    ]
    key_schema = "tracking_number string, sku string, uom_norm string"
    metric_schema = ", ".join(f"{name} decimal(18,2)" for name in anomalies.METRICS)
    contents = [
        ("shared", "S1", "EA", 1),
        ("shared", "S4", "EA", 2),
        ("shared badly", "S1", "EA", 2),
    ]
    boxes = [
        ("roomy carton", 2, 9, 30, 20, None),
        ("alone and heavy", 1, 12, 9, 6, None),
    ]
    boxes += [(parcel_id, *metrics) for parcel_id, _, _, *metrics in parcels[2:300]]
    scored_rows = anomalies.score(
        make_df(spark, f"{key_schema}, {metric_schema}", parcels + errors),
        make_df(spark, f"{key_schema}, units double", contents),
        anomalies.get_packed_parcels(
            make_df(spark, f"tracking_number string, {metric_schema}", boxes)
        ),
    ).collect()
    rows_by_parcel = {row.tracking_number: row for row in scored_rows}
    assert len(scored_rows) == len(parcels + errors)
    assert {row.tracking_number for row in scored_rows if row.suspect} == {
        error[0] for error in errors
    }
    assert (
        rows_by_parcel["ounces"].main_cause,
        rows_by_parcel["doubled"].main_cause,
    ) == ("weight", "charge")
    assert [
        rows_by_parcel[parcel_id].basis
        for parcel_id in ("one of three", "shared", "only one")
    ] == list(anomalies.BASES)
    assert rows_by_parcel["no figures"].score == 0 < rows_by_parcel["only one"].score


def test_detects_errors_injected_into_samples_with_few_false_positives(
    spark, samples, tmp_path
):
    """Convert the weight to ounces for every UPS parcel whose tracking number hashes to a multiple of 100."""
    source = samples / "sf0.1"
    for table_path in source.glob("*.parquet"):
        if table_path.stem != "ups_invoices":
            (tmp_path / table_path.name).symlink_to(table_path)
    invoices = pq.read_table(source / "ups_invoices.parquet").to_pylist()
    corrupted_ids = {
        row["tracking_number"]
        for row in invoices
        if crc32(str(row["tracking_number"]).encode()) % 100 == 0
    }
    for row in invoices:
        for column in (
            ("entered_weight", "billed_weight")
            if row["tracking_number"] in corrupted_ids
            else ()
        ):
            row[column] = row[column] and 16 * row[column]
    write_parquet_file(tmp_path / "ups_invoices.parquet", "ups_invoices", invoices)
    results = learned.invoice_anomaly_scores(spark, tmp_path).collect()
    _, audits = run_sql(
        "SELECT tracking_number, weight, height * length * width FROM parcel_audits",
        source,
    )
    audits_by_parcel = {
        parcel_id: metrics for parcel_id, *metrics in audits if all(metrics)
    }

    def matches_audit(row):
        billed = row.weight, row.height and row.height * row.length * row.width
        audited = audits_by_parcel.get(row.tracking_number)
        return (
            audited
            and all(billed)
            and all(
                0.75 < value / reference < 1.33
                for value, reference in zip(billed, audited)
            )
        )

    assert (
        np.mean(
            [row.suspect for row in results if row.tracking_number in corrupted_ids]
        )
        > 0.8
    )
    for basis in anomalies.BASES:
        assert (
            np.mean(
                [
                    row.suspect
                    for row in results
                    if matches_audit(row) and row.basis == basis
                ]
            )
            < 0.03
        )


def test_huber_regression_is_robust_to_label_outliers(spark):
    df = spark.range(200).selectExpr("id AS x", "IF(id % 10 = 9, 1e6, 3 + 2 * id) AS y")
    prediction = fit_huber_regression(df, [F.col("x"), F.lit(7)], F.col("y"), noise=1.0)
    assert df.agg(F.max(F.abs(prediction - 3 - 2 * F.col("x")))).first()[0] < 0.5


def test_predicted_weight_can_be_far_from_supplier_weight(spark):
    schema = "sku string, uom_code string, supplier_weight double, actual_weight double, surface double"
    rows = [(str(n), "EA", 0.01, 9.0, None, f"2025-01-0{n}") for n in range(1, 5)]
    units_df = make_df(spark, f"{schema}, first_shipped date", rows)
    assert shipping_weight.predict_new_unit_weights(units_df, date(2025, 1, 4)).first()[
        -1
    ] == pytest.approx(9)


def test_mixed_parcel_weights_outperform_per_item_median_baseline(
    spark, samples, tmp_path
):
    _, rows = run_sql(WEIGHED_CONTENTS_SQL, samples / "sf0.1")
    splits = group_by_key(rows, lambda row: row[-1])
    train, holdout = (
        group_by_key(splits[is_train], lambda row: row[0]) for is_train in (True, False)
    )
    observations = [
        (row[1:3], len(parcel), row[4] / sum(line[3] for line in parcel))
        for parcel in train.values()
        for row in parcel
    ]
    obs_by_unit = group_by_key(observations, lambda observation: observation[0])
    results = {
        row[:2]: row
        for row in learned.learned_mixed_parcel_weights(
            spark, samples / "sf0.1", tmp_path
        ).collect()
    }
    expected_counts = {
        unit: (len(obs), sum(num_lines == 1 for _, num_lines, _ in obs))
        for unit, obs in obs_by_unit.items()
    }
    assert {unit: row[2:4] for unit, row in results.items()} == expected_counts

    def compute_log_mae(parcels, weights):
        return np.mean(
            [
                abs(
                    np.log(sum(row[3] * weights[row[1:3]] for row in rows) / rows[0][4])
                )
                for rows in parcels
            ]
        )

    predicted = {unit: row.unit_weight for unit, row in results.items()}
    medians = {
        unit: np.median([weight for *_, weight in obs])
        for unit, obs in obs_by_unit.items()
    }
    eval_parcels = [
        parcel
        for parcel in holdout.values()
        if all(row[1:3] in results for row in parcel)
    ]
    with_mixed_only_units = [
        parcel
        for parcel in eval_parcels
        if not all(results[row[1:3]].solo_parcels for row in parcel)
    ]
    assert compute_log_mae(eval_parcels, predicted) < 0.85 * compute_log_mae(
        eval_parcels, medians
    )
    assert compute_log_mae(with_mixed_only_units, predicted) < 0.7 * compute_log_mae(
        with_mixed_only_units, medians
    )
    assert read_recorded_mae(tmp_path) == pytest.approx(
        compute_log_mae(eval_parcels, predicted)
    )


def test_every_shipment_gets_a_score(spark, messy):
    results = learned.invoice_anomaly_scores(spark, messy).collect()
    assert_rows_equal(
        [row[:3] for row in results],
        [row[:3] for row in run_sql(EXPECTED_SQL["newest_invoices"], messy)[1]],
    )
    assert np.isfinite([row.score for row in results]).all()
