"""End-to-end tests of the weekly CLI run, its failure recovery, and the downstream jobs that read its output."""

import csv
import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from parcelspec import Settings, cli
from parcelspec.plans import bookmarks, publishing, weekly
from parcelspec.plans.run import WeeklyRun
from parcelspec.plans.sql import (
    DATED_MODAL_BOXES,
    EXPECTED_SQL,
    INVOICES_AS_OF_RUN_DATE,
    STATEMENTS,
    render_query,
)
from parcelspec.sinks.outputs import UPLOAD_SCHEMA, Outputs
from parcelspec.sources.schemas import POSTAL_STATEMENT_SCHEMA
from parcelspec.sources.tables import SchemaError
from tests.brute_force import group_by_key
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql
from tests.making import make_df, write_tables
from tests.messy import exclude_run_date_logs
from tests.stopping import stopped_at

pytestmark = pytest.mark.together

RUN_DATE = date(2025, 6, 16)


@pytest.fixture(scope="module")
def output(spark, messy_rows, tmp_path_factory):
    """Run on the messy tables with the weekly statement still in the drop folder, failing once and then retrying."""
    folder = tmp_path_factory.mktemp("weekly")
    # Amounts over seven digits fail numeric validation and would get the file rejected, so preload those rows.
    by_overflow = group_by_key(
        messy_rows["usps_weekly"], lambda row: float(row[-1] or 0) >= 1e7
    )
    source = write_tables(
        folder / "source",
        **exclude_run_date_logs(messy_rows) | {"usps_weekly": by_overflow[True]},
    )
    (folder / "drop").mkdir()
    with open(folder / "drop" / "statement_1.csv", "w", newline="") as file:
        csv.writer(file).writerows([POSTAL_STATEMENT_SCHEMA.names, *by_overflow[False]])
    command = (
        f"""weekly_batch --source {source} --drop {folder}/drop --output {folder}/output
        --run-date {RUN_DATE} --upload-rows 40 --save {folder}/totals""".split()
    )
    with stopped_at(folder / "output" / "predictions"):
        cli.main(command)
    cli.main(command)
    return folder / "output"


def test_published_datasets_include_drop_folder_statement(spark, output, messy):
    outputs = Outputs(spark, output)
    assert_matches_sql(
        outputs.history().read(), EXPECTED_SQL["shipment_history"], messy
    )
    assert_matches_sql(
        outputs.predictions().read(), EXPECTED_SQL["sku_predictions"], messy
    )


def test_logs_retain_history_and_append_current_run_once(
    spark, output, messy, messy_rows
):
    outputs = Outputs(spark, output)
    prior_runs_sql = "SELECT * FROM main.prediction_log WHERE run_date <> @run_date()"
    history_sql = render_query(
        STATEMENTS["prediction_history_append"], prediction_log=prior_runs_sql
    )
    assert_matches_sql(outputs.prediction_history().read(), history_sql, messy)
    new_costs, new_changes = (
        run_sql(EXPECTED_SQL[job], messy)[1]
        for job in ("shipment_costs", "spec_change_report")
    )
    old_changes = run_sql(EXPECTED_SQL["spec_change_table"], output.parent / "source")[
        1
    ]
    assert outputs.cost_log().read().count() == len(
        exclude_run_date_logs(messy_rows)["cost_log"]
    ) + len(new_costs)
    assert outputs.change_log().read().count() == len(old_changes) + len(new_changes)


def test_run_date_already_in_seed_logs_is_not_appended_again(spark, messy, tmp_path):
    totals = {
        row.dataset: row.row_count
        for row in weekly.weekly_batch(spark, messy, output=tmp_path).collect()
    }
    outputs = Outputs(spark, tmp_path)
    logs = {
        "shipment_costs": (outputs.cost_log(), "cost_log"),
        "spec_change_report": (
            outputs.change_log(),
            f"({EXPECTED_SQL['spec_change_table']})",
        ),
    }
    for name, (log, seed_table) in logs.items():
        _, run_dates = run_sql(f"SELECT run_date FROM {seed_table}", messy)
        assert_rows_equal(log.read().select("run_date"), run_dates)
        assert totals[name] == run_dates.count((RUN_DATE,)) > 0


def test_control_totals_match_current_run(spark, output, messy):
    totals = spark.read.parquet(str(output.parent / "totals")).collect()
    assert len(totals) == 6
    for name, *actual in totals:
        sum_column = "cost" if name == "shipment_costs" else "weight"
        totals_sql = f"SELECT count(*), count(DISTINCT sku), sum({sum_column}) FROM ({EXPECTED_SQL[name]})"
        assert [tuple(actual)] == run_sql(totals_sql, messy)[1]


def test_upload_files_are_dated_numbered_and_evenly_sized(spark, output, messy):
    folder = Path(
        Outputs(spark, output)
        .catalog_upload(RUN_DATE)
        .parts()[str(RUN_DATE)]
        .removeprefix("file:")
    )
    expected_keys = sorted(
        row[:2] for row in run_sql(EXPECTED_SQL["catalog_upload_export"], messy)[1]
    )
    keys_per_file = []
    for file_number in (1, 2, 3):
        with open(
            folder / f"20250616_catalog_upload_{file_number}.csv",
            newline="",
            encoding="utf-8",
        ) as file:
            header, *rows = csv.reader(file)
        assert header == UPLOAD_SCHEMA.names
        keys_per_file.append([tuple(row[:2]) for row in rows])
    assert len(list(folder.glob("*.csv"))) == 3
    assert [len(keys) for keys in keys_per_file] == [
        len(expected_keys[start::3]) for start in range(3)
    ]
    assert sum(keys_per_file, []) == expected_keys


def test_journal_records_run_events_and_metrics(output):
    entries = [
        json.loads(file.read_text())
        for file in sorted((output / "journal").glob("*.json"))
    ]
    events = [entry["event"] for entry in entries if entry["job"] == "weekly_batch"]
    assert events == ["started", "failed", "started", "finished"]
    assert [entry["files"] for entry in entries if entry["job"] == "drop_folder"] == [
        1,
        0,
    ]
    null_counts = next(
        entry["null_counts"] for entry in entries if entry["job"] == "compliance_report"
    )
    assert null_counts["weight"] == 0 < null_counts["min_weight"]


@pytest.mark.parametrize(
    "job",
    [
        "sku_history_download",
        "sku_prediction_download",
        "sku_measure_histograms",
        "spec_limits",
        "compliance_flag_shares",
        "compliance_table",
    ],
)
def test_dashboard_queries_read_only_published_datasets(spark, output, messy, job):
    query_fn = getattr(bookmarks, job, cli.JOBS[job])
    assert_matches_sql(
        query_fn(spark, None, published=output), EXPECTED_SQL[job], messy
    )


def test_cost_kpis_include_newly_logged_run(spark, output, messy):
    actual = (
        cli.JOBS["cost_kpis"](spark, None, published=output, dates=[RUN_DATE])
        .filter("scope = 'all'")
        .first()
    )
    prior_runs_sql = f"SELECT * FROM cost_log WHERE run_date <> '{RUN_DATE}'"
    union_sql = f"{prior_runs_sql} UNION ALL BY NAME SELECT * FROM ({EXPECTED_SQL['shipment_costs']})"
    assert [(actual.total_cost,)] == run_sql(
        f"SELECT sum(cost) FROM ({union_sql}) WHERE inv_date = '{RUN_DATE}'", messy
    )[1]


def test_downloads_are_named_by_sku_and_date_and_unknown_sku_writes_no_prediction(
    spark, output, tmp_path
):
    for sku in ("HW-2", '3/4" pipe, red', "3 4 pipe red"):
        cli.JOBS["sku_history_download"](
            spark, None, published=output, output=tmp_path, sku=sku, unit="EA"
        )
    assert len(list((tmp_path / "sku_history").iterdir())) == 3
    cli.JOBS["sku_prediction_download"](
        spark, None, published=output, output=tmp_path, sku="unknown"
    )
    download = next(tmp_path.rglob("sku_history_HW-2_EA_2025-06-16_1.csv"))
    assert download.read_text().startswith(
        "tran_date,inv_date,tracking_number,sku,uom_norm,weight,"
    )
    assert [folder.name for folder in tmp_path.iterdir()] == ["sku_history"]


def test_unpublished_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing is published"):
        cli.JOBS["cost_kpis"](spark, None, published=tmp_path)


def test_missing_column_fails_run_before_writing_datasets(spark, tmp_path):
    source = write_tables(tmp_path / "source")
    path = tmp_path / "source" / "order_revenue.parquet"
    pq.write_table(pq.read_table(path).drop_columns("total_cost"), path)
    with pytest.raises(SchemaError, match="total_cost"):
        weekly.weekly_batch(spark, source, output=tmp_path / "output")
    assert [folder.name for folder in (tmp_path / "output").iterdir()] == ["journal"]


def make_run_with_proposals(spark, source, skus, **settings):
    run = WeeklyRun(spark, source, Settings(**settings))
    run.proposals = make_df(
        spark, UPLOAD_SCHEMA.toDDL(), [(sku, "EA", 1, 1, 1, 1, 1) for sku in skus]
    )
    return run


def test_append_predictions_completes_partial_write_without_duplicates(
    spark, empty, tmp_path
):
    for skus in ("A", "AB", "AB"):
        history = publishing.append_predictions(
            make_run_with_proposals(spark, empty, skus), Outputs(spark, tmp_path)
        )
    assert_rows_equal(
        history.select("run_date", "sku"), [(RUN_DATE, "A"), (RUN_DATE, "B")]
    )


def test_publish_upload_replaces_all_previous_files(spark, empty, tmp_path):
    for skus, file_numbers in (("ABCDE", [1, 1, 2, 2, 3]), ("AB", [1, 1]), ("", [])):
        upload = publishing.publish_upload(
            make_run_with_proposals(spark, empty, skus, upload_rows=2),
            Outputs(spark, tmp_path),
        )
        assert_rows_equal(upload.select("sku", "piece"), zip(skus, file_numbers))
        assert len(upload.inputFiles()) == len(set(file_numbers))


def test_replay_reprocesses_only_incomplete_dates(spark, messy, tmp_path):
    dates = [date(2025, 5, 31), date(2025, 6, 3)]
    with stopped_at(tmp_path, str(dates[1])):
        weekly.past_runs_replay(spark, messy, output=tmp_path, run_dates=dates)
    actual = weekly.past_runs_replay(spark, messy, output=tmp_path, run_dates=dates)
    expected = " UNION ALL ".join(
        f"({render_query(DATED_MODAL_BOXES, day, **INVOICES_AS_OF_RUN_DATE)})"
        for day in dates
    )
    assert_matches_sql(actual, expected, messy)
    assert [
        len(list((tmp_path / "replayed_runs" / str(day)).iterdir())) for day in dates
    ] == [1, 2]


def test_catalog_upsert_is_idempotent(spark, messy, tmp_path):
    first_df, second_df = (
        weekly.catalog_upsert(spark, messy, output=tmp_path) for _ in range(2)
    )
    assert_rows_equal(second_df.drop("outcome"), first_df.drop("outcome").collect())
    assert_rows_equal(
        second_df.select("outcome").distinct(), [("confirmed",), ("untouched",)]
    )


def test_cost_log_upsert_retry_does_not_duplicate_rows(spark, messy, tmp_path):
    for after_commit in (False, True):
        with stopped_at(tmp_path, "2-changes", after_commit):
            weekly.cost_log_upsert(spark, messy, output=tmp_path)
    assert_matches_sql(
        weekly.cost_log_upsert(spark, messy, output=tmp_path),
        EXPECTED_SQL["cost_log_upsert"],
        messy,
    )
