"""Tests for parsing command-line options into job arguments."""

from datetime import date
from decimal import Decimal

import pytest

from parcelspec import cli
from parcelspec.operators.browsing import Between, TableView
from parcelspec.sources.streams import Inbox
from parcelspec.streaming.drop_folder import DropFolder


def parse_job_arguments(command):
    return cli.get_job_kwargs(cli.build_parser().parse_args(command.split()))


def test_parses_settings_and_defaults_run_date_to_today():
    settings = parse_job_arguments("sku_predictions --source data --box-tolerance 1.5")[
        "settings"
    ]
    assert (settings.box_tolerance, settings.outlier_factor) == (
        Decimal("1.5"),
        Decimal("1.5"),
    )
    assert settings.run_date == date.today()


def test_list_options_accept_zero_or_more_values():
    kwargs = parse_job_arguments(
        "spec_change_detail --published out --dates 2025-06-09 2025-06-16 --weeks"
    )
    assert (kwargs["dates"], kwargs["weeks"]) == (
        [date(2025, 6, 9), date(2025, 6, 16)],
        [],
    )


def test_parses_table_view_and_defaults_to_none():
    assert parse_job_arguments("compliance_table --published out")["view"] is None
    kwargs = parse_job_arguments(
        "cost_under_estimate --source data --filter cost=..9 --filter sku=A|B --order=-cost --page-size 5"
    )
    assert kwargs["view"] == TableView(
        "", {"cost": Between(None, "9"), "sku": ["A", "B"]}, ("-cost",), 5
    )


def test_parses_drop_folder_and_inbox_options():
    assert parse_job_arguments("weekly_batch --source data")["drop"] is None
    kwargs = parse_job_arguments(
        "statement_ingest --source data --output out --drop in --archive old"
    )
    assert kwargs["drop"] == DropFolder("in", "old")
    assert parse_job_arguments("stream_modal_boxes --inbox in --files-per-batch 2")[
        "inbox"
    ] == Inbox("in", 2)


@pytest.mark.parametrize(
    "command",
    [
        "modal_boxes",
        "cost_kpis",
        "sku_history_download --source data",
        "modal_boxes --source data --box-tolerance 0",
        "modal_boxes --source data --box-tolerance wide",
        "statement_ingest --source data --drop in",
    ],
)
def test_rejects_missing_or_invalid_arguments(command):
    with pytest.raises(SystemExit, match="2"):
        cli.main(command.split())


def test_prints_job_result(spark, messy, capsys):
    cli.main(["uom_code_map", "--source", messy])
    assert "CS_12" in capsys.readouterr().out
