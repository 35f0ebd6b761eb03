"""Tests for ingesting statements from a drop folder. All statements, including corrupt ones, are synthetic."""

import os
from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest

from parcelspec.plans.ingest import statement_ingest
from parcelspec.session import configured
from parcelspec.sinks.outputs import Outputs
from parcelspec.sources.statement_files import statement_lines
from parcelspec.storage.files import HadoopFileSystem
from parcelspec.streaming.drop_folder import (
    EMPTY_FILE_REASON,
    DropFolder,
    load_statements,
)
from tests.comparing import assert_rows_equal
from tests.making import write_tables
from tests.stopping import stopped_at
from tests.workbooks import text_row, make_workbook

HEADER_COLUMNS = [
    "Tracking Number",
    "Postmark Date",
    "Transaction Date (GMT)",
    "Weight (lb)",
]
HEADER_COLUMNS += [
    "Package Height",
    "Package Length",
    "Package Width",
    "Transaction Amount",
]
HEADER = ",".join(HEADER_COLUMNS)
RUN_DATE = date(2025, 6, 16)


def make_statement_csv(*tracking_numbers):
    return (
        "\n".join(
            [
                HEADER,
                *(
                    f"{number},6/2/2025,6/2/2025,1,2,3,4,5"
                    for number in tracking_numbers
                ),
            ]
        )
        + "\n"
    )


class DropFolderHarness:
    """A drop folder with its output folder."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder / "drop + box"
        self.folder.mkdir()
        self.outputs = Outputs(spark, folder / "output")

    def deliver(self, name, content):
        (self.folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )

    def load(self, **options):
        return load_statements(
            self.spark, DropFolder(str(self.folder), **options), self.outputs, RUN_DATE
        )

    def parcels(self):
        return sorted(
            row.tracking_number for row in self.outputs.usps_weekly().read().collect()
        )

    def names(self, subfolder="."):
        return sorted(file.name for file in (self.folder / subfolder).glob("[!._]*"))


@pytest.mark.together
def test_loads_valid_files_and_leaves_invalid_files_with_rejection_reason(
    spark, tmp_path
):
    harness = DropFolderHarness(spark, tmp_path)
    harness.deliver(
        "week 7.csv", f'﻿{HEADER},row_no\r\n" a,""b ",,  ," 1.005 ",,0,-1,2,1\r\n'
    )
    harness.deliver("header_only.csv", make_statement_csv())
    harness.deliver(
        "bad_number.csv", make_statement_csv("lost") + 'lost,,,1,2,3,4,"1,5"\n'
    )
    harness.deliver(
        "swapped.csv",
        make_statement_csv("lost").replace(
            "Height,Package Length", "Length,Package Height"
        ),
    )
    harness.deliver("shifted.csv", make_statement_csv("lost,extra"))
    harness.deliver(
        "cut_off.csv", make_statement_csv("lost") + 'lost,"6/2,,,,",6/2/2025,1'
    )
    harness.deliver("nothing.csv", "")
    harness.deliver("notes.txt", "not a statement")
    rejected = harness.load()
    assert_rows_equal(
        harness.outputs.usps_weekly().read(),
        [(7, 1, ' a,"b ', None, None, Decimal("1.01"), None, 0, -1, 2)],
    )
    assert harness.names("_loaded") == [
        "header_only_2025-06-16.csv",
        "week 7_2025-06-16.csv",
    ]
    assert harness.names() == sorted([*rejected, "notes.txt"])
    assert (
        rejected["bad_number.csv"] == "row 2: transaction_amount is not a number: '1,5'"
    )
    assert rejected["swapped.csv"].startswith("expected one header")
    assert rejected["shifted.csv"].endswith("more cells than the header")
    assert rejected["cut_off.csv"].endswith("fewer cells than the header")
    assert rejected["nothing.csv"] == EMPTY_FILE_REASON


@pytest.mark.together
def test_maps_workbook_columns_by_header_and_rejects_invalid_workbooks(spark, tmp_path):
    harness = DropFolderHarness(spark, tmp_path)
    cells = ["P", "6/2/2025", "6/3/2025", "1", "2", "3", "4", "5"]
    valid_sheet = (
        text_row("Remark", *reversed(HEADER_COLUMNS))
        + "<row/>"
        + text_row("blank", "", "  ")
    )
    valid_sheet += text_row("ignored", *reversed(cells))
    harness.deliver("statement_3.xlsx", make_workbook(valid_sheet))
    harness.deliver("truncated.xlsx", make_workbook(valid_sheet)[:-40])
    harness.deliver(
        "broken_halfway.xlsx",
        make_workbook(valid_sheet + '<row><c t="s"><v>9</v></c></row>'),
    )
    harness.deliver(
        "other_columns.xlsx",
        make_workbook(text_row(*HEADER_COLUMNS[1:]) + text_row(*cells[1:])),
    )
    rejected = harness.load()
    assert_rows_equal(
        harness.outputs.usps_weekly().read(),
        [(3, 1, "P", "6/2/2025", "6/3/2025", 1, 2, 3, 4, 5)],
    )
    assert harness.names("_loaded") == ["statement_3_2025-06-16.xlsx"]
    assert {name: reason.split()[0] for name, reason in rejected.items()} == {
        "truncated.xlsx": "damaged",
        "broken_halfway.xlsx": "damaged",
        "other_columns.xlsx": "expected",
    }


def make_statement_sheet(*tracking_numbers):
    return text_row(*HEADER_COLUMNS) + "".join(
        text_row(number, "", "", *"12345") for number in tracking_numbers
    )


@pytest.mark.together
def test_loads_all_statement_sheets_and_numbers_rows_from_one_per_file(spark, tmp_path):
    harness = DropFolderHarness(spark, tmp_path)
    harness.deliver(
        "two_sheets_1.xlsx",
        make_workbook(make_statement_sheet("a", "b"), second=make_statement_sheet("c")),
    )
    harness.deliver(
        "notes_in_front_2.xlsx",
        make_workbook(
            text_row("Tracking Number", "is missing"), second=make_statement_sheet("d")
        ),
    )
    harness.deliver("plain_3.csv", make_statement_csv("e", '"f\ng"') + ",,,,,,,\n")
    harness.deliver(
        "other_table_4.xlsx",
        make_workbook(
            make_statement_sheet("h"),
            second=make_statement_sheet("other").replace("Width", "Depth"),
        ),
    )
    harness.deliver(
        "misspelt.xlsx",
        make_workbook(make_statement_sheet("lost").replace("Width", "width")),
    )
    harness.deliver(
        "unfinished_notes.xlsx",
        make_workbook(
            make_statement_sheet("lost"), second=text_row("note") * 9000 + "<row>"
        ),
    )
    assert list(harness.load()) == ["misspelt.xlsx", "unfinished_notes.xlsx"]
    expected = [
        (1, 1, "a"),
        (1, 2, "b"),
        (1, 3, "c"),
        (2, 1, "d"),
        (3, 1, "e"),
        (3, 2, "f\ng"),
        (3, 3, None),
    ]
    expected += [(4, 1, "h")]
    assert_rows_equal(
        harness.outputs.usps_weekly()
        .read()
        .select("file_id", "row_no", "tracking_number"),
        expected,
    )


def test_workbook_with_any_bit_flipped_is_parsed_correctly_or_rejected():
    content = make_workbook(make_statement_sheet("a"), second=make_statement_sheet("b"))
    expected = list(statement_lines(content))
    for offset, byte in enumerate(content):
        for bit in range(8):
            lines = list(
                statement_lines(
                    content[:offset] + bytes([byte ^ 1 << bit]) + content[offset + 1 :]
                )
            )
            assert lines == expected or lines[-1]["damage"].encode()


@pytest.mark.together
def test_loads_each_file_exactly_once_across_failures(spark, tmp_path):
    harness = DropFolderHarness(spark, tmp_path)
    for name in "abc":
        harness.deliver(f"{name}.csv", make_statement_csv(name, name))
    table_path = harness.outputs.usps_weekly().path
    with stopped_at(table_path, "-000000000"):
        harness.load(files_per_batch=1)
    with stopped_at(table_path, "-000000001", after_commit=True):
        harness.load(files_per_batch=1)
    harness.deliver("d.csv", make_statement_csv("d"))
    with patch.object(
        HadoopFileSystem, "move", side_effect=OSError("no archive")
    ), pytest.raises(OSError, match="no archive"):
        harness.load(files_per_batch=1)
    assert harness.load(files_per_batch=1) == {}
    assert harness.parcels() == list("aabbccd")
    assert harness.names() == []


@pytest.mark.together
def test_deduplicates_files_by_name_and_content_ignoring_modification_time(
    spark, tmp_path
):
    harness = DropFolderHarness(spark, tmp_path)
    for name in ("resent", "reused"):
        harness.deliver(f"{name}.csv", make_statement_csv(name))
    harness.deliver("corrected.csv", make_statement_csv("corrected") + "P,,,tbd,,,,\n")
    harness.load()
    for name, tracking_number in {
        "resent": "resent",
        "reused": "next week",
        "corrected": "corrected",
        "old": "old",
    }.items():
        harness.deliver(f"{name}.csv", make_statement_csv(tracking_number))
    os.utime(harness.folder / "old.csv", (1e9, 1e9))
    assert harness.load() == {}
    assert harness.parcels() == ["corrected", "next week", "old", "resent", "reused"]
    assert harness.names("_loaded")[-2:] == [
        "reused_2025-06-16.csv",
        "reused_2025-06-16_2.csv",
    ]


@pytest.mark.together
def test_dry_run_does_not_archive_files(spark, tmp_path):
    harness = DropFolderHarness(spark, tmp_path)
    harness.deliver("a.csv", make_statement_csv("a"))
    with pytest.raises(ValueError, match="output folder"):
        load_statements(
            spark, DropFolder(str(harness.folder)), Outputs(spark), RUN_DATE
        )
    assert harness.names() == ["a.csv"]


def test_row_numbering_and_validation_are_per_file_across_input_splits(spark, tmp_path):
    harness = DropFolderHarness(spark, tmp_path)
    tracking_numbers = [f"P{number:04d}" for number in range(400)]
    harness.deliver("good.csv", make_statement_csv(*tracking_numbers))
    harness.deliver(
        "bad.csv", make_statement_csv(*tracking_numbers) + "last,,,tbd,,,,\n"
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert list(harness.load(line_breaks=False)) == ["bad.csv"]
    assert_rows_equal(
        harness.outputs.usps_weekly().read().select("row_no", "tracking_number"),
        enumerate(tracking_numbers, 1),
    )


@pytest.mark.together
def test_table_contains_only_initial_load_when_drop_folder_is_missing(spark, tmp_path):
    row = ("P", "pending", None, 1, 2, 3, 4, 5)
    source = write_tables(tmp_path / "source", usps_weekly=[row, row])
    for _ in range(2):
        actual_df = statement_ingest(
            spark,
            source,
            DropFolder(str(tmp_path / "missing")),
            output=tmp_path / "output",
        )
    assert_rows_equal(actual_df, [(None, None, *row)] * 2)
