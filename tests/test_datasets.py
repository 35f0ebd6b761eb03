"""Tests for stored datasets: lossless round trips and consistency after an interrupted write."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from parcelspec.sinks.datasets import (
    CsvDataset,
    Dataset,
    KeyedDataset,
    list_superseded_versions,
)
from parcelspec.storage.scratch import get_checkpoint_folder, stage
from tests.comparing import assert_rows_equal
from tests.making import make_df
from tests.stopping import stopped_at

pytestmark = pytest.mark.together

KEY_VALUE_SCHEMA = "key string, value int"

# Synthetic strings that exercise CSV parsing edge cases.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded\t",
    "a,b",
    '"',
    '""',
    '3/4"',
    "\\",
    '\\"',
    "\n",
    "a\r\nb",
    "\r",
    "#",
    "null",
    "\\N",
]
EDGE_CASE_STRINGS += ["﻿mark", "Ñ𝒳", "x" * 10_000, "first"]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [
        (text, "-0.10", "2025-06-16", True, 1 / 3, text) for text in EDGE_CASE_STRINGS
    ] + [(None,) * 6]
    df = make_df(
        spark,
        "first string, amount decimal(18,2), day date, flag boolean, ratio double, last string",
        rows,
    )
    dataset = CsvDataset(spark, str(tmp_path / "a [folder]"), df.schema)
    dataset.overwrite(df)
    assert_rows_equal(dataset.read(), df.collect())
    assert dataset.header() == df.columns


def test_large_partition_is_split_into_independently_readable_csv_files(
    spark, tmp_path
):
    df = make_df(
        spark, KEY_VALUE_SCHEMA, [(f"line\nbreak {n}", n) for n in range(25)]
    ).coalesce(1)
    dataset = CsvDataset(spark, str(tmp_path), df.schema, rows_per_file=10)
    dataset.overwrite(df)
    assert_rows_equal(dataset.read(), df.collect())
    row_counts_df = (
        dataset.read().select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    assert sorted(row["count"] for row in row_counts_df.collect()) == [5, 10, 10]


def test_csv_read_fails_when_header_does_not_match_schema(spark, tmp_path):
    df = make_df(spark, "one string, other string", [("a", "b")])
    CsvDataset(spark, str(tmp_path), df.schema).overwrite(df)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        CsvDataset(
            spark, str(tmp_path), df.select("other", "one").schema
        ).read().collect()


def test_named_files_preserve_row_order(spark, tmp_path):
    df = spark.range(24, numPartitions=12)
    dataset = CsvDataset(spark, str(tmp_path), df.schema, "report")
    dataset.overwrite(df)
    folder = Path(dataset.parts()["current"].removeprefix("file:"))
    assert [(folder / f"report_{n + 1}.csv").read_text() for n in range(12)] == [
        f"id\n{2 * n}\n{2 * n + 1}\n" for n in range(12)
    ]


def test_interrupted_overwrite_preserves_previous_version(spark, tmp_path):
    old_df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    new_df = make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)])
    dataset = Dataset(spark, str(tmp_path / "table"), old_df.schema)
    dataset.overwrite(old_df)
    with stopped_at(tmp_path):
        dataset.overwrite(new_df)
    snapshot_df = dataset.read()
    assert list_superseded_versions(spark, str(tmp_path)) == []
    dataset.overwrite(new_df)
    assert_rows_equal(snapshot_df, [("a", 1)])
    assert_rows_equal(dataset.read(), [("b", 2)])
    assert [
        Path(folder).name[:7]
        for folder in list_superseded_versions(spark, str(tmp_path))
    ] == ["v000001", "v000002"]


def test_append_once_is_idempotent_per_part(spark, tmp_path):
    first_df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    second_df = make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)])
    dataset = Dataset(spark, str(tmp_path / "table"), first_df.schema)
    assert dataset.read().dtypes == first_df.dtypes and dataset.read().isEmpty()
    dataset.append_once(first_df, "monday")
    dataset.append_once(second_df, "monday")
    dataset.append_once(second_df, "tuesday")
    assert_rows_equal(dataset.read(), [("a", 1), ("b", 2)])
    with pytest.raises(FileNotFoundError, match="sunday"):
        dataset.read(["sunday"])


def test_upserts_keep_latest_row_per_key_across_compaction(spark, tmp_path):
    schema = "key string, day int, value int"
    dataset = KeyedDataset(
        spark,
        str(tmp_path),
        make_df(spark, schema, []).schema,
        ["key"],
        [F.desc("day")],
        fold_after=2,
    )
    for rows in (
        [("a", 5, 1), (None, 1, 1)],
        [("a", 4, 2), ("b", 1, 2)],
        [(None, 1, 3)],
        [("b", 1, 4)],
        [("b", 1, 4)],
    ):
        dataset.upsert(make_df(spark, schema, rows))
    assert_rows_equal(dataset.read(), [("a", 5, 1), (None, 1, 3), ("b", 1, 4)])
    assert len({Path(file).parent for file in dataset.read().inputFiles()}) == 1


def test_stage_writes_to_checkpoint_folder(spark):
    staged_df = stage(spark.range(3), "numbers")
    assert_rows_equal(staged_df, [(0,), (1,), (2,)])
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in file
        for file in staged_df.inputFiles()
    )


def test_cluster_requires_configured_checkpoint_folder():
    def make_stub_session(master, config):
        return SimpleNamespace(
            conf=config,
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert (
        get_checkpoint_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert get_checkpoint_folder(make_stub_session("local[2]", {}))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_folder(make_stub_session(master, {}))
