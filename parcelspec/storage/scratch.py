"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from parcelspec.session import run_concurrently
from parcelspec.storage.files import HadoopFileSystem, escape_glob


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


@cache
def _get_session_folder(spark: SparkSession, shared: str) -> str:
    """Get or create this session's subfolder of `shared`. Only the subfolder is deleted on application exit."""
    folder = f"{shared}/parcelspec-{uuid.uuid4().hex}"
    HadoopFileSystem(spark, folder).make_temporary_folder(folder)
    return folder


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    return f"{_get_session_folder(spark, get_checkpoint_folder(spark))}/{label}-{uuid.uuid4().hex[:12]}"


def stage(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Eagerly materialize a DataFrame as Parquet on shared storage and read it back.

    Use this for results reused by several branches of a plan, or to truncate lineage in loops. Unlike
    a cache, the result survives executor loss, and each reader scans only the columns it needs.
    `options` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, label)
    rows.write.options(**options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(escape_glob(folder))


def stage_all(**tables: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently, using each keyword as the label."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, (partial(stage, df, label) for label, df in tables.items())
    )
