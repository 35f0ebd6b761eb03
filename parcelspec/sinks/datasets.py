"""Versioned datasets with atomic, idempotent writes.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode duplicates
rows on a retry. Here every write goes to a new folder and becomes visible once it has a commit marker::

    <dataset>/<part>/v000002-1f3a9c0e/part-00000-....parquet
    <dataset>/<part>/v000002-1f3a9c0e/_COMMITTED

A dataset consists of the latest committed version of each part. An overwrite adds a version of a part;
an append adds a part. Nothing is ever deleted; `list_superseded_versions` lists what can be expired.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from parcelspec.operators.ranking import first_per_key
from parcelspec.session import run_concurrently
from parcelspec.storage.files import File, HadoopFileSystem, escape_glob

log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"
DEFAULT_PART = "current"

# RFC 4180: quotes are doubled and whitespace is preserved. Null is an empty field; an empty string is "".
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _parent_path(path: str) -> str:
    return path.rpartition("/")[0]


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


class Dataset:
    """A versioned Parquet dataset with an explicit schema. Each part supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = HadoopFileSystem(spark, path)

    def parts(self) -> dict[str, str]:
        """Map each committed part's name, in order, to the path of its latest version."""
        versions = [
            _parent_path(marker.path)
            for marker in self._files.find(self.path, f"*/v*/{COMMIT_MARKER}")
        ]
        return {_basename(_parent_path(version)): version for version in versions}

    def has(self, part: str) -> bool:
        return bool(self._markers(part))

    def last_part(self, pattern: str) -> str | None:
        """Return the last committed part whose name matches a glob pattern, or None."""
        return next(
            (
                part.name
                for part in reversed(self._files.find(self.path, pattern))
                if self.has(part.name)
            ),
            None,
        )

    def version_of(self, part: str) -> str:
        """Return the path of a part's latest committed version without listing other parts."""
        if markers := self._markers(part):
            return _parent_path(markers[-1].path)
        raise FileNotFoundError(f"{self.path} has no finished part {part}")

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of the given parts (all by default). Later writes don't affect the result."""
        versions = (
            self.parts().values() if parts is None else map(self.version_of, parts)
        )
        return self._rows([escape_glob(version) for version in versions])

    def overwrite(self, df: DataFrame, part: str = DEFAULT_PART) -> None:
        """Atomically overwrite a part. Readers see the previous version until the new one is committed."""
        with self._new_version(part) as folder:
            self._save(df.selectExpr(*self.schema.names).to(self.schema), folder)

    def append_once(self, df: DataFrame, part: str = DEFAULT_PART) -> None:
        """Append a part unless one with the same name is already committed."""
        if not self.has(part):
            self.overwrite(df, part)

    def clear(self, part: str = DEFAULT_PART) -> None:
        """Truncate a part by committing an empty version."""
        with self._new_version(part) as folder:
            self._files.make_folder(folder)

    def _markers(self, part: str) -> list[File]:
        return self._files.find(f"{self.path}/{part}", f"v*/{COMMIT_MARKER}")

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return (
                self.spark.range(0)
                .select(F.lit(None).cast(self.schema).alias("row"))
                .select("row.*")
            )
        return self._load(folders)

    @contextmanager
    def _new_version(self, part: str) -> Iterator[str]:
        existing_versions = self._files.find(f"{self.path}/{part}", "v[0-9]*-*")
        next_version = 1 + max(
            (int(version.name[1:].partition("-")[0]) for version in existing_versions),
            default=0,
        )
        folder = f"{self.path}/{part}/v{next_version:06d}-{uuid.uuid4().hex[:8]}"
        yield folder
        self._files.write_text(f"{folder}/{COMMIT_MARKER}", "")
        log.info("stored %s", folder)

    def _save(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _load(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)


class CsvDataset(Dataset):
    """A dataset of CSV files with headers that round-trips strings losslessly.

    Values may contain line breaks, so the files are not splittable. Each file is therefore capped at
    `rows_per_file` rows, which bounds the size of a read task regardless of the input partitioning.
    If `file_stem` is set, each partition is written as one file instead: `<stem>_1.csv`, `<stem>_2.csv`, ...
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_stem: str | None = None,
        rows_per_file: int = 1_000_000,
    ) -> None:
        super().__init__(spark, path, schema)
        self.file_stem = file_stem
        self.rows_per_file = rows_per_file

    def header(self, part: str = DEFAULT_PART) -> list[str]:
        """Return the column names from the stored CSV header."""
        return self.spark.read.csv(escape_glob(self.parts()[part]), header=True).columns

    def _save(self, df: DataFrame, folder: str) -> None:
        writer = df.write.options(header=True, lineSep="\n", **CSV_DIALECT)
        if self.file_stem is None:
            writer.option("maxRecordsPerFile", self.rows_per_file).csv(folder)
            return
        writer.option("maxRecordsPerFile", 0).csv(folder)
        part_files = sorted(
            self._files.find(folder, "part-*"),
            key=lambda file: int(file.name.split("-")[1]),
        )
        rename_actions = (
            partial(
                self._files.move,
                file.path,
                f"{folder}/{self.file_stem}_{file_number}.csv",
            )
            for file_number, file in enumerate(part_files, start=1)
        )
        run_concurrently(self.spark, rename_actions)

    def _load(self, folders: list[str]) -> DataFrame:
        # The reader only distinguishes "" from an empty field when nullValue is a separate sentinel.
        reader = self.spark.read.schema(self.schema).options(
            nullValue=uuid.uuid4().hex, **CSV_DIALECT
        )
        return reader.csv(
            folders,
            header=True,
            enforceSchema=False,
            lineSep="\n",
            multiLine=True,
            mode="FAILFAST",
        )


class KeyedDataset:
    """A merge-on-read table with one row per key, where an upsert writes only the incoming rows.

    Each upsert is stored as a separate part. Reads deduplicate by key, keeping the first row ordered
    by `prefer`, then by latest revision. To keep reads cheap, the parts are compacted into one
    once `fold_after` of them have accumulated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        prefer: Sequence[Column] = (),
        fold_after: int = 16,
    ) -> None:
        self.path = path
        self.key = key
        self.prefer = prefer
        self.fold_after = fold_after
        self._stored = Dataset(
            spark, path, StructType([*schema, StructField("revision", IntegerType())])
        )

    def exists(self) -> bool:
        return bool(self._live_parts())

    def read(self) -> DataFrame:
        return self._winners(self._stored.read(self._live_parts())).drop("revision")

    def upsert(self, df: DataFrame) -> None:
        """Idempotently upsert `df`, which must have at most one row per key."""
        live_parts = self._live_parts()
        revision = int(live_parts[-1].partition("-")[0]) + 1 if live_parts else 1
        df = df.withColumn("revision", F.lit(revision)).select(
            *self._stored.schema.names
        )
        if len(live_parts) < self.fold_after:
            self._stored.overwrite(df, f"{revision:09d}-changes")
            return
        compacted = self._winners(self._stored.read(live_parts).unionByName(df))
        self._stored.overwrite(compacted, f"{revision:09d}-folded")
        for part in live_parts:
            self._stored.clear(part)

    def _live_parts(self) -> list[str]:
        """Return the latest compacted part and subsequent change parts, without listing older parts' versions."""
        base_parts = (
            [compacted_part]
            if (compacted_part := self._stored.last_part("*-folded"))
            else []
        )
        revisions = count(
            int(compacted_part.partition("-")[0]) + 1 if compacted_part else 1
        )
        return [
            *base_parts,
            *takewhile(
                self._stored.has, (f"{revision:09d}-changes" for revision in revisions)
            ),
        ]

    def _winners(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.key, [*self.prefer, F.desc("revision")])


def list_superseded_versions(spark: SparkSession, output: str) -> list[str]:
    """The version folders of an output folder's datasets that a newer finished version has replaced."""
    fs = HadoopFileSystem(spark, output)
    committed_versions = [
        _parent_path(marker.path)
        for marker in fs.find(output, f"*/*/v*/{COMMIT_MARKER}")
    ]
    latest_by_part = {_parent_path(version): version for version in committed_versions}
    versions = [version.path for version in fs.find(output, "*/*/v[0-9]*-*")]
    return [
        version
        for version in versions
        if version < latest_by_part.get(_parent_path(version), "")
    ]
