"""File system operations not covered by Spark's readers and writers. Does not read or write table data."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import SparkSession


class File(NamedTuple):
    path: str
    size: int
    modified_ms: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def escape_glob(path: str) -> str:
    """Escape wildcard characters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `root`, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def find(self, folder: str, pattern: str) -> list[File]:
        """List the glob matches under `folder`, sorted by path. A missing folder has no matches."""
        statuses = (
            self._system.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
            or []
        )
        return sorted(
            File(f.getPath().toString(), f.getLen(), f.getModificationTime())
            for f in statuses
        )

    def qualified(self, path: str) -> str:
        """Return the path with its scheme and authority, so it resolves identically on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a folder that is deleted when the application exits. Fails if it already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._system.deleteOnExit(self._path(path))

    def move(self, path: str, target: str) -> None:
        """Rename a file. Fails if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(path), self._path(target)):
            raise OSError(f"could not move {path} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file. Fails if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
