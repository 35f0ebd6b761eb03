"""Fault injection helpers that crash a job at commit time."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from parcelspec.sinks.datasets import COMMIT_MARKER
from parcelspec.storage.files import HadoopFileSystem

_original_write_text = HadoopFileSystem.write_text

# Maps each commit marker path pattern to fail on to whether the marker is written before the failure.
_stops: dict[str, bool] = {}


def write_or_stop(files: HadoopFileSystem, path: str, text: str) -> None:
    """Write text, injecting any registered failure. Replaces `HadoopFileSystem.write_text` for the test session."""
    after_commit_flags = [
        after_commit
        for pattern, after_commit in list(_stops.items())
        if re.search(pattern, path)
    ]
    if all(after_commit_flags):
        _original_write_text(files, path, text)
    if after_commit_flags:
        raise OSError("stopped by the test")


@contextmanager
def stopped_at(
    folder: Path | str, part: str = "", after_commit: bool = False
) -> Iterator[None]:
    """Inject and expect a failure just before or after the job commits a part under `folder` with suffix `part`."""
    pattern = f"{re.escape(str(folder))}/.*{part}/v[^/]*/{COMMIT_MARKER}$"
    _stops[pattern] = after_commit
    try:
        with pytest.raises(Exception, match="stopped by the test"):
            yield
    finally:
        del _stops[pattern]
