"""Shared fixtures for the Spark session and source data folders."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from parcelspec.session import start_session
from parcelspec.storage.files import HadoopFileSystem
from tests.making import write_tables
from tests.messy import make_messy_tables
from tests.stopping import write_or_stop

OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(autouse=True)
def run_together(request, tmp_path_factory) -> None:
    """Run all of a module's tests marked `together` concurrently when the first one is set up.

    This saves time because small Spark jobs are mostly idle. Marked tests must not modify the session
    config or use function-scoped fixtures other than `tmp_path`.
    """
    if OUTCOME in request.node.stash or not request.node.get_closest_marker("together"):
        return

    def resolve_argument(test: pytest.Function, name: str) -> object:
        if hasattr(test, "callspec") and name in test.callspec.params:
            return test.callspec.params[name]
        return (
            tmp_path_factory.mktemp("test")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    with ThreadPoolExecutor(8) as pool:
        for test in request.session.items:
            if test.parent is request.node.parent and test.get_closest_marker(
                "together"
            ):
                kwargs = {
                    name: resolve_argument(test, name)
                    for name in signature(test.function).parameters
                }
                test.stash[OUTCOME] = pool.submit(test.function, **kwargs)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report the result of a test already executed by `run_together` instead of rerunning it."""
    if OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME].result()
    return True


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    config = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Disable the C2 JIT compiler, which costs more time than it saves on tables this small.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = start_session("parcelspec tests", config)
    session.sparkContext.setLogLevel("ERROR")
    with patch.object(HadoopFileSystem, "write_text", write_or_stop):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_rows() -> dict[str, list[tuple]]:
    return make_messy_tables(seed=1)


@pytest.fixture(scope="session")
def messy(messy_rows, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_rows)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
