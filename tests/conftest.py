"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from phreatic.session import build_session
from tests.odd_network import write_edge_case_network


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.hadoop.fs.viewfs.mounttable.store.link./tests": tmp_path_factory.getbasetemp().as_uri(),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to a dataset of about 50 wells and 10 weather stations."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset of edge cases and return its path."""
    return write_edge_case_network(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module", params=["odd_dir", "data_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over both datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["mounted", "on a store"])
def address(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[Path], str]:
    """Return a function that formats a temporary folder as a local path or a ViewFS URI, depending on the parameter.

    The URI resolves only with the session's Hadoop configuration.
    """
    if request.param == "mounted":
        return str
    return (
        lambda folder: f"viewfs://store/tests/{folder.relative_to(tmp_path_factory.getbasetemp())}"
    )
