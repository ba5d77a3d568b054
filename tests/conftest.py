"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rxscreen.runtime import session_settings
from rxscreen.session import build_session
from tests.awkward_data import write_edge_case_copy
from tests.builders import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC zone to catch jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Honolulu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large-table query plans by disabling auto-broadcast and partition coalescing."""
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(small_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_copy(Path(small_data), output_dir)
    return str(output_dir)


def _get_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
