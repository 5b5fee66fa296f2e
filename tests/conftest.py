"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from glucolake.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving to expose any accidental conversion of device times.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    session = build_session(4, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of tables with about a hundred subjects."""
    return _tables_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of tables with about ten subjects."""
    return _tables_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small tables in which nearly every row is an edge case, and return their directory."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


def _tables_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)
