"""Fixtures shared by all tests."""

from __future__ import annotations

import logging
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_bank import make_edge_case_tables, make_null_tables
from tests.support import settings, treated_as_large, write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A time zone with daylight saving exposes any step that treats local transaction timestamps as instants.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force small tables through the execution paths used for large tables."""
    with treated_as_large(spark):
        yield


@pytest.fixture
def tiny_splits(spark):
    """Shrink input splits so that even small files are read by multiple tasks."""
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "512",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        yield


@pytest.fixture
def job_log(caplog):
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, "cardloom")
    return caplog


@pytest.fixture(params=["broadcast", "shuffled"])
def either_size(request):
    """Run a test twice: with the default settings and with its tables treated as large."""
    if request.param == "shuffled":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def small_bank() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_bank() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_bank(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def blank_bank(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("blank"), make_null_tables())


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory) -> str:
    tables = {
        name: table.slice(0, 0) for name, table in make_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)
