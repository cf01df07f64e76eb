"""Shared pytest fixtures for the Spark session and source datasets."""

import os
from pathlib import Path

import pytest

from assayer.session import build_session
from assayer.sources.schemas import TABLE_SCHEMAS
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import read_rows, session_settings, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC zone to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_slices(spark):
    """Simulate large inputs by using multiple partitions and Arrow batches and disabling automatic broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def small():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, small, tmp_path_factory):
    """Return a source folder containing the small dataset with edge-case rows appended to each table."""
    tables = {
        name: read_rows(small, name) + EDGE_CASE_ROWS[name] for name in TABLE_SCHEMAS
    }
    return write_source(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture(params=["medium", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)
