"""Shared pytest fixtures for the SparkSession and test data folders."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from carelake.session import apply_defaults, session_builder
from tests.awkward import make_edge_case_tables
from tests.helpers import get_physical_plan, write_landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.buffer.pageSize", "2m")
        # Prevent long temporary paths from being truncated in query plans.
        .config("spark.sql.maxMetadataStringLength", "2000")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Marquesas")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    apply_defaults(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return a landing folder of realistic data with about 1,300 accounts."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a landing folder with many ties, nulls, duplicates, orphans and boundary values."""
    return write_landing(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=7)
    )


@pytest.fixture
def landing(tmp_path):
    """Return a factory that writes a landing folder from dict rows; omitted tables are empty."""
    return lambda **tables: write_landing(tmp_path / "landing", **tables)


@pytest.fixture
def output(tmp_path):
    """Return an unused output path for a job."""
    return str(tmp_path / "output")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every write in the test, including intermediate writes."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans
