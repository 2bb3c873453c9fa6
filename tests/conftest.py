"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from curbcount.session import build_session, changed_settings
from tests.awkward import make_edge_case_tables
from tests.rows import TABLE_SCHEMAS, append_input_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Write each edge-case table as two files and return the data directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    tables = make_edge_case_tables()
    for offset in (0, 1):
        append_input_files(
            data_dir, **{name: rows[offset::2] for name, rows in tables.items()}
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return append_input_files(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
    )


@pytest.fixture(params=["sample_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark settings for the current test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def spread_out(settings):
    """Disable partition coalescing and auto-broadcast joins so small data runs like large data."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def on_cluster(spark, monkeypatch):
    """Patch in a cluster master URL so the session's ``file:`` directory acts as a shared mount."""
    monkeypatch.setattr(spark.sparkContext, "master", "spark://head:7077")
