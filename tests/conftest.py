"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from quotemill import settings
from quotemill.session import build_session, derived_session
from quotemill.sources.warehouse import Warehouse
from tests import awkward
from tests.building import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session with a DST gap at 2024-03-10 02:00, to check that results do not depend on the time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def at_scale(spark):
    """Provide a session with thresholds low enough that a few rows exercise the large-table code paths."""
    return derived_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
            settings.HOT_KEY_ROWS.key: 13,
            settings.CHUNK_ROWS.key: 13,
            settings.TILE_WIDTH.key: 4,
            settings.TASK_EDGES.key: 3,
        },
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "the warehouse"))
