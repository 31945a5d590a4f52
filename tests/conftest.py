"""Shared fixtures: a session-scoped SparkSession and isolated storage for each test."""

import os
from contextlib import contextmanager

import pytest

from tests.awkward_data import write_edge_case_tables
from tripledger.operators import joins
from tripledger.session import create_session
from tripledger.sources.landing import LandingZone
from tripledger.sources.tables import Table
from tripledger.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, which must not affect wall-clock timestamps."""
    session = create_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR doesn't name the sample data"
    )


@pytest.fixture(scope="session")
def small_data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def large_data(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """Write a synthetic dataset consisting mostly of edge cases and return its directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "data" / "landing folder"))


@pytest.fixture(params=["broadcast", "shuffle"])
def any_join(request, monkeypatch):
    """Run a test twice: once with broadcast joins, and once as if lookup tables exceeded the broadcast threshold."""
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that simulates a crash between writing and publishing the given table's new files."""
    original_publish = Table._publish

    @contextmanager
    def inject_commit_failure(table_name):
        def publish_or_fail(table, *args):
            if table.path.endswith(f"/{table_name}") and (
                table.exists or table.unused_folders()
            ):
                raise InterruptedError(table_name)
            original_publish(table, *args)

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_publish", publish_or_fail)
            yield

    return inject_commit_failure
