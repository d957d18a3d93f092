"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tagloom.operators import joins, monotonic, timeline
from tagloom.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Test workloads are too short-lived to benefit from the JVM's C2 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so use one with daylight saving time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tagloom tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample data at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    """Write small edge-case tables with ties, duplicates, boundary values and type mismatches."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)
    )


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower the hot-key thresholds so that small inputs exercise the skew-handling code paths."""
    monkeypatch.setattr(timeline, "MIN_SLICE_ROWS", 5)
    monkeypatch.setattr(monotonic, "MAX_WALKED_ROWS", 20)
    monkeypatch.setattr(joins, "PAIRS_PER_SALT", 10)
