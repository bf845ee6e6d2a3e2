"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from streamtables.operators.slices import MIN_ROWS_SETTING
from streamtables.session import build_session, session_settings
from streamtables.streaming.tables import COMPACT_EVERY_SETTING
from tests.odd_rows import add_odd_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "streamtables tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[4,2]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "2",
            # Far from UTC, to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            # Low enough to trigger key slicing and compaction on the sample tables.
            MIN_ROWS_SETTING: "8",
            COMPACT_EVERY_SETTING: "2",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tiny_slices(spark):
    """Lower the threshold so that even keys with few rows are split into several slices."""
    with session_settings(spark, {MIN_ROWS_SETTING: "2"}):
        yield


@pytest.fixture(scope="session")
def sample_dir(tmp_path_factory) -> str:
    """Return a directory of the smallest sample tables with handwritten edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("sample")
    add_odd_rows(Path(os.environ["TEST_DATA_DIR"], "sf0.001"), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return a directory of tables large enough to evaluate estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
