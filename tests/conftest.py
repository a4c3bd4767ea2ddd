"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from aidledger.session import build_session, ensure_checkpoint_dir


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", app_name="aidledger-tests", shuffle_partitions=8,
        extra={"spark.driver.memory": "4g", "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session)
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for one test's own files."""
    return tempfile.mkdtemp(prefix="aidledger-test-")
