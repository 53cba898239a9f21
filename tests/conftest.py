"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the environment
variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from aquaflow.session import OUTPUT_DIR_CONF, build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01, sf0.1 and odd", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="aquaflow-test-")
    session = build_session(
        "local[8]", app_name="aquaflow-tests", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               OUTPUT_DIR_CONF: os.path.join(scratch, "tables"),
               "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
