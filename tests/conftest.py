"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the environment
variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="wardlake-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    from wardlake.session import build_session, checkpoint_root

    session = build_session(
        app_name="wardlake-tests", master="local[4]", shuffle_partitions=4,
        extra={
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session, fallback=f"{scratch}/checkpoints")
    yield session
