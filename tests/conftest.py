"""Shared fixtures: one local session and the folder of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 is named by TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from autotrail.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="autotrail-tests", shuffle_partitions=8,
                            **{"spark.driver.memory": "6g"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="autotrail-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return os.path.join(data_root, "sf0.01")
