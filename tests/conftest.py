"""Shared fixtures: one local Spark session and the folders of input tables.

The folder holding the sample scales comes from the TEST_DATA_DIR environment
variable; it has sf0.001, sf0.01 and sf0.1 beside each other.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from creasework.session import WAREHOUSE_CONF, build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="creasework-test-")
    session = build_session("local[4]", 4, app_name="creasework-tests",
                            extra={WAREHOUSE_CONF: scratch})
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return scale("sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    return scale("sf0.001")
