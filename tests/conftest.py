"""Shared fixtures: a local Spark session with a private storage folder and
the test-data folders named by ``TEST_DATA_DIR``."""

from __future__ import annotations

import tempfile

import pytest

from support import data_dir
from tidewater.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("tidewater-tests", cores="*", partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tidewater-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


