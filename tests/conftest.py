"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import tempfile

import pytest

from table_helpers import tables_dir
from tiffin.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tiffin-tests",
        master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tiffin-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return tables_dir("odd")
