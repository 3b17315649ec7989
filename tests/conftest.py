"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from caremap.session import build_session

import compare


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="caremap-tests-")
    session = build_session(master="local[*]", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoint"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="caremap-tests-out-")


@pytest.fixture(scope="session")
def duck():
    """DuckDB connections over the raw tables of a folder, made once each."""
    cons = {}

    def get(name: str):
        if name not in cons:
            cons[name] = compare.duck_connection(data_dir(name))
        return cons[name]
    return get
