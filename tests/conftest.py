"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from adfunnel.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        f"{scratch}/warehouse",
        "local[*]",
        app_name="adfunnel-tests",
        spark_sql_shuffle_partitions="8",
        spark_ui_showConsoleProgress="false",
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the scale folders")
    return path


@pytest.fixture
def scratch_root() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
