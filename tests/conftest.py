"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from adpulse.session import DEFAULT_CONF


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = SparkSession.builder.master("local[8]").appName("adpulse-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "8").config("spark.checkpoint.dir", scratch + "/checkpoints")
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path
