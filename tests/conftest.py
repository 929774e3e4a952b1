"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the ``TEST_DATA_DIR``
environment variable; there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    """The smallest scale of the test tables."""
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys (next to the scales)."""
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the scales")
    return path


@pytest.fixture(scope="session")
def scratch() -> str:
    """A fresh folder for this test session's outputs."""
    return tempfile.mkdtemp(prefix="fieldform-tests-")


@pytest.fixture(scope="session")
def spark(scratch) -> SparkSession:
    session = (SparkSession.builder.master("local[*]").appName("fieldform-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "4g")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("fieldform.output.dir", f"{scratch}/outputs")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
