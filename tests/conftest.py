"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets (and ``odd``, a
small set with nulls, repeated rows and repeated keys) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gaugeflow-tests-")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="gaugeflow-run-")
