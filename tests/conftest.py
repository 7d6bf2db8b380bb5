"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]")
        .appName("starmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="starmart-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
        "spark.checkpoint.dir", None
    ):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


@pytest.fixture()
def scratch():
    """A fresh folder for tables a test writes."""
    return tempfile.mkdtemp(prefix="starmart-test-")
