"""Shared fixtures: one local Spark session and the input folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from compare import as_bag, assert_same_bag, duck, norm_value, sql_rows

__all__ = ["as_bag", "assert_same_bag", "duck", "norm_value", "sql_rows"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="reelhouse-test-")
    session = (SparkSession.builder.master("local[4]")
               .appName("reelhouse-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def base_dir(request, data_root) -> str:
    return os.path.join(data_root, request.param)
