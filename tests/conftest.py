"""Shared Spark session for the tests (local mode, small shuffles)."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[4]")
        .appName("bizdir-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bizdir-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the stored tables at sf0.001, sf0.01 and sf0.1."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return folder


@pytest.fixture
def folder(spark, tmp_path):
    """The small page store without any state tables."""
    from small_pages import FIRST, PAGE, SETTINGS

    settings = [("north", "North", "/north", 1, True, 1, 100), ("south", "South", "/south", 2, False, 1, 100)]
    spark.createDataFrame(settings, SETTINGS).write.parquet(f"{tmp_path}/province_settings.parquet")
    spark.createDataFrame(FIRST, PAGE).write.parquet(f"{tmp_path}/crawl_pages.parquet")
    return str(tmp_path)
