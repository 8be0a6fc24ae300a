"""Shared fixtures: one local Spark session and helpers to build small raw deliveries."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from claimlens.schema import RAW_NAMES


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("claimlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="claimlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def text_delivery(spark, rows: list[dict], columns=RAW_NAMES):
    """A text delivery with the given column names; unspecified cells are null."""
    data = [tuple(None if r.get(c) is None else str(r.get(c)) for c in columns) for r in rows]
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.createDataFrame(data, schema)
