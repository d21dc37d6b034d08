"""Shared SparkSession and input table fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import write_tables
from wickline.session import build_session
from wickline.settings import BROADCAST_BYTES, CHUNK_MINUTES, ROWS_PER_SALT


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("wickline tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_spark(spark) -> SparkSession:
    """Return a stress-test session with chunks shorter than windows, broadcasting disabled and non-default settings."""
    session = spark.newSession()
    for key, value in {
        CHUNK_MINUTES.key: 23,
        BROADCAST_BYTES.key: -1,
        ROWS_PER_SALT.key: 5,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.ansi.enabled": False,
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
        "spark.sql.optimizer.windowGroupLimitThreshold": 100,
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """Write small edge-case versions of all input tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd-tables"))


@pytest.fixture(params=["sample", "odd"])
def tables(
    request, spark, awkward_spark, data_dir, odd_tables
) -> tuple[SparkSession, str]:
    """Return query arguments: the default session with sample tables, or the stress-test session with edge-case tables."""
    return (
        (spark, str(data_dir / "sf0.01"))
        if request.param == "sample"
        else (awkward_spark, odd_tables)
    )
