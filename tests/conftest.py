"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cardlake.schemas import TABLE_SCHEMAS
from tests.builders import write_folder
from tests.odd_rows import build_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        # Retry failed tasks, as a cluster would.
        SparkSession.builder.master("local[6,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -Xmaxjitcodesize512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "3")
        # Results must not depend on the session time zone, so test with an unusual one.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(temp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large_session(spark, monkeypatch):
    """A session that simulates large tables by disabling broadcasts and lowering skew thresholds."""
    monkeypatch.setattr("cardlake.operators.joins.MAX_BROADCAST_BYTES", 0)
    settings = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Four weeks of sample data with 5,000 transactions."""
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Ten times the sample data, with enough fraud cases to evaluate a model reliably."""
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Small edge-case tables with hot keys, ties, nulls and malformed rows."""
    return write_folder(tmp_path_factory.mktemp("odd"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """A data directory in which every table is empty."""
    return write_folder(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, ())
    )
