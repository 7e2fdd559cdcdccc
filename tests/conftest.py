"""Shared fixtures for the Spark session, test data, and an empty lake and warehouse."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import SparkSession

from quotelake.config import SESSION_OPTIONS
from quotelake.sources.lake import Lake
from quotelake.sources.warehouse import Warehouse
from tests import awkward_data

pytest.register_assert_rewrite("tests.compare")

# Tests run thousands of tiny jobs, for which the JVM's optimizing JIT compiler only adds overhead.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a time zone with DST. Results must not depend on the time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "catalog"))
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of a realistic sample snapshot."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small snapshot of edge cases and return its directory."""
    snapshot_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_snapshot(snapshot_dir)
    return str(snapshot_dir)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return an empty lake at a path that requires URI escaping."""
    return Lake(spark, str(tmp_path / "the lake"))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    """Create an in-memory Derby warehouse with its five tables empty."""
    db = Warehouse(
        spark, f"jdbc:derby:memory:w{uuid.uuid4().hex};create=true", connections=2
    )
    db.create_tables()
    return db
