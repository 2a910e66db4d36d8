from __future__ import annotations

import os

import pytest

from obsforge.session import build_session

# On tables this small, the JVM's optimising JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    """Create the shared SparkSession. Its time zone observes DST, which must not affect results."""
    session = build_session(
        "obsforge tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the directory of generated input tables."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return f"{data_dir}/sf0.01"


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to exercise the code paths for large tables."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(key)
    spark.conf.set(key, -1)
    yield
    spark.conf.set(key, original_threshold)
