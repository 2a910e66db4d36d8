"""Spark session setup with tuned defaults. These settings do not affect query results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and codegen for wide rows exceeds this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Readings compress so well that 1 MB of Parquet justifies its own task.
    "spark.sql.files.openCostInBytes": "1m",
    # A year of hourly weather is a single 300 kB value, so the default 4096-row batch is too large.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults for any settings not already configured on the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "obsforge",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. SQL settings passed here or to spark-submit override defaults."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll({**STARTUP_DEFAULTS, **(settings or {})}.items())
    )
    if master:
        conf.setMaster(master)
    return apply_runtime_defaults(SparkSession.builder.config(conf=conf).getOrCreate())
