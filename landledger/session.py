"""SparkSession factory with this library's default configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from landledger.functions import jvm

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site triples the time it takes to build a column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many small queries, dominated by code generation and plan description overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # By default, partition discovery on the fact table launches one task per period.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}


def start(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session and register geometry functions. ``options`` override defaults."""
    builder = SparkSession.builder.appName("landledger")
    spark = builder.config(map={**DEFAULTS, **(options or {})}).getOrCreate()
    jvm.register(spark)
    return spark
