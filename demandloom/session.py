"""Spark session setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    # Delete checkpoints from the shared folder once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job generates more than the 100 classes that the codegen cache holds by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder(app_name: str = "demandloom") -> SparkSession.Builder:
    """Return a builder with :data:`SESSION_DEFAULTS`, leaving master, memory and shuffle partitions to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)
