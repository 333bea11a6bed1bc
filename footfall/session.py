"""Spark session setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder that leaves the master and resource settings to the cluster configuration."""
    # Recording the Python call site of every column operation doubles the time taken to build a parser's plan.
    return SparkSession.builder.appName(app_name).config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
