"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The library gives the same results on any other session."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=DEFAULT_SPARK_CONF | dict(conf or {})).getOrCreate()
