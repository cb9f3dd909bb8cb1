"""SparkSession builder with the default configuration tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches and date sets are small, so delay the fallback to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Enlarge the codegen cache: jobs run many small plans, and streams repeat the same ones.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "funnelmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts are left to the caller."""
    options = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
