"""SparkSession setup with the recommended settings for this library.

Results never depend on these settings, so any existing session works as well.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A job generates hundreds of classes, and a streaming query reuses them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Without per-session class loaders, streams share generated classes and compilation is faster.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("folioflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
