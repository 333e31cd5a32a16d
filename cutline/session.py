"""Build the Spark session used by the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-session class loaders force generated code to be recompiled for each session.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "cutline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Job results do not depend on them."""
    config = {**_SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
