"""Build a SparkSession tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # A feature plan generates more classes than the default codegen cache holds, and evicted
    # classes must be recompiled and go through JIT warm-up again.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods larger than this, so Spark should avoid generating them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Spark regenerates the full plan description after every stage; simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
    # Clean up checkpoints that are no longer referenced, which long-running streams need.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
