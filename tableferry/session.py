"""Build Spark sessions tuned for migration jobs.

The library works with any session: results do not depend on the time zone or on these settings.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Catch-up runs repeat the same plans, which overflow the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; leave ``master`` unset to inherit it from ``spark-submit``."""
    builder = SparkSession.builder.appName("tableferry")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def without_automatic_broadcasts(spark: SparkSession) -> SparkSession:
    """Clone the session with automatic broadcast joins disabled. Broadcast hints still apply.

    Spark decides on each broadcast independently, so a job with many joins between similarly sized
    tables would repeatedly send the same tables through the driver.
    """
    # newSession() would drop settings applied after startup, and some of them cannot be reapplied.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for conf_prefix in ("spark.sql", "spark.sql.adaptive"):
        session.conf.set(f"{conf_prefix}.autoBroadcastJoinThreshold", "-1")
    return session
