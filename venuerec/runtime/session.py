"""SparkSession setup with recommended settings for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Duplicates can arrive arbitrarily late, so streaming state never expires. Keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every micro-batch runs the same plans, whose generated classes exceed the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site adds milliseconds per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every stage, even if it is never viewed.
    "spark.sql.ui.explainMode": "simple",
}


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session unchanged, or create one with the recommended settings and any overrides."""
    builder = SparkSession.builder.appName("venuerec").config(
        map=RECOMMENDED_SETTINGS | dict(overrides or {})
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()
