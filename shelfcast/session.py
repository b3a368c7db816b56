"""SparkSession builder and the default settings that the jobs expect."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Without concurrent writers, a task sorts all its rows by partition, even for two partitions.
    MAX_FILE_WRITERS_SETTING: "24",
    # Clean up checkpoints, which would otherwise accumulate with every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run generates several hundred classes; with the default of 100, each batch recompiles.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; the master and resources are configured by ``spark-submit``."""
    merged = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("shelfcast").config(map=merged).getOrCreate()
