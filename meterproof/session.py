"""SparkSession builder and default configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode the tables are small, so task startup and code generation dominate the runtime.
LOCAL_MODE_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.buffer.pageSize": "4m",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Job results do not depend on this configuration."""
    builder = SparkSession.builder.appName("meterproof").config(map=DEFAULT_CONF)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_MODE_CONF if is_local(master) else {}
        )
    return builder.config(map=dict(conf or {})).getOrCreate()


def is_local(master: str) -> bool:
    return master == "local" or master.startswith("local[")
