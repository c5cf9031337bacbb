"""SparkSession builder and default configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings affect results; the jobs also run in an externally created session.
SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark clean up checkpoints from completed iterations.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Write cost depends on the number of date partitions, not their size, so limit coalescing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    # Listing a few months of date partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # One run overflows the default codegen cache, so every batch would recompile its classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # No job adds its own JARs, so streaming queries can share the session's compiled classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "paytally", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SPARK_CONF, **(extra_conf or {})}
    )
    return builder.getOrCreate()
