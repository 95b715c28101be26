"""SparkSession tuned for the warehouse. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs share most of their stages; the default codegen cache evicts their code too early.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Monthly counts are small in bytes but still benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    # For the partitions of one fact table write, listing on the driver is faster than a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # NumPy kernels allocate and free large arrays, and huge page allocation is slow on VMs.
    "spark.executorEnv.NUMPY_MADVISE_HUGEPAGE": "0",
    # Recording the Python call site of each expression is slower than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("isobeat").config(
        map={**SPARK_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
