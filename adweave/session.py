"""Spark session setup for running jobs locally."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def create_local_session(
    cores: int = 8, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local UTC session sized for `cores`, with `extra_conf` applied over the defaults.

    Jobs do not depend on these settings. On a cluster, use the session configured by `spark-submit`.
    """
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        # Report rows compress well, so even one megabyte is worth splitting across several tasks.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # Listing a few hundred local directories on the driver is faster than scheduling a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # A refresh runs more distinct stages than the default codegen cache can hold.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Capturing each expression's Python call site takes longer than building the expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("adweave")
    return builder.config(map={**defaults, **(extra_conf or {})}).getOrCreate()
