"""SparkSession factory with the configuration the jobs were tuned with. These settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

PLANNER_CONFIG = {
    # Recording a Python call site for every column expression slows the planning of every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A flow generates more classes than the default codegen cache holds (100), forcing recompilation on every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds its own classes, so streaming queries can share one class loader and reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "barflow",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session on the master set by spark-submit, or in local mode if `local_cores` is given."""
    builder = SparkSession.builder.appName(app_name).config(map=PLANNER_CONFIG)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map={
                "spark.ui.enabled": "false",
                "spark.ui.showConsoleProgress": "false",
                "spark.sql.shuffle.partitions": str(local_cores),
                # Small shuffles often feed expensive stages such as scoring, so they should still use every core.
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
                # On a local disk, listing directories on the driver is faster than launching a parallel listing job.
                "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            }
        )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    if local_cores:
        # Disable the .crc files that Hadoop writes on the local file system. Parquet pages have their own checksums.
        spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
            spark._jsc.hadoopConfiguration()
        ).setWriteChecksum(False)
    return spark
