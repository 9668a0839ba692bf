"""Spark session setup for the CLI and tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These defaults apply unless overridden by the cluster or the caller.
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parsing and windowing are costly per compressed byte, so small inputs get smaller partitions.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The default, INT96, has no statistics, which prevents row group pruning on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def get_session(
    app_name: str = "airshed", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, resources and metastore are left to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONFIG, **(config or {})}
    )
    spark = builder.getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_CONFIG.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
