"""Helpers for creating a Spark session and temporarily changing its configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.app.name": "logweir",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep the last value when a JSON log line has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # A single micro-batch can generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column makes plans many times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_CONFIG = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
    # Use small partitions so that even a few megabytes of input use all cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Listing local files on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # Share compiled code across query planning, tasks and streams.
    "spark.sql.artifact.isolation.enabled": "false",
    # On a local filesystem, the default manager spawns a process for every file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; master and sizing come from spark-submit."""
    conf = SparkConf().setAll(list({**_DEFAULT_CONFIG, **(overrides or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def local_session(
    cores: int, memory: str = "8g", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session sized for a single machine."""
    resource_config = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**_LOCAL_CONFIG, **resource_config, **(overrides or {})})


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL config values, skipping keys that are already explicitly set."""
    applied_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
