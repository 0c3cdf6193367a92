"""Builds a SparkSession with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily run or one micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_COMMON_CONF = {
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_LOCAL_CONF = {
    # Listing date partitions on a local disk is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

_CLUSTER_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Running aggregates never expire, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. SQL settings passed here or via ``spark-submit`` take precedence.

    The jobs never modify the configuration, so they also run in a caller-provided session.
    """
    builder = SparkSession.builder.appName("vacancymill").config(map=_STARTUP_CONF)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()

    cores = str(spark.sparkContext.defaultParallelism)
    local_conf = _LOCAL_CONF | {"spark.sql.shuffle.partitions": cores}
    existing_conf = spark.conf.getAll
    for name, value in (
        _COMMON_CONF | (local_conf if is_local(spark) else _CLUSTER_CONF)
    ).items():
        if name not in existing_conf:
            spark.conf.set(name, value)
    return spark
