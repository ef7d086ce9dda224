"""SparkSession setup with tuned defaults, plus helpers for partition sizing and concurrent actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These defaults do not affect results. Settings from spark-submit or the caller take precedence.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A saved page is about 20 KB, so the default batch of 4,096 rows would use 80 MB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A run generates more classes than the default codegen cache holds, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each task writes only a few partitions, so concurrent writers avoid a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Streaming state holds one row per event, so it must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The planner estimates sizes from compressed files, and the data is many times larger in memory.
_STORED_BYTES_PER_TASK = 4 * 1024 * 1024


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the spark-submit setting is used."""
    user_conf = SparkConf().setAll(list((overrides or {}).items()))
    if master:
        user_conf.setMaster(master)
    # Settings from spark-submit are only visible once the JVM gateway is initialised.
    SparkContext._ensure_initialized(conf=user_conf)
    conf = SparkConf().setAll(user_conf.getAll())
    for key, value in DEFAULT_SPARK_CONF.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate in bytes. For a file scan, this is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def partitions_for(df: DataFrame) -> int:
    """Return a partition count based on the DataFrame's estimated size, with at least one partition per core.

    The result is capped at the session's initial number of shuffle partitions.
    """
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _STORED_BYTES_PER_TASK,
    )
    adaptive_limit = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return min(
        target_partitions,
        int(adaptive_limit or spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Returns the results in input order. If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
