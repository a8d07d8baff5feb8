"""Spark session configuration and parallelism helpers."""

import contextlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

# None of these settings affect query results.
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even at the cost of an extra shuffle of partial aggregates.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile larger methods, so have Spark generate several small ones instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load compiles around a hundred stages; cache them for the next run or micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # List date partitions in a few tasks rather than one task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Clean up unreferenced checkpoints; long-running streams need this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression makes plans four times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_ROW_KEY = ("source_file", "sheet_row")


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to the launcher."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


@contextlib.contextmanager
def with_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(key, previous_value)


def repartition_small_scan(
    df: DataFrame, keys: Sequence[Column | str] = _ROW_KEY
) -> DataFrame:
    """Repartition `df` by `keys` before expensive parsing if it has fewer partitions than cores.

    Scans are split by compressed size, so a day's input can end up in one task. Streaming input
    and input that already has enough partitions are returned without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.select().rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
