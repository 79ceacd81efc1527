"""Spark session setup and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE coalesce small cached results, which would otherwise run a task per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Capturing an expression's Python call site takes more JVM calls than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Generated code for wide projections can exceed the JIT method size limit, so split it up.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs rerun the same wide plans, which overflows the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # A task holds up to five sorts, and each allocates a full page (up to 64 MB by default).
    "spark.buffer.pageSize": "4m",
    # Streaming state is never evicted, so keep it on disk and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# In local mode, tasks run in the driver JVM launched here, so tune it for throughput.
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
}
MAX_CONCURRENT_ACTIONS = 8


def get_spark_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("spinweave")
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to use cores that would otherwise be idle.

    Results are returned in argument order. Each action inherits the caller's job group and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
