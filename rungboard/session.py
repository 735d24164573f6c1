"""Spark session setup and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Keep streaming state off the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Results never depend on these settings; they only help at scale.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **ROCKSDB_STATE_SETTINGS,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 12


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to `spark-submit`."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("rungboard").config(map=conf).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_settings(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Return a new session with the given config overrides, leaving the original unchanged."""
    new_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently so straggler tasks overlap with other work.

    Returns the results in input order. If an action fails, its error is raised after all finish.
    """
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        thread_targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]
