"""Spark session configuration tuned for these jobs, and helpers for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

MAX_CONCURRENT_ACTIONS = 8

SPARK_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A maintenance run generates far more classes than the default cache size of 100, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Streaming queries keep state for every key they have seen, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a call site for every Column makes building the maintenance plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create a new one. Omit `master` when using spark-submit."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("chatsteward").config(
        map=SPARK_SETTINGS | dict(extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one Spark action per item concurrently, so that small tables don't queue behind large ones.

    Results are returned in the order of `items`. The first failure is raised after all actions have finished.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_in_dependency_order(
    spark: SparkSession,
    action: Callable[[T], object],
    items: Sequence[T],
    depends_on: Callable[[T, T], bool],
) -> None:
    """Like `run_concurrently`, but start each item only after the earlier items it `depends_on` have finished."""

    def run_when_ready(item: T, upstream: list[Future]) -> None:
        for future in upstream:
            future.result()
        action(item)

    futures: list[Future] = []
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        for item in items:
            upstream = [
                future
                for other, future in zip(items, futures, strict=False)
                if depends_on(item, other)
            ]
            futures.append(
                pool.submit(
                    inheritable_thread_target(spark)(run_when_ready), item, upstream
                )
            )
    for future in futures:
        future.result()
