"""Spark session helpers and tuned defaults. Jobs produce the same results in any other session."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

CONCURRENT_JOBS = 4
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join over a sort-merge join when runtime partition sizes are within this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A feature table generates more classes than the default codegen cache holds, and batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM does not JIT-compile methods above this bytecode size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep streaming state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_size_limit(spark: SparkSession, name: str, default: int) -> int:
    """A size threshold that the session may override as ``spark.tickloom.<name>``."""
    return int(spark.conf.get(f"spark.tickloom.{name}", str(default)))


def get_shuffle_partitions(spark: SparkSession, per_core: int = 1) -> int:
    """Return the session's shuffle partition count, with a minimum of ``per_core`` partitions per core."""
    return max(
        per_core * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def broadcast_with_code(spark: SparkSession, value: Result) -> Broadcast[Result]:
    """Broadcast an object with cloudpickle; a plain broadcast only pickles its classes and functions by reference."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def freeze_worker_gc() -> None:
    """Exclude a Python worker's imported objects from the garbage collection that runs after each task.

    Scanning those objects takes longer than a short task and delays the worker's next task.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent actions in a thread pool to use cores that would otherwise be idle.

    Waits for all actions to finish, then returns their results or raises the first error in submission order.
    """
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(
        get_size_limit(spark, "concurrentJobs", max_workers)
    ) as pool:
        futures = [pool.submit(copy_context().run, action) for action in actions]
    return [future.result() for future in futures]
