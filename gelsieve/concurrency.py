"""Submit independent Spark actions concurrently, as MLlib's CrossValidator does."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from statistics import median_low
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run the actions, at most ``max_workers`` at a time, and return their results in order.

    Each action inherits the caller's scratch scope, job group and tags, so cancellation propagates
    from the caller. When an error is raised, pending actions are cancelled.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    pool = ThreadPoolExecutor(max_workers=max_workers or max(1, len(targets)))
    try:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def storage_bytes(spark: SparkSession) -> int:
    """Return the total on-heap storage memory across all executors, in bytes.

    Assumes equally sized executors. Outside local mode, Spark lists the driver as an extra entry.
    """
    executor_infos = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    sizes = [info.totalOnHeapStorageMemory() for info in executor_infos]
    return median_low(sizes or [0]) * max(1, len(sizes) - 1)


class CapacityLimiter:
    """Track the total size of running actions and block new ones until capacity is available."""

    def __init__(self) -> None:
        self._size = 0
        self._changed = threading.Condition()

    @contextmanager
    def added(self, size: int, limit: int) -> Iterator[None]:
        """Block until usage is at most ``limit``, then reserve ``size`` until the context exits."""
        with self._changed:
            self._changed.wait_for(lambda: self._size <= limit)
            self._size += size
        try:
            yield
        finally:
            with self._changed:
                self._size -= size
                self._changed.notify_all()
