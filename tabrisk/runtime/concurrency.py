"""Utilities for submitting independent Spark jobs concurrently."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

PARALLELISM_SETTING = "spark.tabrisk.parallelism"
DEFAULT_PARALLELISM = 12

_CANCEL_INTERVAL_SECONDS = 0.05


def run_together(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run ``steps`` in a thread pool and return their results in input order.

    An iterative fit leaves the cluster idle between iterations; another fold's fit can use that
    time. Steps inherit the caller's job group. A failure or an interrupt cancels all steps.
    """
    sc = spark.sparkContext
    job_tag = f"tabrisk-{uuid.uuid4().hex}"

    def run_with_tag(step: Callable[[], T]) -> T:
        sc.addJobTag(job_tag)
        return step()

    max_workers = int(spark.conf.get(PARALLELISM_SETTING, str(DEFAULT_PARALLELISM)))
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), step)
            for step in steps
        ]
        try:
            for future in as_completed(futures):
                future.result()
        except BaseException:
            started_futures = [future for future in futures if not future.cancel()]
            while wait(started_futures, _CANCEL_INTERVAL_SECONDS).not_done:
                sc.cancelJobsWithTag(job_tag)
            raise
    return [future.result() for future in futures]


def once(step: Callable[..., T]) -> Callable[..., T]:
    """Memoize ``step`` across threads so it runs lazily, once per distinct set of arguments."""
    cache, locks = {}, {}

    def memoized(*args) -> T:
        with locks.setdefault(args, threading.Lock()):
            if args not in cache:
                cache[args] = step(*args)
        return cache[args]

    return memoized


class WeightedSemaphore:
    """A semaphore that limits concurrent steps and lets a large step acquire several permits."""

    def __init__(self, count: int):
        self._count = count
        self._free = count
        self._changed = threading.Condition()

    @contextmanager
    def taking(self, share: float) -> Iterator[None]:
        """Acquire a fraction of the permits (at least one, at most all), blocking if necessary."""
        permits = min(max(round(share * self._count), 1), self._count)
        with self._changed:
            self._changed.wait_for(lambda: self._free >= permits)
            self._free -= permits
        try:
            yield
        finally:
            with self._changed:
                self._free += permits
                self._changed.notify_all()
