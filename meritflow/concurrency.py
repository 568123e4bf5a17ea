"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from itertools import chain, islice
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently and return their results in submission order.

    Overlapping actions keeps the cluster busy while straggler tasks finish. All actions run to
    completion before the first failure is raised. They inherit the caller's job group, so
    cancelling the caller also cancels them.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def for_each(
    spark: SparkSession, action: Callable[[object], object], items: Iterable
) -> None:
    """Apply ``action`` to each item with bounded concurrency, consuming ``items`` lazily."""
    items = iter(items)
    prefetched = list(islice(items, MAX_THREADS))
    pending = chain(prefetched, items)
    lock = Lock()
    sentinel = object()

    def get_next_item() -> object:
        with lock:
            return next(pending, sentinel)

    def run_worker() -> None:
        for item in iter(get_next_item, sentinel):
            action(item)

    run_concurrently(spark, *[run_worker] * len(prefetched))
