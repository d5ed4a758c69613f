"""Run independent Spark jobs concurrently, inheriting the caller's job group and tags."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

_MAX_THREADS = 16


def map_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to independent items in a thread pool, so their Spark jobs keep the cluster utilised.

    All calls run to completion. If any failed, the first exception in input order is then raised.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *tasks: Callable[[], object]) -> list:
    """Run independent tasks concurrently and return their results in input order."""
    return map_concurrently(spark, lambda task: task(), tasks)
