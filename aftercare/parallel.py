"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def parallel_map(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> dict[Item, Result]:
    """Run one job per item concurrently and return the results keyed by item.

    Small jobs can use capacity that large ones leave idle. Jobs inherit the caller's job group, so
    cancelling the caller cancels them. A failure is raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run distinct jobs concurrently with :func:`parallel_map` and return their results in order."""
    return list(parallel_map(spark, lambda job: job(), jobs).values())
