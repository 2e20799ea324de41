"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, keys: Iterable[Key], job: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Run ``job`` for each key in a thread pool, so small tables don't queue behind a large one.

    Jobs inherit the caller's job group and scheduler pool. If one fails, the others run to
    completion and the first error in key order is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job), key) for key in keys
        }
    return {key: future.result() for key, future in futures.items()}
