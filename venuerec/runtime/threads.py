"""Concurrent execution of a job's independent steps."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run the steps in a thread pool and return their results in submission order.

    Spark actions block the calling thread, so separate threads let a step use executors that another leaves idle.
    The threads inherit the caller's job group and scratch scope.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(at_once or len(steps) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(step)) for step in steps
        ]
        return [future.result() for future in futures]
