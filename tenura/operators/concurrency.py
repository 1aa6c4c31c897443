"""Concurrent submission of independent Spark actions, so small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(*actions: Callable[[], Any]) -> list:
    """Run the actions concurrently and return their results in order.

    All actions finish before this returns or raises the first failure. They inherit the
    caller's job group, so cancelling it cancels them too.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(items: Iterable, action: Callable[[Any], Any]) -> list:
    """Apply an action to a small number of items concurrently."""
    return run_concurrently(*(partial(action, item) for item in items))
