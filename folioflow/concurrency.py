"""Helpers for running independent Spark jobs concurrently to improve cluster utilization."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cached_property
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run each task in its own thread and return the results in submission order.

    The threads inherit the caller's job group, so cancelling the group cancels all their jobs.
    """
    # Each wrapper holds one copy of the job properties, which threads must not share.
    targets = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


class stage(cached_property):
    """A thread-safe cached property that is computed only once under concurrent access."""

    def __get__(self, instance: object, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)
