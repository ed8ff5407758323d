"""Submit independent Spark jobs concurrently so that small jobs don't leave cores idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_JOBS = 6


def run_concurrently(*actions: Callable[[], Any]) -> list:
    """Run each action in a thread that inherits the caller's job group, and return the results."""
    wrap_target = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(_MAX_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
        return [future.result() for future in futures]
