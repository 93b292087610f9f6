"""Run independent Spark actions concurrently, each in its own scheduler pool."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextvars import copy_context
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_CANCEL_INTERVAL_SECONDS = 0.1


class TimedResult(NamedTuple):
    value: Any
    seconds: float


def run_concurrently(
    spark: SparkSession,
    tasks: Mapping[str, Callable[[], Any]],
    timeout: float | None = None,
) -> dict[str, TimedResult]:
    """Run each task in its own thread, submitting its jobs to a scheduler pool named after it.

    With `spark.scheduler.mode=FAIR`, each pool gets its share of cores as they become available, so
    a short task is not blocked by a long one or by a refresh in the same application. Running jobs
    are cancelled on the first failure or after `timeout` seconds.
    """
    sc = spark.sparkContext
    job_tag = f"rxmart-{uuid4().hex}"

    def run_task(name: str) -> TimedResult:
        sc.setLocalProperty("spark.scheduler.pool", name)
        sc.addJobTag(job_tag)
        start = time.perf_counter()
        return TimedResult(tasks[name](), time.perf_counter() - start)

    with ThreadPoolExecutor(max(len(tasks), 1)) as executor:
        futures = {
            name: executor.submit(
                copy_context().run, inheritable_thread_target(spark)(run_task), name
            )
            for name in tasks
        }
        try:
            done, pending = wait(futures.values(), timeout, FIRST_EXCEPTION)
        finally:
            # A task may be between two of its jobs, so cancelling once would not stop it.
            while not all(future.done() for future in futures.values()):
                sc.cancelJobsWithTag(job_tag)
                wait(futures.values(), _CANCEL_INTERVAL_SECONDS)
    results = {
        name: future.result() for name, future in futures.items() if future in done
    }
    if pending:
        raise TimeoutError(
            f"{sorted(tasks.keys() - results.keys())} took over {timeout} seconds"
        )
    return results
