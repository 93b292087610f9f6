"""Write multiple tables concurrently and publish them in a fixed order."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from rxmart.storage.store import StagedVersion

CONCURRENT_WRITES = 8


def publish_in_order(
    spark: SparkSession, write_fns: Iterable[Callable[[], StagedVersion]]
) -> None:
    """Run independent writes concurrently so that straggler tasks do not leave the cluster idle.

    Results are published in the order given. The first failure is raised, and no later write in
    that order is published.
    """
    pool = ThreadPoolExecutor(CONCURRENT_WRITES)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_fn))
            for write_fn in write_fns
        ]
        for future in futures:
            future.result().publish()
    finally:
        pool.shutdown(cancel_futures=True)
