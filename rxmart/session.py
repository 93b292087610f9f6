"""Spark session builder with settings tuned for the mart's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # One doctor, link or institution can account for a large share of all rows. Adaptive query
    # execution splits these skewed join partitions across tasks, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A hash join avoids a sort. Spark picks it only after measuring every build-side partition.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A refresh or a page of views compiles far more code than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each result set of a page has its own scheduler pool, so it gets cores even during a refresh.
    "spark.scheduler.mode": "FAIR",
    # Facts are partitioned by month. The driver lists ten years of partitions faster than a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression dominates plan-building time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("rxmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
