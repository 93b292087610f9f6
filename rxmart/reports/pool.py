"""Standard reports on the reserved prescription numbers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from rxmart.reports.presets import FOCUS_STATE, REPORT_DAY, create_live_mart
from rxmart.scope import FULL_SCOPE, Scope
from rxmart.views import pool

COVERAGE_SCOPE = Scope.last_days(365, REPORT_DAY, FOCUS_STATE)


def pool_by_type(
    spark: SparkSession, source_dir: str, state: str | None = None
) -> DataFrame:
    """Summarise reserved number availability and usage per document type."""
    return pool.by_type(create_live_mart(spark, source_dir), state)


def pool_coverage(
    spark: SparkSession,
    source_dir: str,
    scope: Scope = COVERAGE_SCOPE,
    types: Collection[int] = pool.NUMBERED_TYPES,
) -> DataFrame:
    """Compare issued documents with pool usage for each numbered document type."""
    return pool.coverage(create_live_mart(spark, source_dir), scope, types)


def pool_kpis(
    spark: SparkSession, source_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return pool size, usage rate, and counts of unused pools and issuers without a pool."""
    return pool.kpis(create_live_mart(spark, source_dir), scope)


def largest_pools(
    spark: SparkSession, source_dir: str, state: str | None = None
) -> DataFrame:
    """Return the 15 pools with the most available numbers."""
    return pool.largest_pools(create_live_mart(spark, source_dir), state)


def largest_consumers(
    spark: SparkSession, source_dir: str, state: str | None = None
) -> DataFrame:
    """Return the 15 pools with the most numbers used."""
    return pool.largest_consumers(create_live_mart(spark, source_dir), state)
