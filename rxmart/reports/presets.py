"""Default filters and shared setup for the standard reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from rxmart.jobs.landing import land
from rxmart.jobs.refresh import load_in_stages
from rxmart.mart import PublishedMart
from rxmart.plans import LiveMart
from rxmart.scope import Scope
from rxmart.sources import ParquetSource
from rxmart.sources.landed import LandedSource, landed_table
from rxmart.storage import Store, Table
from rxmart.storage.scratch import ScratchFolder

# As-of date for the standard reports, and the state and document type used in their filters.
REPORT_DAY = date(2025, 8, 24)
FOCUS_STATE = "XA"
FOCUS_TYPE = 6

LAST_30_DAYS = Scope.last_days(30, REPORT_DAY)
LAST_90_DAYS = Scope.last_days(90, REPORT_DAY)
LAST_120_DAYS = Scope.last_days(120, REPORT_DAY)
LAST_YEAR = Scope.last_days(365, REPORT_DAY)
LAST_TWO_YEARS = Scope.last_days(731, REPORT_DAY)


def create_live_mart(spark: SparkSession, source_dir: str) -> LiveMart:
    return LiveMart(ParquetSource(spark, source_dir), REPORT_DAY)


def open_store(spark: SparkSession, mart_dir: str | None) -> Store:
    """Open the store at `mart_dir`, defaulting to a new temporary one on shared cluster storage."""
    return Store(spark, mart_dir or ScratchFolder.lasting(spark, "store").path)


def publish(
    spark: SparkSession, source_dir: str, mart_dir: str | None, *tables: Table
) -> PublishedMart:
    """Load the given tables from the source data in `source_dir` and return the published mart."""
    store = open_store(spark, mart_dir)
    load_in_stages(create_live_mart(spark, source_dir), store, tables)
    return PublishedMart(store)


def publish_missing(
    spark: SparkSession, source_dir: str, mart_dir: str | None, *tables: Table
) -> PublishedMart:
    """Publish the given tables, skipping any that already exist in the mart."""
    store = open_store(spark, mart_dir)
    missing_tables = [table for table in tables if not store.open(table).exists]
    return publish(spark, source_dir, store.root, *missing_tables)


def land_missing(
    spark: SparkSession, source_dir: str, landing_dir: str | None, *table_names: str
) -> LandedSource:
    """Copy the given source tables to the landing zone if missing, and return the landed source."""
    store = open_store(spark, landing_dir)
    missing_names = [
        name for name in table_names if not store.open(landed_table(name)).exists
    ]
    land(ParquetSource(spark, source_dir), store, missing_names)
    return LandedSource(store)
