"""Run the two largest joins on a bucketed copy of the source.

The copy is written to `landing_dir`, or to the cluster's shared directory by default. Tables that
already exist there are reused, so subsequent loads avoid the shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart import tables
from rxmart.jobs.loads import load_tables
from rxmart.plans import LiveMart
from rxmart.reports.presets import land_missing, open_store
from rxmart.sources import Source
from rxmart.storage import Table

_JOIN_CHAIN_TABLES = ("issued_documents", "visits", "unit_links", "care_units")


def _load_table(
    bucketed_source: Source, mart_dir: str | None, table: Table
) -> DataFrame:
    store = open_store(bucketed_source.spark, mart_dir)
    load_tables(LiveMart(bucketed_source), store, [table])
    return store.read(table)


def load_emissions_from_buckets(
    spark: SparkSession,
    source_dir: str,
    landing_dir: str | None = None,
    mart_dir: str | None = None,
) -> DataFrame:
    """Load the per-document fact table using a bucketed join of documents and visits."""
    source = land_missing(spark, source_dir, landing_dir, *_JOIN_CHAIN_TABLES)
    return _load_table(source, mart_dir, tables.EMISSIONS)


def load_medications_from_buckets(
    spark: SparkSession,
    source_dir: str,
    landing_dir: str | None = None,
    mart_dir: str | None = None,
) -> DataFrame:
    """Load the monthly medication fact table without shuffling prescription lines or their text."""
    source = land_missing(
        spark, source_dir, landing_dir, *_JOIN_CHAIN_TABLES, "prescription_lines"
    )
    return _load_table(source, mart_dir, tables.MEDICATION_MONTHLY)
