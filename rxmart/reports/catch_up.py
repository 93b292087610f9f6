"""Bootstrap a stored table from the document export, then update it incrementally.

The export is loaded only if the table does not exist in `mart_dir` yet.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from rxmart import tables
from rxmart.jobs import emissions, extract, partials, replica
from rxmart.jobs.loads import load_tables
from rxmart.jobs.refresh import CONTROL_TOTALS, compute_monthly_control_totals, refresh
from rxmart.mart import PublishedMart
from rxmart.plans import LiveMart
from rxmart.reports.presets import LAST_30_DAYS, open_store
from rxmart.sources import ParquetSource
from rxmart.sources.changes import with_changes_applied
from rxmart.sources.ranges import IDS_PER_BATCH, FULL_ID_RANGE, IdRange


def extract_id_ranges(
    spark: SparkSession,
    source_dir: str,
    mart_dir: str | None = None,
    batch_ids: int = IDS_PER_BATCH,
) -> DataFrame:
    """Extract documents incrementally and return a manifest of all extracted batches."""
    store = open_store(spark, mart_dir)
    extract.extract(ParquetSource(spark, source_dir), store, batch_ids=batch_ids)
    return extract.build_document_manifest(
        store.read(extract.LANDED_DOCUMENTS), batch_ids
    )


def extract_even_ranges(
    spark: SparkSession,
    source_dir: str,
    mart_dir: str | None = None,
    num_ranges: int = 16,
) -> DataFrame:
    """Extract documents in `num_ranges` equi-depth ID ranges and return their manifest."""
    source = ParquetSource(spark, source_dir)
    store = open_store(spark, mart_dir)
    doc_count = source.id_count("issued_documents", IdRange(1, FULL_ID_RANGE.high))
    extract.extract(
        source, store, batch_ids=max(-(-doc_count // num_ranges), 1), equal_depth=True
    )
    return extract.build_partition_manifest(store.published(extract.LANDED_DOCUMENTS))


def load_emissions_incremental(
    spark: SparkSession,
    source_dir: str,
    mart_dir: str | None = None,
    batch_ids: int = IDS_PER_BATCH,
    lookback_batches: int = emissions.LOOKBACK_BATCHES,
) -> DataFrame:
    """Reload the current versions of recent IDs and return the per-document fact table."""
    source = ParquetSource(spark, source_dir)
    store = open_store(spark, mart_dir)
    if not store.open(tables.EMISSIONS).exists:
        load_tables(LiveMart(source), store, [tables.EMISSIONS])
    emissions.load_recent(
        with_changes_applied(source), store, batch_ids, lookback_batches
    )
    return store.read(tables.EMISSIONS)


def refresh_recent_months(
    spark: SparkSession,
    source_dir: str,
    mart_dir: str | None = None,
    since: date = LAST_30_DAYS.start,
) -> DataFrame:
    """Rebuild recent months and any changed months, then return the monthly control totals.

    The totals match those of a full refresh from the current document versions.
    """
    source = ParquetSource(spark, source_dir)
    store = open_store(spark, mart_dir)
    if not all(store.open(table).exists for table in CONTROL_TOTALS):
        refresh(source, store, only=CONTROL_TOTALS)
    refresh(with_changes_applied(source), store, only=CONTROL_TOTALS, since=since)
    return compute_monthly_control_totals(PublishedMart(store))


def upsert_document_changes(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into a full replica of the documents and return the replica."""
    source = ParquetSource(spark, source_dir)
    store = open_store(spark, mart_dir)
    replica.bootstrap_from_export(source, store, replica.CURRENT_DOCUMENTS)
    replica.apply_changes(store, source.table("document_changes"))
    return store.read(replica.CURRENT_DOCUMENTS)


def append_new_documents(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Store and return each document's first-seen version; `appended` flags change feed rows."""
    source = ParquetSource(spark, source_dir)
    store = open_store(spark, mart_dir)
    replica.bootstrap_from_export(source, store, replica.FIRST_SEEN_DOCUMENTS)
    replica.record_first_versions(store, source.table("document_changes"))
    first_seen_df = store.read(replica.FIRST_SEEN_DOCUMENTS)
    return first_seen_df.withColumn("appended", isnotnull("change_id")).drop(
        "change_id"
    )


def merge_partial_sums(
    spark: SparkSession,
    source_dir: str,
    mart_dir: str | None = None,
    batch_ids: int = IDS_PER_BATCH,
) -> DataFrame:
    """Merge per-batch counts of current documents into the daily fact table and return it."""
    source = ParquetSource(spark, source_dir)
    store = open_store(spark, mart_dir)
    if not store.open(tables.DOCUMENTS_DAILY).exists:
        load_tables(LiveMart(source), store, [tables.DOCUMENTS_DAILY])
    partial_counts = partials.compute_partial_counts(
        with_changes_applied(source), batch_ids
    )
    return partials.merge_daily_counts(store, partial_counts)
