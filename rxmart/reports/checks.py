"""Standard data quality checks. Each loads its tables and reads them back from the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart import quality, tables
from rxmart.plans import LiveMart
from rxmart.reports.presets import land_missing, publish
from rxmart.sources import ParquetSource
from rxmart.sources.changes import with_changes_applied
from rxmart.sources.landed import landed_table
from rxmart.sources.profile import build_source_profile
from rxmart.sources.schemas import SOURCE_RULES


def validate_mart(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return daily fact totals, row counts and date ranges, overall and for the top five states."""
    return quality.summarise_daily_fact(
        publish(spark, source_dir, mart_dir, tables.DOCUMENTS_DAILY)
    )


def mart_status(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Return row counts and control totals for the main tables."""
    return quality.get_table_status(
        publish(spark, source_dir, mart_dir, *quality.MAIN_TABLES)
    )


def audit_counts(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Reconcile the daily fact table with the source and count documents linked to a care unit."""
    mart = publish(spark, source_dir, mart_dir, tables.DOCUMENTS_DAILY)
    return quality.reconcile_documents(ParquetSource(spark, source_dir), mart)


def audit_emissions(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load the per-document fact table from the export and report drift from current versions."""
    mart = publish(spark, source_dir, mart_dir, tables.EMISSIONS)
    current_mart = LiveMart(with_changes_applied(ParquetSource(spark, source_dir)))
    return quality.emission_drift(current_mart, mart)


def audit_specialties(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Report over- or undercounting from specialty attribution, plus specialties per visit."""
    mart = publish(
        spark, source_dir, mart_dir, tables.DOCUMENTS_DAILY, tables.SPECIALTY_DAILY
    )
    return quality.specialty_attribution(ParquetSource(spark, source_dir), mart)


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicate keys, missing values and invalid codes in the source tables."""
    return quality.count_source_violations(ParquetSource(spark, source_dir))


def observe_mart_status(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load the main tables and return the row counts and control totals observed on write."""
    mart = publish(spark, source_dir, mart_dir, *quality.MAIN_TABLES)
    return quality.get_table_status(mart, recount=False)


def observe_source_violations(
    spark: SparkSession, source_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Ingest the source tables and report missing values and invalid codes observed on write."""
    landed_source = land_missing(spark, source_dir, landing_dir, *SOURCE_RULES)
    return quality.get_observed_violations(
        landed_source.store, map(landed_table, SOURCE_RULES)
    )


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile source columns: completeness, cardinality, top values, dates and orphaned keys."""
    return build_source_profile(ParquetSource(spark, source_dir)).columns()


def profile_source_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return value counts for source code and flag columns to help identify invalid values."""
    return build_source_profile(ParquetSource(spark, source_dir)).values()
