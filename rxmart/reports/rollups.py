"""Incremental updates of the all-time tables from visit corrections that affect only a few months.

The export is loaded only if `mart_dir` does not contain the tables yet. The affected months are
then recomputed and replaced in the stored aggregates. Each result matches a full load with the
corrected visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart import tables
from rxmart.jobs.corrections import apply_corrections
from rxmart.reports.presets import REPORT_DAY, publish_missing
from rxmart.sources import ParquetSource
from rxmart.sources.corrections import read_corrections
from rxmart.storage import Table


def _apply_visit_corrections(
    spark: SparkSession, source_dir: str, mart_dir: str | None, *target_tables: Table
) -> DataFrame:
    """Apply the visit corrections to the target tables and return the last table."""
    source = ParquetSource(spark, source_dir)
    mart = publish_missing(spark, source_dir, mart_dir, *target_tables)
    corrections = {"visits": read_corrections(source)["visits"]}
    apply_corrections(source, mart.store, corrections, REPORT_DAY, target_tables)
    return mart.table(target_tables[-1])


def update_doctor_type_totals(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Update all-time document counts per doctor, state and type, dropping keys that reach zero."""
    return _apply_visit_corrections(
        spark, source_dir, mart_dir, tables.DOCTOR_TYPE_DAILY, tables.SNAP_DOCTOR_TYPE
    )


def update_specialty_workforce(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Recount all-time issuing persons per specialty name from the totals per specialty entry."""
    target_tables = (
        tables.SPECIALTY_DAILY,
        tables.SNAP_SPECIALTY,
        tables.SNAP_SPECIALTY_WORKFORCE,
    )
    return _apply_visit_corrections(
        spark, source_dir, mart_dir, tables.DOCTOR_DAILY, *target_tables
    )


def update_medication_top(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Update the all-time top medication texts, re-ranking all totals so any text can move up."""
    target_tables = tables.MEDICATION_MONTHLY, tables.SNAP_MEDICATION_TOP
    return _apply_visit_corrections(spark, source_dir, mart_dir, *target_tables)


def update_activity_spans(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Update each person's first and last issue dates, even if a correction removed either one."""
    return _apply_visit_corrections(
        spark, source_dir, mart_dir, tables.DOCTOR_DAILY, tables.ACTIVITY_SPANS
    )
