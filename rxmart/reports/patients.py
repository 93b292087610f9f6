"""Exact distinct patient counts from the published mart's monthly patient sets and rankings.

The source is read only for tables missing from `mart_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart import tables
from rxmart.jobs.patient_sets import update_patient_sets
from rxmart.mart import PublishedMart
from rxmart.plans.institutions import institutions
from rxmart.reports.presets import (
    FOCUS_STATE,
    LAST_TWO_YEARS,
    LAST_YEAR,
    publish_missing,
)
from rxmart.scope import FULL_SCOPE, Scope
from rxmart.storage import Table
from rxmart.views import audit, doctor_drill
from rxmart.views.audit import Limit
from rxmart.views.doctor_drill import DoctorId


def _publish_with_patient_sets(
    spark: SparkSession,
    source_dir: str,
    mart_dir: str | None,
    fact: Table,
    *extra_tables: Table,
) -> PublishedMart:
    mart = publish_missing(spark, source_dir, mart_dir, fact, *extra_tables)
    update_patient_sets(mart.store, [fact])
    return mart


def doctor_patient_growth(
    spark: SparkSession,
    source_dir: str,
    mart_dir: str | None = None,
    doctor_id: DoctorId = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Return each doctor's monthly, new and cumulative distinct patient counts."""
    mart = _publish_with_patient_sets(
        spark, source_dir, mart_dir, tables.DOCTOR_PATIENT_DAILY
    )
    return doctor_drill.patient_growth(mart, doctor_id, scope)


def institutions_from_sets(
    spark: SparkSession,
    source_dir: str,
    mart_dir: str | None = None,
    scope: Scope = LAST_TWO_YEARS,
) -> DataFrame:
    """Count units, doctors and patients per institution; `scope` may include partial months."""
    extra_tables = tables.DIM_UNIT, tables.DOCTOR_UNITS
    mart = _publish_with_patient_sets(
        spark, source_dir, mart_dir, tables.UNIT_PATIENT_DAILY, *extra_tables
    )
    return institutions(mart, scope)


def rank_by_patients_from_sets(
    spark: SparkSession,
    source_dir: str,
    mart_dir: str | None = None,
    scope: Scope = LAST_YEAR,
    limit: Limit = None,
) -> DataFrame:
    """Rank doctors by patient count over the scope's whole months, using only the patient sets."""
    mart = _publish_with_patient_sets(
        spark, source_dir, mart_dir, tables.DOCTOR_PATIENT_DAILY, tables.DIM_DOCTOR
    )
    return audit.rank_by_patients(mart, scope.whole_months(), limit)


def rank_by_patients_from_snapshot(
    spark: SparkSession,
    source_dir: str,
    mart_dir: str | None = None,
    state: str | None = None,
    limit: Limit = None,
) -> DataFrame:
    """Rank doctors by all-time patient count, reading only the snapshot's top-ranked rows."""
    required_tables = tables.DIM_DOCTOR, tables.SNAP_DOCTOR_PATIENTS
    mart = publish_missing(spark, source_dir, mart_dir, *required_tables)
    return audit.rank_by_patients(mart, Scope(state=state), limit)


def rank_institutions_from_snapshot(
    spark: SparkSession,
    source_dir: str,
    mart_dir: str | None = None,
    state: str | None = FOCUS_STATE,
    limit: Limit = None,
) -> DataFrame:
    """Rank institutions by all-time patient count, reading only the snapshot's top-ranked rows."""
    mart = publish_missing(spark, source_dir, mart_dir, tables.SNAP_INSTITUTIONS)
    return audit.rank_institutions_all_time(mart, state, limit)
