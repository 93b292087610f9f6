"""Audit drill-downs, covering all doctors and institutions unless one is specified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart.reports.presets import (
    LAST_120_DAYS,
    LAST_YEAR,
    create_live_mart,
    publish_missing,
)
from rxmart.scope import FULL_SCOPE, Scope
from rxmart.views import doctor_drill, institution_drill, workplaces
from rxmart.views.doctor_drill import Day, DoctorId


def doctor_profiles(
    spark: SparkSession, source_dir: str, doctor_id: DoctorId = None
) -> DataFrame:
    """Return each doctor's name, licence, status and specialties."""
    return doctor_drill.profile(create_live_mart(spark, source_dir), doctor_id)


def doctor_type_mix(
    spark: SparkSession,
    source_dir: str,
    doctor_id: DoctorId = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Count documents per doctor and type name, grouping low-volume types into one bucket."""
    return doctor_drill.type_mix(create_live_mart(spark, source_dir), doctor_id, scope)


def doctor_documents_by_month(
    spark: SparkSession,
    source_dir: str,
    doctor_id: DoctorId = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Count each doctor's documents per month, with a running total."""
    return doctor_drill.documents_by_month(
        create_live_mart(spark, source_dir), doctor_id, scope
    )


def doctor_patients_by_month(
    spark: SparkSession,
    source_dir: str,
    doctor_id: DoctorId = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Count each doctor's distinct patients per month and in total."""
    return doctor_drill.patients_by_month(
        create_live_mart(spark, source_dir), doctor_id, scope
    )


def doctor_day_summary(
    spark: SparkSession, source_dir: str, doctor_id: DoctorId = None, day: Day = None
) -> DataFrame:
    """Count signed documents and distinct patients per doctor and day."""
    return doctor_drill.day_summary(create_live_mart(spark, source_dir), doctor_id, day)


def doctor_day_type_mix(
    spark: SparkSession, source_dir: str, doctor_id: DoctorId = None, day: Day = None
) -> DataFrame:
    """Count signed documents per doctor, day and type name."""
    return doctor_drill.day_type_mix(
        create_live_mart(spark, source_dir), doctor_id, day
    )


def peak_day_documents(
    spark: SparkSession, source_dir: str, doctor_id: DoctorId = None, day: Day = None
) -> DataFrame:
    """Return each doctor's signed documents for `day`, defaulting to their peak day."""
    return doctor_drill.day_documents(
        create_live_mart(spark, source_dir), doctor_id, day
    )


def institution_summary(
    spark: SparkSession,
    source_dir: str,
    key: str | None = None,
    scope: Scope = LAST_YEAR,
) -> DataFrame:
    """Return each institution's name, state, unit count and distinct patient count."""
    return institution_drill.summary(create_live_mart(spark, source_dir), key, scope)


def institution_patients_by_month(
    spark: SparkSession,
    source_dir: str,
    key: str | None = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Count distinct patients per institution and month."""
    return institution_drill.patients_by_month(
        create_live_mart(spark, source_dir), key, scope
    )


def institution_units(
    spark: SparkSession,
    source_dir: str,
    key: str | None = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Return each institution's top 50 units by distinct patient count."""
    return institution_drill.units(create_live_mart(spark, source_dir), key, scope)


def institution_type_mix(
    spark: SparkSession,
    source_dir: str,
    key: str | None = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Count signed documents per institution and type name, with low-volume types in one bucket."""
    return institution_drill.type_mix(create_live_mart(spark, source_dir), key, scope)


def doctor_unit_activity(
    spark: SparkSession,
    source_dir: str,
    mart_dir: str | None = None,
    scope: Scope = LAST_120_DAYS,
    doctor_id: int | None = None,
    unit_id: int | None = None,
) -> DataFrame:
    """Compare issuing activity with registered doctor-unit links, optionally for a doctor or unit.

    Reads from the published mart. The source is read only for tables missing from `mart_dir`.
    """
    if doctor_id is not None and unit_id is not None:
        raise ValueError("name a doctor or a unit, not both")
    mart = publish_missing(spark, source_dir, mart_dir, *workplaces.REQUIRED_TABLES)
    if doctor_id is not None:
        return workplaces.units_of_doctor(mart, doctor_id, scope)
    if unit_id is not None:
        return workplaces.get_unit_doctors(mart, unit_id, scope)
    return workplaces.get_doctor_unit_pairs(mart, scope)
