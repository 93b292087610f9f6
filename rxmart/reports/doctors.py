"""Standard reports on the doctors who use the service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart.operators.totals import EACH
from rxmart.reports.presets import LAST_YEAR, REPORT_DAY, create_live_mart
from rxmart.scope import Scope
from rxmart.views import cohorts, doctors
from rxmart.views.doctors import State


def doctor_kpis(spark: SparkSession, source_dir: str, state: State = EACH) -> DataFrame:
    """Count registrations, signed-up individuals and individuals active in the last 30 days."""
    return doctors.kpis(create_live_mart(spark, source_dir), state)


def new_doctors_by_month(
    spark: SparkSession, source_dir: str, state: State = EACH
) -> DataFrame:
    """Return monthly sign-up counts with a running total."""
    return doctors.new_doctors_by_month(create_live_mart(spark, source_dir), state)


def inactivity_bands(
    spark: SparkSession, source_dir: str, state: State = EACH
) -> DataFrame:
    """Count inactive issuers, binned by days since their last document."""
    return doctors.inactivity_bands(create_live_mart(spark, source_dir), state)


def issuers_by_state(
    spark: SparkSession, source_dir: str, scope: Scope = LAST_YEAR
) -> DataFrame:
    """Return distinct issuers per state, as a count and a rate per 100,000 inhabitants."""
    return doctors.issuers_by_state(create_live_mart(spark, source_dir), scope)


def issuers_by_month(
    spark: SparkSession, source_dir: str, period: Scope = LAST_YEAR, state: State = EACH
) -> DataFrame:
    """Count distinct issuers per month."""
    return doctors.issuers_by_month(create_live_mart(spark, source_dir), period, state)


def issuer_trend(
    spark: SparkSession, source_dir: str, period: Scope = LAST_YEAR, state: State = EACH
) -> DataFrame:
    """Compute the average monthly growth in distinct issuers over completed months."""
    return doctors.issuer_trend(
        create_live_mart(spark, source_dir), period, state, REPORT_DAY
    )


def specialty_workforce(
    spark: SparkSession, source_dir: str, scope: Scope = LAST_YEAR
) -> DataFrame:
    """Return the top 15 specialties by distinct issuer count."""
    return doctors.specialty_workforce(create_live_mart(spark, source_dir), scope)


def prescriber_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track activation, retention, churn and reactivation for each monthly sign-up cohort."""
    return cohorts.build_prescriber_cohorts(create_live_mart(spark, source_dir))
