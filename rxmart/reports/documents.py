"""Standard reports on document volume and prescribed medications."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rxmart.operators.totals import EACH, Level
from rxmart.reports.presets import (
    FOCUS_STATE,
    FOCUS_TYPE,
    LAST_30_DAYS,
    LAST_90_DAYS,
    LAST_YEAR,
    REPORT_DAY,
    create_live_mart,
)
from rxmart.scope import FULL_SCOPE, Scope
from rxmart.views import documents, medications

KPI_SCOPES = {
    "all_time": FULL_SCOPE,
    "last_30_days": LAST_30_DAYS,
    "year_xa_6": Scope.last_days(365, REPORT_DAY, FOCUS_STATE, FOCUS_TYPE),
    "state_zz": Scope(state="ZZ"),
}
VERSION_SCOPE = Scope.last_days(90, REPORT_DAY, FOCUS_STATE)


def document_kpis(
    spark: SparkSession, source_dir: str, scopes: Mapping[str, Scope] = KPI_SCOPES
) -> DataFrame:
    """Count issued, signed, unsigned and cancelled documents, with one row per named scope."""
    return documents.kpis_by_scope(create_live_mart(spark, source_dir), scopes)


def documents_by_month(
    spark: SparkSession, source_dir: str, scope: Scope = LAST_YEAR
) -> DataFrame:
    """Count documents per month, with a running total and a flag for the latest month."""
    return documents.by_month(create_live_mart(spark, source_dir), scope)


def documents_by_type(
    spark: SparkSession, source_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the distribution by type name, grouping low-volume types into one bucket."""
    return documents.by_type(create_live_mart(spark, source_dir), scope)


def documents_by_state(
    spark: SparkSession, source_dir: str, scope: Scope = LAST_YEAR
) -> DataFrame:
    """Count documents by the issuing unit's state, with each state's percentage of the total."""
    return documents.by_state(create_live_mart(spark, source_dir), scope)


def documents_by_version(
    spark: SparkSession, source_dir: str, scope: Scope = VERSION_SCOPE
) -> DataFrame:
    """Count documents per app version to identify old versions that are still in use."""
    return documents.by_version(create_live_mart(spark, source_dir), scope)


def top_specialties(
    spark: SparkSession, source_dir: str, scope: Scope = LAST_YEAR
) -> DataFrame:
    """Return the top 10 specialty names by the number of documents their doctors issued."""
    return documents.top_specialties(create_live_mart(spark, source_dir), scope)


def platform_by_month(
    spark: SparkSession, source_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count documents per month and reported platform, including unrecognised platforms."""
    return documents.platform_by_month(create_live_mart(spark, source_dir), scope)


def platform_matrix(
    spark: SparkSession, source_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Pivot monthly document counts into one column per known platform."""
    return documents.platform_matrix(create_live_mart(spark, source_dir), scope)


def platform_share(
    spark: SparkSession, source_dir: str, scope: Scope = LAST_YEAR
) -> DataFrame:
    """Return the percentage breakdown of documents across known platforms."""
    return documents.platform_share(create_live_mart(spark, source_dir), scope)


def top_medications(
    spark: SparkSession, source_dir: str, scope: Scope = LAST_90_DAYS
) -> DataFrame:
    """Return the 15 most prescribed medication texts, with their therapeutic category."""
    return medications.top_medications(create_live_mart(spark, source_dir), scope)


def top_ingredients(
    spark: SparkSession, source_dir: str, scope: Scope = LAST_90_DAYS
) -> DataFrame:
    """Return the 15 most prescribed active ingredients."""
    return medications.top_ingredients(create_live_mart(spark, source_dir), scope)


def top_medications_all_time(
    spark: SparkSession,
    source_dir: str,
    state: str | Level | None = EACH,
    type_code: int | Level | None = EACH,
) -> DataFrame:
    """Return the all-time top 15 medication texts for each state and type filter combination."""
    return medications.top_medications_all_time(
        create_live_mart(spark, source_dir), state, type_code
    )


def top_ingredients_all_time(
    spark: SparkSession,
    source_dir: str,
    state: str | Level | None = EACH,
    type_code: int | Level | None = EACH,
) -> DataFrame:
    """Return the all-time top 15 ingredients among the top 100 medication texts, per filter."""
    return medications.top_ingredients_all_time(
        create_live_mart(spark, source_dir), state, type_code
    )
