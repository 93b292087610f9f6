"""Standard audit rankings. `limit` defaults to 20 and is clamped between 1 and 500."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart.reports.presets import (
    FOCUS_STATE,
    FOCUS_TYPE,
    LAST_120_DAYS,
    REPORT_DAY,
    create_live_mart,
    publish_missing,
)
from rxmart.scope import Scope
from rxmart.views import audit, case_files
from rxmart.views.audit import Limit

DOCUMENT_SCOPE = Scope.last_days(120, REPORT_DAY, type_code=FOCUS_TYPE)
INSTITUTION_SCOPE = Scope.last_days(120, REPORT_DAY, FOCUS_STATE)


def rank_by_documents(
    spark: SparkSession,
    source_dir: str,
    scope: Scope = DOCUMENT_SCOPE,
    limit: Limit = None,
) -> DataFrame:
    """Rank doctors by the number of documents issued in a period."""
    return audit.rank_by_documents(create_live_mart(spark, source_dir), scope, limit)


def rank_by_documents_all_time(
    spark: SparkSession,
    source_dir: str,
    state: str | None = None,
    type_code: int | None = None,
    limit: Limit = None,
) -> DataFrame:
    """Rank doctors by the all-time number of documents issued."""
    mart = create_live_mart(spark, source_dir)
    return audit.rank_by_documents(mart, Scope(state=state, type_code=type_code), limit)


def rank_by_patients(
    spark: SparkSession,
    source_dir: str,
    scope: Scope = LAST_120_DAYS,
    limit: Limit = None,
) -> DataFrame:
    """Rank doctors by distinct patient count in a period."""
    return audit.rank_by_patients(create_live_mart(spark, source_dir), scope, limit)


def rank_by_patients_all_time(
    spark: SparkSession, source_dir: str, state: str | None = None, limit: Limit = None
) -> DataFrame:
    """Rank doctors by all-time distinct patient count."""
    return audit.rank_by_patients(
        create_live_mart(spark, source_dir), Scope(state=state), limit
    )


def rank_by_peak_day(
    spark: SparkSession,
    source_dir: str,
    scope: Scope = LAST_120_DAYS,
    limit: Limit = None,
) -> DataFrame:
    """Rank doctors by their peak daily count of signed documents in a period."""
    return audit.rank_by_peak_day(create_live_mart(spark, source_dir), scope, limit)


def rank_by_peak_day_all_time(
    spark: SparkSession, source_dir: str, state: str | None = None, limit: Limit = None
) -> DataFrame:
    """Rank doctors by their all-time peak daily count of signed documents in a single state."""
    return audit.rank_by_peak_day_all_time(
        create_live_mart(spark, source_dir), state, limit
    )


def rank_institutions(
    spark: SparkSession,
    source_dir: str,
    scope: Scope = INSTITUTION_SCOPE,
    limit: Limit = None,
) -> DataFrame:
    """Rank institutions by distinct patient count for a period and state."""
    return audit.rank_institutions(create_live_mart(spark, source_dir), scope, limit)


def rank_institutions_all_time(
    spark: SparkSession,
    source_dir: str,
    state: str | None = FOCUS_STATE,
    limit: Limit = None,
) -> DataFrame:
    """Rank institutions by all-time distinct patients, filtering by state after aggregation."""
    return audit.rank_institutions_all_time(
        create_live_mart(spark, source_dir), state, limit
    )


def audit_case_files(
    spark: SparkSession,
    source_dir: str,
    mart_dir: str | None = None,
    scope: Scope = LAST_120_DAYS,
    limit: Limit = None,
) -> DataFrame:
    """Return all four rankings with evidence per subject, loading missing mart tables first."""
    mart = publish_missing(spark, source_dir, mart_dir, *case_files.REQUIRED_TABLES)
    return case_files.build_case_files(mart, scope, limit)
