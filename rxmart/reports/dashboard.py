"""Reports that provide the data for the dashboard pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rxmart import tables
from rxmart.operators.merge import union_by_name
from rxmart.reports.presets import (
    LAST_YEAR,
    REPORT_DAY,
    create_live_mart,
    publish_missing,
)
from rxmart.scope import Scope
from rxmart.storage.scratch import ScratchFolder
from rxmart.views import bundles, operations
from rxmart.views.serving import serve

_OVERVIEW_TABLES = (
    *tables.LOOKUPS,
    tables.DIM_SPECIALTY,
    tables.ACTIVITY_SPANS,
    tables.DOCTOR_CENSUS,
    tables.DOCTOR_DAILY,
    tables.VERSION_DAILY,
    tables.SNAP_MEDICATION_TOP,
    tables.SNAP_SPECIALTY,
)


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the state and document type filter options in display order."""
    return operations.list_filter_options(create_live_mart(spark, source_dir))


def dashboard_view_bundles(
    spark: SparkSession,
    source_dir: str,
    mart_dir: str | None = None,
    scope: Scope = LAST_YEAR,
) -> DataFrame:
    """Build all four pages from the mart, serialising each result row as JSON.

    The source is read only to load tables missing from `mart_dir`.
    """
    mart = publish_missing(spark, source_dir, mart_dir, *tables.REFRESHED_TABLES)
    return bundles.as_json_rows(
        {
            "documents": bundles.documents_view(mart, scope),
            "doctors": bundles.doctors_view(mart, scope, REPORT_DAY),
            "pool": bundles.pool_view(mart, scope),
            "audit": bundles.audit_view(mart, scope),
        }
    )


def serve_overview(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Compute the four all-time overview panels concurrently from the mart and save them.

    The source is read only to load tables missing from `mart_dir`.
    """
    mart = publish_missing(spark, source_dir, mart_dir, *_OVERVIEW_TABLES)
    panels = serve(
        mart.store, bundles.overview, ScratchFolder.lasting(spark, "overview").save
    )
    return union_by_name(
        df.select(lit(name).alias("panel"), "*") for name, (df, _) in panels.items()
    )
