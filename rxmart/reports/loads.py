"""Load the mart, or one of its tables, and return the published data.

Tables are written to `mart_dir`, or to a new store in the cluster's shared directory if omitted.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rxmart import quality, tables
from rxmart.jobs import emissions, setup
from rxmart.jobs.refresh import compute_monthly_control_totals, refresh
from rxmart.jobs.registry import load_registry
from rxmart.mart import PublishedMart
from rxmart.operators.merge import union_by_name
from rxmart.reports.presets import REPORT_DAY, open_store, publish
from rxmart.sources import ParquetSource
from rxmart.sources.registry import parse_registry_records
from rxmart.storage import Table
from rxmart.views.operations import list_dimension_members

log = logging.getLogger(__name__)


def _load_table(
    spark: SparkSession, source_dir: str, mart_dir: str | None, table: Table
) -> DataFrame:
    return publish(spark, source_dir, mart_dir, table).table(table)


def refresh_mart(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Build and publish the whole mart, and return its monthly control totals."""
    store = open_store(spark, mart_dir)
    refresh(ParquetSource(spark, source_dir), store, REPORT_DAY)
    return compute_monthly_control_totals(PublishedMart(store))


def seed_drug_lookups(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Set up the mart and return its synonyms and categories, with the batch that added each."""
    store = open_store(spark, mart_dir)
    setup.set_up(ParquetSource(spark, source_dir), store)
    lookups = {"synonym": tables.SYNONYMS, "category": tables.CATEGORIES}
    return union_by_name(
        store.read(table).select(lit(name).alias("lookup"), "*")
        for name, table in lookups.items()
    )


def load_dimensions(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Upsert the six dimensions and list all their members."""
    return list_dimension_members(
        publish(spark, source_dir, mart_dir, *tables.DIMENSIONS)
    )


def load_drug_registry(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Clean and cast the source's raw CSV records, then overwrite the drug registry with them."""
    store = open_store(spark, mart_dir)
    raw_df = ParquetSource(spark, source_dir).table("drug_registry_records")
    load_registry(parse_registry_records(raw_df), store)
    return store.read(tables.DRUG_REGISTRY).drop("loaded_at")


def load_emissions_full(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Run a resumable full load with one row per document linked to a doctor.

    Patient data and document content are excluded.
    """
    store = open_store(spark, mart_dir)
    emissions.load_all(ParquetSource(spark, source_dir), store)
    return store.read(tables.EMISSIONS)


def load_number_pool(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load available and used reserved number counts per doctor and type, and log the totals."""
    mart = publish(spark, source_dir, mart_dir, tables.NUMBER_POOL)
    log.info(
        "%d pools: %d numbers available, %d used",
        *quality.get_pool_totals(mart).first(),
    )
    return mart.table(tables.NUMBER_POOL)


def load_documents_daily(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load issued, signed and cancelled document counts per day, state and type."""
    return _load_table(spark, source_dir, mart_dir, tables.DOCUMENTS_DAILY)


def load_platform_daily(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load document counts per day, state and originating platform."""
    return _load_table(spark, source_dir, mart_dir, tables.PLATFORM_DAILY)


def load_version_daily(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load document counts per day, state and app version."""
    return _load_table(spark, source_dir, mart_dir, tables.VERSION_DAILY)


def load_specialty_daily(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load document counts per day, state and active specialty entry of the issuing doctor."""
    return _load_table(spark, source_dir, mart_dir, tables.SPECIALTY_DAILY)


def load_doctor_daily(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load document counts per day, state and doctor."""
    return _load_table(spark, source_dir, mart_dir, tables.DOCTOR_DAILY)


def load_doctor_type_daily(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load document counts per day, state, doctor and type."""
    return _load_table(spark, source_dir, mart_dir, tables.DOCTOR_TYPE_DAILY)


def load_doctor_patient_daily(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load daily doctor-patient pairs, used for exact distinct patient counts over any period."""
    return _load_table(spark, source_dir, mart_dir, tables.DOCTOR_PATIENT_DAILY)


def load_unit_patient_daily(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load the distinct unit-patient pairs per day from signed documents."""
    return _load_table(spark, source_dir, mart_dir, tables.UNIT_PATIENT_DAILY)


def load_medication_monthly(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load prescribed item counts per month, state, document type and normalised text."""
    return _load_table(spark, source_dir, mart_dir, tables.MEDICATION_MONTHLY)


def load_doctor_units(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load one link per doctor and care unit, used to count doctors per institution."""
    return _load_table(spark, source_dir, mart_dir, tables.DOCTOR_UNITS)


def load_peak_days(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load the day with the most signed documents for each doctor and state."""
    return _load_table(spark, source_dir, mart_dir, tables.PEAK_DAYS)


def load_doctor_census(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load counts of registrations and signed-up persons, per registration state and overall."""
    return _load_table(spark, source_dir, mart_dir, tables.DOCTOR_CENSUS)


def load_signups_daily(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load sign-up counts per day and registration state, with issuer counts for those days."""
    return _load_table(spark, source_dir, mart_dir, tables.SIGNUPS_DAILY)


def load_issuers_monthly(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load monthly counts of distinct persons who issued documents, per state and overall."""
    return _load_table(spark, source_dir, mart_dir, tables.ISSUERS_MONTHLY)


def load_activity_spans(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Load each person's first and last issue date, per state and overall."""
    return _load_table(spark, source_dir, mart_dir, tables.ACTIVITY_SPANS)


def snap_doctor_type(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Snapshot all-time document counts per doctor, state and type."""
    return _load_table(spark, source_dir, mart_dir, tables.SNAP_DOCTOR_TYPE)


def snap_doctor_patients(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Snapshot all-time distinct patient counts per doctor, by state and overall."""
    return _load_table(spark, source_dir, mart_dir, tables.SNAP_DOCTOR_PATIENTS)


def snap_institutions(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Snapshot all-time counts of units, linked doctors and distinct patients per institution."""
    return _load_table(spark, source_dir, mart_dir, tables.SNAP_INSTITUTIONS)


def snap_specialty(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Snapshot all-time document counts per state and specialty entry."""
    return _load_table(spark, source_dir, mart_dir, tables.SNAP_SPECIALTY)


def snap_specialty_workforce(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Snapshot all-time issuer and document counts per specialty name, by state and overall."""
    return _load_table(spark, source_dir, mart_dir, tables.SNAP_SPECIALTY_WORKFORCE)


def snap_medication_top(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Snapshot the all-time top 100 medication texts for each state and type filter combination."""
    return _load_table(spark, source_dir, mart_dir, tables.SNAP_MEDICATION_TOP)
