"""Institutions: all care units that share a facility code, or a single unit without one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnull, when

from rxmart import tables
from rxmart.functions.text import is_yes, known_state, null_if_empty, unit_label
from rxmart.mart import Mart
from rxmart.operators.bitmaps import (
    WORD_KEYS,
    bitmap_cardinality,
    union_bits,
    encode_raw_ids,
)
from rxmart.operators.lookups import join_chain, skew_join
from rxmart.plans.patients import should_use_bitmaps, get_patient_bitmaps
from rxmart.scope import FULL_SCOPE, Scope

INSTITUTION_KEY = "institution_key"


def with_institution(df: DataFrame, mart: Mart) -> DataFrame:
    """Add each unit's `facility_code` (null if missing) and institution key."""
    return with_institution_key(df.join(_get_facility_codes(mart), "unit_id", "left"))


def _get_facility_codes(mart: Mart) -> DataFrame:
    return mart.rows(tables.DIM_UNIT, "unit_id", "facility_code")


def with_institution_key(df: DataFrame) -> DataFrame:
    """Add the institution key to a DataFrame that already has `unit_id` and `facility_code`."""
    facility_code = null_if_empty("facility_code")
    return df.withColumns(
        {
            "facility_code": facility_code,
            INSTITUTION_KEY: coalesce(facility_code, unit_label(col("unit_id"))),
        }
    )


def attendance(mart: Mart, scope: Scope, *columns: str) -> DataFrame:
    """Return patients who received signed documents, with the unit and its institution.

    The data can be heavily skewed by unit. From the source, the facility code comes with the
    existing unit join; a stored fact uses a skew join that spreads hot units across tasks.
    """
    fact = tables.UNIT_PATIENT_DAILY
    columns = ("patient_id", "unit_id", *columns)
    if not mart.holds(fact):
        return with_institution_key(
            mart.rows(fact, *columns, "facility_code", scope=scope)
        )
    return with_institution_key(
        join_chain(
            [mart.rows(fact, *columns, scope=scope), _get_facility_codes(mart)], {}
        )
    )


def get_unit_details(mart: Mart) -> DataFrame:
    """Return each unit's name, facility code and state, with empty names and codes as null."""
    return mart.table(tables.DIM_UNIT).select(
        "unit_id",
        null_if_empty("unit_name").alias("unit_name"),
        null_if_empty("facility_code").alias("facility_code"),
        known_state("unit_state").alias("state"),
    )


def summarise_institutions(
    patient_counts: DataFrame, mart: Mart, *extra_aggs: Column
) -> DataFrame:
    """Aggregate per-unit `patients` counts and totals (null `unit_id`) to one row per institution.

    Member units may differ in name and state; taking the maximum keeps the result deterministic.
    """
    return (
        patient_counts.join(get_unit_details(mart), "unit_id", "left")
        .groupBy(INSTITUTION_KEY)
        .agg(
            F.max("unit_name").alias("name"),
            F.max("facility_code").alias("facility_code"),
            F.max("state").alias("state"),
            count("unit_id").alias("units"),
            F.max(when(isnull("unit_id"), col("patients"))).alias("patients"),
            *extra_aggs,
        )
    )


def active_links(mart: Mart) -> DataFrame:
    """Return active doctor-institution links, with one row per doctor and member unit."""
    links = mart.rows(tables.DOCTOR_UNITS, "doctor_id", "unit_id", "active")
    return with_institution(links.filter(is_yes("active")), mart).drop("active")


def institutions(mart: Mart, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Return institutions with their counts of attending units and distinct patients in scope.

    `doctors` is based on currently active links, regardless of scope. Patients are scanned once,
    from the monthly bitmaps if possible: two grouping sets yield each institution's distinct
    units and the union of their patients.
    """
    if should_use_bitmaps(mart, tables.UNIT_PATIENT_DAILY, scope):
        unit_bitmaps = get_patient_bitmaps(
            mart, tables.UNIT_PATIENT_DAILY, "unit_id", scope=scope
        )
        bitmaps = with_institution_key(
            skew_join(unit_bitmaps, _get_facility_codes(mart), how="left")
        )
    else:
        bitmaps = encode_raw_ids(attendance(mart, scope), "patient_id")
    grouped = bitmaps.groupingSets(
        [[INSTITUTION_KEY, "unit_id"], [INSTITUTION_KEY, *WORD_KEYS]],
        INSTITUTION_KEY,
        "unit_id",
        *WORD_KEYS,
    )
    patient_count = bitmap_cardinality(when(isnull("unit_id"), col("bits"))).alias(
        "patients"
    )
    counts = (
        grouped.agg(union_bits()).groupBy(INSTITUTION_KEY, "unit_id").agg(patient_count)
    )
    doctor_counts = (
        active_links(mart)
        .groupBy(INSTITUTION_KEY)
        .agg(count_distinct("doctor_id").alias("doctors"))
    )
    return (
        summarise_institutions(counts, mart)
        .join(doctor_counts, INSTITUTION_KEY, "left")
        .fillna(0, ["doctors"])
        .select(tables.SNAP_INSTITUTIONS.columns)
    )
