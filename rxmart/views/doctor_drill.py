"""Audit drill-downs on doctors. Patient ids and document contents are never returned.

Without a `doctor_id`, each view returns results for all doctors.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    lit,
    sort_array,
)

from rxmart import tables
from rxmart.functions.dates import millisecond_text
from rxmart.functions.text import is_yes, unit_label
from rxmart.mart import Mart
from rxmart.operators.bitmaps import count_members, bitmap_cardinality, with_first_seen
from rxmart.operators.merge import union_by_name, sum_by_key
from rxmart.operators.ranking import with_row_number, top_k_per_group
from rxmart.operators.series import running_total, sum_by_month
from rxmart.operators.shares import group_small_slices
from rxmart.plans.facts import get_peak_day, aggregate_daily_activity
from rxmart.plans.institutions import get_unit_details
from rxmart.plans.patients import get_patient_bitmaps
from rxmart.scope import FULL_SCOPE, Scope
from rxmart.storage.scratch import materialize
from rxmart.views.labels import (
    sum_documents_by_type_name,
    create_constant_row,
    with_type_name,
)

MAX_LISTED_DOCUMENTS = 1000

DoctorId = int | str | None
Day = date | str | None


def parse_doctor_id(doctor_id: int | str) -> int:
    if not re.fullmatch(r"[0-9]+", str(doctor_id)) or not 0 < int(doctor_id) < 2**63:
        raise ValueError(f"a doctor id is a positive integer, not {doctor_id!r}")
    return int(doctor_id)


def parse_day(day: date | str) -> date:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(day)):
        raise ValueError(f"a day is written yyyy-MM-dd, not {day!r}")
    return date.fromisoformat(str(day))


def _filter_by_doctor(df: DataFrame, doctor_id: DoctorId) -> DataFrame:
    if doctor_id is None:
        return df
    return df.filter(col("doctor_id") == parse_doctor_id(doctor_id))


def _build_day_scope(day: Day) -> Scope:
    return FULL_SCOPE if day is None else Scope(parse_day(day), parse_day(day))


def _read_signed_documents(
    mart: Mart, doctor_id: DoctorId, day: Day, *columns: str
) -> DataFrame:
    df = mart.rows(
        tables.EMISSIONS,
        "doctor_id",
        "day",
        "signed",
        *columns,
        scope=_build_day_scope(day),
    )
    return _filter_by_doctor(df, doctor_id).filter(is_yes("signed"))


def profile(mart: Mart, doctor_id: DoctorId = None) -> DataFrame:
    """Return name, licence, status and the sorted names of all specialty entries, active or not."""
    entries_df = _filter_by_doctor(
        mart.rows(tables.DIM_SPECIALTY, "doctor_id", "specialty"), doctor_id
    )
    specialties_df = entries_df.groupBy("doctor_id").agg(
        sort_array(collect_list("specialty")).alias("specialties")
    )
    return (
        _filter_by_doctor(mart.table(tables.DIM_DOCTOR), doctor_id)
        .drop("person_id")
        .join(specialties_df, "doctor_id", "left")
        .withColumn("specialties", coalesce("specialties", array()))
    )


def type_mix(
    mart: Mart, doctor_id: DoctorId = None, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count documents by type name, grouping small slices together."""
    columns = ("doctor_id", "type_code", "documents")
    daily_df = mart.rows(tables.DOCTOR_TYPE_DAILY, *columns, scope=scope.any_type())
    by_type_df = sum_documents_by_type_name(
        _filter_by_doctor(daily_df, doctor_id), mart, "doctor_id"
    )
    return (
        group_small_slices(by_type_df, "type_name", "documents", ["doctor_id"])
        .drop("start_pct", "end_pct")
        .withColumnsRenamed({"total": "total_documents", "slices": "type_names"})
    )


def documents_by_month(
    mart: Mart, doctor_id: DoctorId = None, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count documents of all types per month, with a running total."""
    columns = ("doctor_id", "day", "documents")
    daily_df = mart.rows(tables.DOCTOR_TYPE_DAILY, *columns, scope=scope.any_type())
    monthly_df = sum_by_month(
        _filter_by_doctor(daily_df, doctor_id), "documents", ["doctor_id"]
    )
    return running_total(monthly_df, "documents", ["doctor_id"])


def patients_by_month(
    mart: Mart, doctor_id: DoctorId = None, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count distinct patients per month and over the whole period (not a sum of the months)."""
    bitmaps_df = _read_monthly_patient_bitmaps(mart, doctor_id, scope)
    counts_df = count_members(
        bitmaps_df, "patients", ["doctor_id", "month"], ["doctor_id"]
    )
    # The maximum is the period total, since no monthly count can exceed the rollup row.
    total_patients = F.max("patients").over(Window.partitionBy("doctor_id"))
    return counts_df.withColumn("total_patients", total_patients).filter(
        isnotnull("month")
    )


def patient_growth(
    mart: Mart, doctor_id: DoctorId = None, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count distinct, new (first seen in the period) and cumulative distinct patients per month.

    A typical practice has returning patients, so this highlights doctors who only issue to new ones.
    """
    bitmaps_df = with_first_seen(
        _read_monthly_patient_bitmaps(mart, doctor_id, scope), ["doctor_id"], "month"
    )
    counts_df = bitmaps_df.groupBy("doctor_id", "month").agg(
        bitmap_cardinality().alias("patients"),
        bitmap_cardinality("first_seen").alias("new_patients"),
    )
    cumulative_df = running_total(counts_df, "new_patients", ["doctor_id"])
    return cumulative_df.withColumnRenamed("running_total", "patients_so_far")


def _read_monthly_patient_bitmaps(
    mart: Mart, doctor_id: DoctorId, scope: Scope
) -> DataFrame:
    doctor_filter = (
        None if doctor_id is None else col("doctor_id") == parse_doctor_id(doctor_id)
    )
    fact = tables.DOCTOR_PATIENT_DAILY
    return get_patient_bitmaps(
        mart, fact, "doctor_id", "month", scope=scope, only=doctor_filter
    )


def day_summary(mart: Mart, doctor_id: DoctorId = None, day: Day = None) -> DataFrame:
    """Count signed documents and distinct patients per day, zero-filling an empty requested day."""
    daily_df = _filter_by_doctor(
        aggregate_daily_activity(mart, ["doctor_id"], _build_day_scope(day)), doctor_id
    )
    if doctor_id is None or day is None:
        return daily_df
    placeholder_df = create_constant_row(
        mart, doctor_id=parse_doctor_id(doctor_id), day=parse_day(day)
    )
    return sum_by_key(union_by_name([daily_df, placeholder_df]), ["doctor_id", "day"])


def day_type_mix(mart: Mart, doctor_id: DoctorId = None, day: Day = None) -> DataFrame:
    """Count each day's signed documents by type name, ranked by descending count."""
    keys = ("doctor_id", "day")
    signed_df = _read_signed_documents(mart, doctor_id, day, "type_code").withColumn(
        "documents", lit(1)
    )
    by_type_df = sum_documents_by_type_name(signed_df, mart, *keys)
    ranked_df = with_row_number(
        by_type_df, [desc("documents"), asc_nulls_last("type_name")], keys
    )
    return ranked_df.select(*keys, "position", "type_name", "documents")


def day_documents(
    mart: Mart,
    doctor_id: DoctorId = None,
    day: Day = None,
    limit: int = MAX_LISTED_DOCUMENTS,
) -> DataFrame:
    """Return the first `limit` signed documents by issue time on `day` (default: the peak day)."""
    columns = (
        "document_id",
        "issued_at",
        "type_code",
        "unit_id",
        "state",
        "cancelled",
        "qr_code",
    )
    documents_df = _read_signed_documents(mart, doctor_id, day, *columns)
    if day is None:
        if not mart.holds(tables.EMISSIONS):
            # The documents are read twice; materialize them so the source joins run only once.
            documents_df = materialize(documents_df, "signed-documents")
        keys = ["doctor_id", "day"]
        daily_df = documents_df.groupBy(keys).agg(count("*").alias("documents"))
        documents_df = documents_df.join(
            get_peak_day(daily_df, ["doctor_id"]).select(keys), keys
        )
    earliest_df = top_k_per_group(
        with_type_name(documents_df, mart),
        ["doctor_id"],
        ["issued_at", "document_id"],
        limit,
    )
    return earliest_df.join(
        get_unit_details(mart).drop("state"), "unit_id", "left"
    ).select(
        "doctor_id",
        "position",
        "qr_code",
        millisecond_text(col("issued_at")).alias("issued_text"),
        "type_name",
        coalesce("unit_name", unit_label(col("unit_id"))).alias("unit_name"),
        "facility_code",
        "state",
        "signed",
        "cancelled",
    )
