"""Plans for the document fact tables.

Functions that take `columns` and `scope` return a fact's rows before the final aggregation.
Loads aggregate them by the table's full key; views aggregate them by the columns they display.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull, lit

from rxmart import tables
from rxmart.functions.dates import month_of
from rxmart.functions.numbers import total
from rxmart.functions.text import fill_missing_flag, is_yes, medication_text
from rxmart.mart import Mart
from rxmart.operators.lookups import join_chain
from rxmart.operators.merge import union_by_name
from rxmart.operators.ranking import min_row_per_group
from rxmart.plans.documents import DOCUMENTS
from rxmart.plans.inputs import PlanInputs
from rxmart.scope import FULL_SCOPE, Scope


def _select_documents(
    inputs: PlanInputs, columns: Collection[str], scope: Scope, *non_null_columns: str
) -> DataFrame:
    """Return the documents in scope, excluding those with a null in any of `non_null_columns`."""
    df = inputs.rows(DOCUMENTS, *sorted({*columns, *non_null_columns}), scope=scope)
    for name in non_null_columns:
        df = df.filter(isnotnull(name))
    return df


def every_document(
    inputs: PlanInputs, columns: Collection[str], scope: Scope
) -> DataFrame:
    """Return one row per document, even without a visit or doctor, with flags cast to 0 or 1."""
    flags = {
        name: is_yes(name).cast("long")
        for name in ("signed", "cancelled")
        if name in columns
    }
    return _select_documents(inputs, columns, scope).withColumns(flags)


def doctor_documents(
    inputs: PlanInputs, columns: Collection[str], scope: Scope
) -> DataFrame:
    """Return documents with a `doctor_id`, even if the link is inactive or the doctor unknown."""
    return _select_documents(inputs, columns, scope, "doctor_id")


def doctor_patients(
    inputs: PlanInputs, columns: Collection[str], scope: Scope
) -> DataFrame:
    """Return signed and unsigned documents that have both a doctor and a patient."""
    return _select_documents(inputs, columns, scope, "doctor_id", "patient_id")


def unit_patients(
    inputs: PlanInputs, columns: Collection[str], scope: Scope
) -> DataFrame:
    """Return signed documents that have both a known unit and a patient."""
    df = _select_documents(
        inputs, {*columns, "signed"}, scope, "known_unit_id", "patient_id"
    )
    return df.filter(is_yes("signed"))


def specialty_documents(
    inputs: PlanInputs, columns: Collection[str], scope: Scope
) -> DataFrame:
    """Count each doctor's documents once per active specialty entry of that doctor.

    Documents are pre-aggregated by doctor before the join fans out, avoiding skew on busy doctors.
    """
    keys = ["doctor_id", *[name for name in ("day", "state") if name in columns]]
    doctor_daily = inputs.rows(tables.DOCTOR_DAILY, *keys, "documents", scope=scope)
    active_specialties = inputs.source.table("doctor_specialties").filter(
        is_yes("active")
    )
    return (
        doctor_daily.groupBy(keys)
        .agg(total("documents"))
        .join(active_specialties, "doctor_id")
    )


def prescribed_items(
    inputs: PlanInputs, columns: Collection[str], scope: Scope
) -> DataFrame:
    """Return prescription lines with the month, state and type of their document.

    Lines are pre-aggregated by raw text because normalisation is expensive. This is skipped at the
    full grain of month, state and type, where too few lines share a text to justify the shuffle.
    """
    dimension_columns = [name for name in ("state", "type_code") if name in columns]
    month_columns = [month_of("day")] if "month" in columns else []
    documents = inputs.rows(
        DOCUMENTS, "document_id", "day", *dimension_columns, scope=scope
    )
    if bucketed_lines := inputs.source.bucketed("prescription_lines"):
        items = bucketed_lines.join(documents, "inner")
    else:
        lines = inputs.source.table("prescription_lines")
        items = join_chain([lines, documents], inputs.hot_keys, "inner")
    keys = [*month_columns, *dimension_columns, "medication"]
    if len(keys) == len(tables.MEDICATION_MONTHLY.keys):
        item_counts = items.select(*keys, lit(1).cast("long").alias("items"))
    else:
        item_counts = items.groupBy(keys).agg(count("*").alias("items"))
    return item_counts.withColumn("medication", medication_text("medication"))


def doctor_units(inputs: PlanInputs) -> DataFrame:
    """Deduplicate links by doctor and unit, keeping the earliest (lowest `link_id`)."""
    links = inputs.source.table("unit_links")
    earliest_links = min_row_per_group(links, ["doctor_id", "unit_id"], ["link_id"])
    return earliest_links.withColumn("active", fill_missing_flag("active"))


def aggregate_daily_activity(
    mart: Mart, keys: Sequence[str], scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count signed `documents` and distinct `patients` by day and keys (doctor, optionally state).

    Patients of unsigned documents are included, so they can outnumber the documents. The mart
    stores the two separately for privacy; from the source, both are computed in a single pass.
    """
    keys, scope = [*keys, "day"], scope.any_type()
    count_patients = count_distinct
    if isinstance(mart, PlanInputs) and not mart.holds(tables.EMISSIONS):
        df = doctor_documents(mart, [*keys, "signed", "patient_id"], scope)
        # Few documents share a day and a patient, so pre-aggregating is not worth an extra shuffle.
        df = df.select(*keys, "signed", "patient_id").repartition(*keys)
    else:
        emissions = mart.rows(tables.EMISSIONS, *keys, "signed", scope=scope)
        patients = mart.rows(
            tables.DOCTOR_PATIENT_DAILY, *keys, "patient_id", scope=scope
        )
        df = union_by_name([emissions, patients])
        if "state" in keys and mart.holds(tables.DOCTOR_PATIENT_DAILY):
            # Patients are already unique at the stored fact's grain; a plain count saves a shuffle.
            count_patients = count
    return df.groupBy(keys).agg(
        count_if(is_yes("signed")).alias("documents"),
        count_patients("patient_id").alias("patients"),
    )


def get_peak_day(
    daily_counts: DataFrame, keys: Sequence[str], *tie_breakers: str
) -> DataFrame:
    """Return each group's row with the most `documents` (earliest on ties; none if all are 0)."""
    documents = col("documents")
    return min_row_per_group(
        daily_counts.filter(documents > 0), keys, [-documents, "day", *tie_breakers]
    )


def monthly_peaks(inputs: PlanInputs) -> DataFrame:
    """Return the day with the most signed documents per doctor, state and month."""
    keys = ["doctor_id", "state"]
    return get_peak_day(
        aggregate_daily_activity(inputs, keys).select("*", month_of("day")),
        [*keys, "month"],
    )


def peak_days(inputs: PlanInputs) -> DataFrame:
    """Return the day with the most signed documents per doctor and state.

    Uses the monthly peaks when available, so refreshing a few months does not rescan the others.
    """
    keys = ["doctor_id", "state"]
    if inputs.holds(tables.MONTHLY_PEAKS):
        return get_peak_day(inputs.table(tables.MONTHLY_PEAKS), keys)
    return get_peak_day(aggregate_daily_activity(inputs, keys), keys)
