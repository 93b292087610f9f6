"""All-time aggregates that let views avoid scanning the full history of the daily facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, desc, trim

from rxmart import tables
from rxmart.functions.numbers import total
from rxmart.functions.text import fill_not_informed
from rxmart.markers import ALL_STATES, ALL_TYPES, STATUS_AVAILABLE, STATUS_USED
from rxmart.mart import Mart
from rxmart.operators.bitmaps import count_members
from rxmart.operators.merge import sum_by_key
from rxmart.operators.ranking import top_k_per_group
from rxmart.operators.totals import with_totals, with_partition_local_totals
from rxmart.plans.inputs import PlanInputs
from rxmart.plans.patients import get_patient_bitmaps
from rxmart.plans.workforce import with_person
from rxmart.scope import FULL_SCOPE, Scope
from rxmart.storage import Table

MAX_STORED_MEDICATIONS = 100


def _aggregate_all_time(mart: Mart, fact: Table, snapshot: Table) -> DataFrame:
    return sum_by_key(mart.rows(fact, *snapshot.columns), snapshot.keys)


def _rollup_or_fact(mart: Mart, rollup: Table) -> Table:
    return rollup if mart.holds(rollup) else tables.ROLLUPS[rollup]


def doctor_type(mart: Mart) -> DataFrame:
    return _aggregate_all_time(mart, tables.DOCTOR_TYPE_DAILY, tables.SNAP_DOCTOR_TYPE)


def specialty(mart: Mart) -> DataFrame:
    return _aggregate_all_time(mart, tables.SPECIALTY_DAILY, tables.SNAP_SPECIALTY)


def doctor_patients(mart: Mart) -> DataFrame:
    """Count distinct patients per doctor, by state and across all states."""
    bitmaps = get_patient_bitmaps(
        mart, tables.DOCTOR_PATIENT_DAILY, "doctor_id", "state"
    )
    patient_counts = count_members(
        bitmaps, "patients", ["doctor_id", "state"], ["doctor_id"]
    )
    return patient_counts.fillna({"state": ALL_STATES})


def count_by_specialty_entry(
    mart: Mart, scope: Scope, *keys: str, counts: Table = tables.SPECIALTY_DAILY
) -> DataFrame:
    """Count documents by specialty entry and keys, adding its trimmed name and `person_id`."""
    keys = ("specialty_id", *keys)
    document_counts = sum_by_key(
        mart.rows(counts, *keys, "documents", scope=scope), keys
    )
    enriched_counts = document_counts.join(
        mart.table(tables.DIM_SPECIALTY), "specialty_id"
    )
    return with_person(enriched_counts, mart).withColumn(
        "specialty", fill_not_informed(trim("specialty"))
    )


def workforce_measures() -> list[Column]:
    return [count_distinct("person_id").alias("persons"), total("documents")]


def specialty_workforce(mart: Mart) -> DataFrame:
    """Count issuing persons and documents per specialty name, by state and across all states."""
    counts_table = _rollup_or_fact(mart, tables.SNAP_SPECIALTY)
    entry_counts = count_by_specialty_entry(
        mart, FULL_SCOPE, "state", counts=counts_table
    )
    return with_totals(
        entry_counts, ["specialty"], {"state": ALL_STATES}, *workforce_measures()
    )


def medication_top(mart: Mart, k: int = MAX_STORED_MEDICATIONS) -> DataFrame:
    """Return the `k` most prescribed medications by state and type, by each alone, and overall.

    Pre-aggregates across months so that only distinct combinations expand to the four grouping sets.
    """
    total_labels = {"state": ALL_STATES, "type_code": ALL_TYPES}
    keys = [*total_labels, "medication"]
    counts_table = _rollup_or_fact(mart, tables.MEDICATION_TOTALS)
    items = mart.rows(counts_table, *keys, "items")
    if "month" in counts_table.keys:
        items = sum_by_key(items, keys)
    item_counts = with_partition_local_totals(
        items, ["medication"], total_labels, total("items")
    )
    return top_k_per_group(
        item_counts, list(total_labels), [desc("items"), "medication"], k
    )


def number_pool(inputs: PlanInputs) -> DataFrame:
    """Count available and used reserved numbers per registered doctor and type.

    Numbers with any other status are excluded from both counts but still produce a pool row.
    """
    status = col("status")
    pools = (
        inputs.source.table("reserved_numbers")
        .groupBy("doctor_id", "type_code")
        .agg(
            count_if(status == STATUS_AVAILABLE).alias("available"),
            count_if(status == STATUS_USED).alias("used"),
        )
    )
    return pools.join(
        inputs.source.table("doctors").select("doctor_id", "state"), "doctor_id"
    )
