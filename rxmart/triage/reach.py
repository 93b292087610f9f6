"""Estimate distinct patients per institution for any month range without the patient-level fact.

Monthly distinct counts are not additive, but HyperLogLog sketches can be merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    substring,
)

from rxmart.functions.dates import month_of
from rxmart.plans import LiveMart
from rxmart.plans.facts import unit_patients
from rxmart.plans.institutions import INSTITUTION_KEY, with_institution_key
from rxmart.scope import FULL_SCOPE, Scope
from rxmart.storage import ByCalendar, Store, Table

# 2**12 registers: at most 4 KB per sketch, for a standard error of 1.6%.
SKETCH_BITS = 12

PATIENT_SKETCHES = Table(
    "institution_patient_sketches",
    "month string, institution_key string, documents bigint, sketch binary",
    ("month", INSTITUTION_KEY),
    ByCalendar("month", "year"),
)


def signed_visits(live: LiveMart) -> DataFrame:
    """Return one row per signed document that has a patient, with its day and institution."""
    return with_institution_key(
        unit_patients(live, ["unit_id", "facility_code", "day"], FULL_SCOPE)
    )


def load_patient_sketches(live: LiveMart, store: Store) -> None:
    """Write the signed document count and a patient HLL sketch per institution and month."""
    sketches = (
        signed_visits(live)
        .groupBy(month_of("day"), INSTITUTION_KEY)
        .agg(
            count("*").alias("documents"),
            hll_sketch_agg("patient_id", SKETCH_BITS).alias("sketch"),
        )
    )
    store.replace(PATIENT_SKETCHES, sketches)


def _build_estimate_columns() -> list[Column]:
    """Build the document count and patient estimate aggregates.

    Each counted document has one patient, so the estimate is capped at the document count.
    """
    documents = F.sum("documents")
    patients = least(hll_sketch_estimate(hll_union_agg("sketch")), documents)
    return [documents.alias("documents"), patients.alias("patients")]


def estimate_patients_in_period(store: Store, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Return exact document and estimated patient counts per institution, over whole months."""
    sketches = scope.period_only().apply(
        store.read(PATIENT_SKETCHES, scope.start, scope.end)
    )
    return sketches.groupBy(INSTITUTION_KEY).agg(*_build_estimate_columns())


def estimate_patients_by_year(store: Store) -> DataFrame:
    """Return exact document and estimated patient counts per institution and calendar year.

    Rows with `period` 'all' hold the all-time totals.
    """
    periods = explode(array(substring("month", 1, 4), lit("all")))
    sketches = store.read(PATIENT_SKETCHES).withColumn("period", periods)
    return sketches.groupBy(INSTITUTION_KEY, "period").agg(*_build_estimate_columns())
