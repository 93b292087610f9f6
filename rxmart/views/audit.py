"""Audit rankings. Each row includes the key for the corresponding drill-down view."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, desc

from rxmart import tables
from rxmart.functions.numbers import isin_with_pushdown
from rxmart.markers import ALL_STATES
from rxmart.mart import Mart
from rxmart.operators.bitmaps import count_members
from rxmart.operators.merge import sum_by_key
from rxmart.operators.ranking import top_k
from rxmart.operators.totals import select_level
from rxmart.plans.facts import get_peak_day, aggregate_daily_activity
from rxmart.plans.institutions import INSTITUTION_KEY, institutions
from rxmart.plans.patients import get_patient_bitmaps
from rxmart.scope import FULL_SCOPE, Scope

DEFAULT_LIMIT = 20
MAX_LIMIT = 500

Limit = float | str | None


def clamp_limit(limit: Limit) -> int:
    """Clamp `limit` to an integer from 1 to `MAX_LIMIT`; use the default if missing or invalid."""
    try:
        return min(max(math.trunc(float(limit)), 1), MAX_LIMIT)
    except (TypeError, ValueError, OverflowError):
        return DEFAULT_LIMIT


def read_doctor_type_counts(mart: Mart, scope: Scope, *columns: str) -> DataFrame:
    """Read document counts by doctor, state and type, using the snapshot if no period is given."""
    use_snapshot = mart.answers_from(tables.SNAP_DOCTOR_TYPE, scope)
    table = tables.SNAP_DOCTOR_TYPE if use_snapshot else tables.DOCTOR_TYPE_DAILY
    return mart.rows(table, *columns, scope=scope)


def _read_doctors(mart: Mart) -> DataFrame:
    return mart.rows(
        tables.DIM_DOCTOR, "doctor_id", "license_no", "license_state", "name"
    )


def _rank_doctors(
    scores: DataFrame, mart: Mart, limit: Limit, *measures: str
) -> DataFrame:
    """Rank registered doctors by `measures`, descending. Each registration is ranked separately."""
    order_by = [*map(desc, measures), "doctor_id"]
    return top_k(
        _read_doctors(mart).join(scores, "doctor_id"), order_by, clamp_limit(limit)
    )


def rank_by_documents(
    mart: Mart, scope: Scope = FULL_SCOPE, limit: Limit = None
) -> DataFrame:
    """Rank doctors by documents issued, including unsigned and cancelled ones."""
    scores = sum_by_key(
        read_doctor_type_counts(mart, scope, "doctor_id", "documents"), ["doctor_id"]
    )
    return _rank_doctors(scores, mart, limit, "documents")


def rank_by_patients(
    mart: Mart, scope: Scope = FULL_SCOPE, limit: Limit = None
) -> DataFrame:
    """Rank doctors by exact distinct patient count."""
    if mart.answers_from(tables.SNAP_DOCTOR_PATIENTS, scope):
        return _rank_by_patients_from_snapshot(mart, scope.state, clamp_limit(limit))
    bitmaps = get_patient_bitmaps(
        mart, tables.DOCTOR_PATIENT_DAILY, "doctor_id", scope=scope
    )
    return _rank_doctors(
        count_members(bitmaps, "patients", ["doctor_id"]), mart, limit, "patients"
    )


def _rank_by_patients_from_snapshot(
    mart: Mart, state: str | None, limit: int
) -> DataFrame:
    """Rank doctors from the snapshot's top rows, looking up only those doctors.

    Unregistered doctors are dropped. If too few remain, retry with more rows and finally fall back
    to the whole snapshot, so the result always matches the full join.
    """
    level = ALL_STATES if state is None else state
    for top_n in mart.leaders(tables.SNAP_DOCTOR_PATIENTS, level, limit):
        doctor_ids = [
            doctor_id for (doctor_id,) in top_n.rows.select("doctor_id").collect()
        ]
        registered = _read_doctors(mart).filter(
            isin_with_pushdown(col("doctor_id"), doctor_ids)
        )
        if top_n.is_whole or len(registered.select("doctor_id").collect()) >= limit:
            candidates = registered.join(
                broadcast(top_n.rows.drop("state")), "doctor_id"
            )
            return top_k(candidates, [desc("patients"), "doctor_id"], limit)
    scores = select_level(
        mart.table(tables.SNAP_DOCTOR_PATIENTS), "state", state, ALL_STATES
    )
    return _rank_doctors(scores.drop("state"), mart, limit, "patients")


def rank_by_peak_day(
    mart: Mart, scope: Scope = FULL_SCOPE, limit: Limit = None
) -> DataFrame:
    """Rank doctors by their peak day of signed documents, combining all states in scope."""
    peaks = get_peak_day(
        aggregate_daily_activity(mart, ["doctor_id"], scope), ["doctor_id"]
    )
    return _rank_doctors(peaks, mart, limit, "documents", "patients")


def rank_by_peak_day_all_time(
    mart: Mart, state: str | None = None, limit: Limit = None
) -> DataFrame:
    """Rank doctors by their precomputed peak day within a single state.

    A doctor who worked in two states on one day can rank lower here than in `rank_by_peak_day`.
    """
    state_peaks = Scope(state=state).apply(mart.table(tables.PEAK_DAYS))
    peaks = get_peak_day(state_peaks, ["doctor_id"], "state").drop("state")
    return _rank_doctors(peaks, mart, limit, "documents", "patients")


def _rank_institutions(rows: DataFrame, limit: Limit) -> DataFrame:
    named = rows.withColumn("name", coalesce("name", INSTITUTION_KEY))
    return top_k(named, [desc("patients"), INSTITUTION_KEY], clamp_limit(limit))


def rank_institutions(
    mart: Mart, scope: Scope = FULL_SCOPE, limit: Limit = None
) -> DataFrame:
    """Rank institutions by distinct patients, counting only their units in the scope's state."""
    return _rank_institutions(institutions(mart, scope), limit)


def rank_institutions_all_time(
    mart: Mart, state: str | None = None, limit: Limit = None
) -> DataFrame:
    """Rank institutions by their precomputed distinct patient count.

    A multi-state institution is counted in full and listed under its maximum `state` value. If the
    snapshot is published, only its top rows are read.
    """
    if top_n := next(
        mart.leaders(tables.SNAP_INSTITUTIONS, state, clamp_limit(limit)), None
    ):
        return _rank_institutions(top_n.rows, limit)
    snapshot = mart.table(tables.SNAP_INSTITUTIONS)
    return _rank_institutions(Scope(state=state).apply(snapshot), limit)
