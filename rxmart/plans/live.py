"""A mart that is derived from the source on demand."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from rxmart import tables
from rxmart.operators.merge import sum_by_key
from rxmart.plans import (
    dimensions,
    facts,
    institutions,
    medications,
    snapshots,
    workforce,
)
from rxmart.plans.documents import DOCUMENTS, documents
from rxmart.plans.inputs import PlanInputs
from rxmart.scope import FULL_SCOPE, Scope
from rxmart.sources import Source
from rxmart.storage import Table

# Plans that take (inputs, columns, scope) and return rows not yet aggregated by the table's key.
_ADDITIVE_PLANS = {
    tables.DOCUMENTS_DAILY: facts.every_document,
    tables.PLATFORM_DAILY: facts.every_document,
    tables.VERSION_DAILY: facts.every_document,
    tables.SPECIALTY_DAILY: facts.specialty_documents,
    tables.DOCTOR_DAILY: facts.doctor_documents,
    tables.DOCTOR_TYPE_DAILY: facts.doctor_documents,
    tables.DOCTOR_PATIENT_DAILY: facts.doctor_patients,
    tables.UNIT_PATIENT_DAILY: facts.unit_patients,
    tables.MEDICATION_MONTHLY: facts.prescribed_items,
}

# Plans that take (inputs, columns, scope) and return one row per key.
_KEYED_PLANS = {
    DOCUMENTS: documents,
    tables.DIM_DOCTOR: dimensions.doctors,
    tables.DIM_UNIT: dimensions.units,
    tables.EMISSIONS: facts.doctor_documents,
    tables.SIGNUPS_DAILY: workforce.signups_daily,
    tables.ISSUERS_MONTHLY: workforce.issuers_monthly,
}

# Plans that take (inputs) and return the full table.
_FULL_TABLE_PLANS = {
    tables.DIM_DATE: dimensions.dates,
    tables.DIM_STATE: dimensions.states,
    tables.DIM_TYPE: dimensions.types,
    tables.DIM_SPECIALTY: dimensions.specialties,
    tables.SYNONYMS: medications.synonyms,
    tables.CATEGORIES: medications.categories,
    tables.DOCTOR_UNITS: facts.doctor_units,
    tables.MONTHLY_PEAKS: facts.monthly_peaks,
    tables.PEAK_DAYS: facts.peak_days,
    tables.DOCTOR_CENSUS: workforce.census,
    tables.ACTIVITY_SPANS: workforce.activity_spans,
    tables.SNAP_DOCTOR_TYPE: snapshots.doctor_type,
    tables.SNAP_DOCTOR_PATIENTS: snapshots.doctor_patients,
    tables.SNAP_INSTITUTIONS: institutions.institutions,
    tables.SNAP_SPECIALTY: snapshots.specialty,
    tables.SNAP_SPECIALTY_WORKFORCE: snapshots.specialty_workforce,
    tables.SNAP_MEDICATION_TOP: snapshots.medication_top,
    tables.NUMBER_POOL: snapshots.number_pool,
}


class LiveMart(PlanInputs):
    """A mart that exposes every table as a lazy plan over the operational source.

    Loads materialise these plans; views can also run ad hoc queries on them without a load.
    Tables in `computed` are reused instead of being recomputed.
    """

    def __init__(
        self,
        source: Source,
        today: date | None = None,
        computed: Mapping[Table, DataFrame] | None = None,
        calendar_start: date = dimensions.CALENDAR_START,
    ):
        self.spark = source.spark
        self.source = source
        self.today = today or date.today()
        self.calendar_start = calendar_start
        self.hot_keys = source.known_hot_keys()
        self._computed = dict(computed or {})

    def over(self, source: Source) -> LiveMart:
        """Return a mart over another source with the same calendar range."""
        return LiveMart(source, self.today, calendar_start=self.calendar_start)

    def holding(self, computed: Mapping[Table, DataFrame]) -> LiveMart:
        """Return a copy of this mart with additional precomputed tables."""
        computed = {**self._computed, **computed}
        return LiveMart(self.source, self.today, computed, self.calendar_start)

    def holds(self, table: Table) -> bool:
        return table in self._computed

    def table(self, table: Table, scope: Scope = FULL_SCOPE) -> DataFrame:
        if self.holds(table):
            return scope.apply(self._computed[table])
        if table in _FULL_TABLE_PLANS:
            return scope.apply(_FULL_TABLE_PLANS[table](self).select(table.columns))
        df = self.rows(table, *table.columns, scope=scope)
        return sum_by_key(df, table.keys) if table in _ADDITIVE_PLANS else df

    def rows(self, table: Table, *columns: str, scope: Scope = FULL_SCOPE) -> DataFrame:
        scope = scope.at_grain(table.columns)
        if self.holds(table) or table in _FULL_TABLE_PLANS:
            return self.table(table, scope).select(*columns)
        plan = _ADDITIVE_PLANS.get(table) or _KEYED_PLANS[table]
        return plan(self, columns, scope).select(*columns)
