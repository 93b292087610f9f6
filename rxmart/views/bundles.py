"""Dashboard entry points: each takes a page's filters and returns all of its result sets.

Without a period, a page is served from the all-time snapshots.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, to_json

from rxmart.mart import Mart
from rxmart.operators.merge import union_by_name
from rxmart.quality import summarise_daily_fact
from rxmart.scope import FULL_SCOPE, Scope
from rxmart.tables import LOAD_RUNS
from rxmart.views import (
    audit,
    doctor_drill,
    doctors,
    documents,
    institution_drill,
    medications,
    operations,
    pool,
    workplaces,
)


class Bundle(Mapping[str, DataFrame]):
    """Lazy mapping of result sets. Plans are built on access, so threads can plan in parallel."""

    def __init__(self, **plans: Callable[[], DataFrame]):
        self._plans = plans

    def __getitem__(self, name: str) -> DataFrame:
        return self._plans[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._plans)

    def __len__(self) -> int:
        return len(self._plans)


def documents_view(mart: Mart, scope: Scope = FULL_SCOPE) -> Bundle:
    def get_prescription_ranking(
        period_view: Callable, all_time_view: Callable
    ) -> DataFrame:
        filters = {"state": scope.state, "type_code": scope.type_code}
        return (
            all_time_view(mart, **filters).drop(*filters)
            if scope.all_time
            else period_view(mart, scope)
        )

    medication_views = medications.top_medications, medications.top_medications_all_time
    ingredient_views = medications.top_ingredients, medications.top_ingredients_all_time
    return Bundle(
        kpis=partial(documents.kpis, mart, scope),
        by_month=partial(documents.by_month, mart, scope),
        by_type=partial(documents.by_type, mart, scope),
        by_state=partial(documents.by_state, mart, scope),
        by_version=partial(documents.by_version, mart, scope),
        top_specialties=partial(documents.top_specialties, mart, scope),
        platform_by_month=partial(documents.platform_by_month, mart, scope),
        platform_matrix=partial(documents.platform_matrix, mart, scope),
        platform_share=partial(documents.platform_share, mart, scope),
        top_medications=partial(get_prescription_ranking, *medication_views),
        top_ingredients=partial(get_prescription_ranking, *ingredient_views),
    )


def doctors_view(
    mart: Mart, scope: Scope = FULL_SCOPE, today: date | None = None
) -> Bundle:
    return Bundle(
        kpis=partial(doctors.kpis, mart, scope.state),
        new_doctors_by_month=partial(doctors.new_doctors_by_month, mart, scope.state),
        issuers_by_state=partial(doctors.issuers_by_state, mart, scope),
        inactivity_bands=partial(doctors.inactivity_bands, mart, scope.state),
        issuers_by_month=partial(doctors.issuers_by_month, mart, scope),
        issuer_trend=partial(doctors.issuer_trend, mart, scope, today=today),
        specialty_workforce=partial(doctors.specialty_workforce, mart, scope),
    )


def pool_view(
    mart: Mart, scope: Scope = FULL_SCOPE, types: Collection[int] = pool.NUMBERED_TYPES
) -> Bundle:
    return Bundle(
        kpis=partial(pool.kpis, mart, scope, types),
        by_type=partial(pool.by_type, mart, scope.state),
        coverage=partial(pool.coverage, mart, scope, types),
        largest_pools=partial(pool.largest_pools, mart, scope.state),
        largest_consumers=partial(pool.largest_consumers, mart, scope.state),
    )


def audit_view(
    mart: Mart, scope: Scope = FULL_SCOPE, limit: audit.Limit = None
) -> Bundle:
    if scope.all_time:
        rank_peak_days = partial(
            audit.rank_by_peak_day_all_time, mart, scope.state, limit
        )
        rank_institutions = partial(
            audit.rank_institutions_all_time, mart, scope.state, limit
        )
    else:
        rank_peak_days = partial(audit.rank_by_peak_day, mart, scope, limit)
        rank_institutions = partial(audit.rank_institutions, mart, scope, limit)
    return Bundle(
        by_documents=partial(audit.rank_by_documents, mart, scope, limit),
        by_patients=partial(audit.rank_by_patients, mart, scope, limit),
        by_peak_day=rank_peak_days,
        institutions=rank_institutions,
    )


def build_doctor_view(
    mart: Mart, doctor_id: int | str, scope: Scope = FULL_SCOPE
) -> Bundle:
    doctor_id = doctor_drill.parse_doctor_id(doctor_id)
    return Bundle(
        profile=partial(doctor_drill.profile, mart, doctor_id),
        type_mix=partial(doctor_drill.type_mix, mart, doctor_id, scope),
        documents_by_month=partial(
            doctor_drill.documents_by_month, mart, doctor_id, scope
        ),
        patients_by_month=partial(
            doctor_drill.patients_by_month, mart, doctor_id, scope
        ),
        patient_growth=partial(doctor_drill.patient_growth, mart, doctor_id, scope),
        units=partial(workplaces.units_of_doctor, mart, doctor_id, scope),
    )


def build_doctor_day_view(mart: Mart, doctor_id: int | str, day: date | str) -> Bundle:
    doctor_id = doctor_drill.parse_doctor_id(doctor_id)
    day = doctor_drill.parse_day(day)
    return Bundle(
        profile=partial(doctor_drill.profile, mart, doctor_id),
        summary=partial(doctor_drill.day_summary, mart, doctor_id, day),
        type_mix=partial(doctor_drill.day_type_mix, mart, doctor_id, day),
        documents=partial(doctor_drill.day_documents, mart, doctor_id, day),
    )


def build_institution_view(mart: Mart, key: str, scope: Scope = FULL_SCOPE) -> Bundle:
    return Bundle(
        summary=partial(institution_drill.summary, mart, key, scope),
        patients_by_month=partial(
            institution_drill.patients_by_month, mart, key, scope
        ),
        units=partial(institution_drill.units, mart, key, scope),
        type_mix=partial(institution_drill.type_mix, mart, key, scope),
    )


def build_status_view(mart: Mart) -> Bundle:
    """Return the last load status and data freshness, shown in every page header."""
    return Bundle(
        last_load=lambda: operations.recent_loads(mart.table(LOAD_RUNS), limit=1),
        freshness=lambda: summarise_daily_fact(mart, states=0).select(
            "documents", "last_day"
        ),
    )


def overview(mart: Mart) -> Bundle:
    """Return four all-time front page panels, each with `position`, `label` and `figure`."""

    def build_workforce_panel() -> DataFrame:
        metrics = ("registrations", "signed_up", "active_30_days")
        rows = (
            struct(lit(i), lit(name), col(name)) for i, name in enumerate(metrics, 1)
        )
        schema = "struct<position int, label string, figure long>"
        return doctors.kpis(mart).select(
            inline(array(*(row.cast(schema) for row in rows)))
        )

    def build_panel(
        view: Callable[[Mart], DataFrame], label_col: str, value_col: str
    ) -> DataFrame:
        return (
            view(mart)
            .select("position", label_col, value_col)
            .toDF("position", "label", "figure")
        )

    return Bundle(
        doctors=build_workforce_panel,
        specialties=partial(
            build_panel, documents.top_specialties, "specialty", "documents"
        ),
        versions=partial(build_panel, documents.by_version, "app_version", "documents"),
        medications=partial(
            build_panel, medications.top_medications_all_time, "medication", "items"
        ),
    )


def row_to_json() -> Column:
    return to_json(struct("*"), {"ignoreNullFields": "false"})


def as_json_rows(views: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Union bundles into `view`, `result_set` and JSON `row` columns to run in a single action."""
    return union_by_name(
        df.select(lit(view), lit(name), row_to_json()).toDF("view", "result_set", "row")
        for view, bundle in views.items()
        for name, df in bundle.items()
    )
