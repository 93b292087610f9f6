"""Test view filters, single-entity lookups and intentional differences between similar views."""

import json
from datetime import date, datetime, timedelta

import pytest

from rxmart import EACH, Scope, tables
from rxmart.plans import LiveMart, snapshots
from rxmart.reports import dashboard
from rxmart.views import (
    audit,
    bundles,
    doctor_drill,
    doctors,
    documents,
    institution_drill,
    medications,
    operations,
    pool,
)
from tests.builders import TODAY, make_document, build_document_tables
from tests.comparison import assert_same_rows

DAY_1, DAY_2 = date(2025, 1, 1), date(2025, 1, 2)
ALL_DAYS_SCOPE = Scope(date(1900, 1, 1), date(2100, 1, 1))
TWO_STATES = [(1, "A", "77"), (2, "B", "77")]
ONE_DOCTOR = [(1, 1, "001", "A")]
PAGE_VIEWS = [
    bundles.documents_view,
    bundles.doctors_view,
    bundles.pool_view,
    bundles.audit_view,
]


def flatten_bundle(bundle):
    return bundles.as_json_rows({"page": bundle})


@pytest.mark.parametrize("page", PAGE_VIEWS, ids=lambda page: page.__name__)
@pytest.mark.parametrize(
    "scope",
    [
        Scope(),
        Scope(state="XB", type_code=5),
        Scope(date(2025, 3, 9), date(2025, 7, 24), "XA", 6),
    ],
    ids=["all time", "all time, filtered", "period"],
)
def test_published_mart_matches_live_mart(awkward_published, awkward_live, page, scope):
    published_df = flatten_bundle(page(awkward_published, scope))
    assert_same_rows(published_df, flatten_bundle(page(awkward_live, scope)))
    assert all(
        awkward_published.store.root in path for path in published_df.inputFiles()
    )


@pytest.mark.parametrize(
    "drill",
    [
        lambda mart: bundles.build_doctor_view(mart, "1", Scope(DAY_1, TODAY, "XA", 6)),
        lambda mart: bundles.build_doctor_day_view(mart, 1, "2025-05-01"),
        lambda mart: bundles.build_institution_view(
            mart, "CNES:111", Scope(DAY_1, TODAY, "XB", 6)
        ),
    ],
    ids=["doctor", "doctor day", "institution"],
)
def test_published_drill_downs_match_live_mart_and_omit_patient_ids(
    awkward_published, awkward_live, drill
):
    bundle = drill(awkward_published)
    published_rows = flatten_bundle(bundle).collect()
    assert {row.result_set for row in published_rows} == set(bundle)
    assert_same_rows(published_rows, flatten_bundle(drill(awkward_live)))
    assert not any("patient_id" in df.columns for df in bundle.values())


def test_all_four_pages_are_served_after_one_refresh(spark, sample_dir):
    rows = dashboard.dashboard_view_bundles(spark, sample_dir).collect()

    def parse_result_set(view, name):
        return [
            json.loads(row.row)
            for row in rows
            if (row.view, row.result_set) == (view, name)
        ]

    assert {row.view for row in rows} == {"documents", "doctors", "pool", "audit"}
    (kpis,) = parse_result_set("documents", "kpis")
    for breakdown in ("by_month", "by_state"):
        assert (
            sum(row["documents"] for row in parse_result_set("documents", breakdown))
            == kpis["issued"]
        )


def test_status_view_reports_last_load_and_freshness(awkward_published):
    status = bundles.build_status_view(awkward_published)
    assert_same_rows(status["last_load"].select("load_id", "status"), [(1, "success")])
    daily_rows = awkward_published.table(tables.DOCUMENTS_DAILY).collect()
    expected = (
        sum(row.documents for row in daily_rows),
        max(row.day for row in daily_rows),
    )
    assert_same_rows(status["freshness"], [expected])


@pytest.mark.parametrize(
    "view",
    [
        audit.rank_by_documents,
        audit.rank_by_patients,
        documents.top_specialties,
        doctors.specialty_workforce,
        doctors.issuers_by_state,
        pool.coverage,
    ],
    ids=lambda view: view.__name__,
)
def test_snapshot_matches_fact_table_over_full_date_range(awkward_published, view):
    assert_same_rows(view(awkward_published), view(awkward_published, ALL_DAYS_SCOPE))


def test_single_doctor_drill_down_matches_full_view_filtered_by_id(awkward_published):
    for view in (
        doctor_drill.type_mix,
        doctor_drill.patients_by_month,
        doctor_drill.day_documents,
    ):
        assert_same_rows(
            view(awkward_published, 1), view(awkward_published).filter("doctor_id = 1")
        )


def test_filters_with_no_matches_return_zeros(awkward_published):
    mart = awkward_published
    assert_same_rows(documents.kpis(mart, Scope(state="NO")), [(0, 0, 0, 0, 0.0)])
    assert_same_rows(doctors.kpis(mart, "NO"), [("NO", 0, 0, 0)])
    assert_same_rows(
        doctors.inactivity_bands(mart, "NO").select("persons", "pct"), [(0, 0.0)] * 4
    )
    assert_same_rows(pool.kpis(mart, Scope(state="NO")), [(0, 0, 0.0, 0, 0, 0)])
    assert_same_rows(doctor_drill.day_summary(mart, 999, DAY_1), [(999, DAY_1, 0, 0)])
    assert_same_rows(
        institution_drill.summary(mart, "9"), [("9", "9", "9", None, 0, 0)]
    )


def test_medication_date_range_expands_to_whole_months(mart_of):
    days = [date(2024, 12, 31), date(2025, 1, 1), date(2025, 2, 28), date(2025, 3, 1)]
    mart = mart_of(
        **build_document_tables(*[make_document(day, lines=["a"]) for day in days])
    )
    ranked_df = medications.top_medications(
        mart, Scope(date(2025, 1, 31), date(2025, 2, 1))
    )
    assert_same_rows(ranked_df, [(1, "A", "", 2)])


def test_all_time_ingredients_use_only_top_k_snapshot_texts(mart_of):
    synonyms = [
        ("synonym", "Y", "I"),
        ("synonym", "Z", "I"),
        ("synonym", "I", "NOT FOLLOWED"),
    ]
    mart = mart_of(
        **build_document_tables(make_document(lines="xxxxxyyyyzzz")), lookups=synonyms
    )
    assert_same_rows(
        medications.top_ingredients(mart), [(1, "I", "", 7), (2, "X", "", 5)]
    )
    precomputed = {tables.SNAP_MEDICATION_TOP: snapshots.medication_top(mart, k=2)}
    all_time_df = medications.top_ingredients_all_time(
        LiveMart(mart.source, computed=precomputed)
    )
    assert_same_rows(all_time_df, [("**", 0, 1, "X", "", 5), ("**", 0, 2, "I", "", 4)])


def test_only_date_range_peak_day_ranking_aggregates_across_states(mart_of):
    cross_state_docs = [make_document(DAY_1, unit=unit) for unit in (1, 1, 1, 2, 2, 2)]
    unsigned_doc = make_document(DAY_2, patient=2, signed="N")
    rows = build_document_tables(
        *cross_state_docs, *[make_document(DAY_2, patient=1)] * 4, unsigned_doc
    )
    mart = mart_of(**rows, care_units=TWO_STATES, doctors=ONE_DOCTOR)
    columns = ("day", "documents", "patients")
    assert_same_rows(audit.rank_by_peak_day(mart).select(*columns), [(DAY_1, 6, 0)])
    assert_same_rows(
        audit.rank_by_peak_day_all_time(mart).select(*columns), [(DAY_2, 4, 2)]
    )
    assert_same_rows(
        audit.rank_by_peak_day_all_time(mart, "B").select(*columns), [(DAY_1, 3, 0)]
    )


@pytest.fixture
def facility_in_two_states(mart_of):
    rows = build_document_tables(
        make_document(patient=1),
        make_document(patient=2),
        make_document(unit=2, patient=3),
    )
    return mart_of(**rows, care_units=TWO_STATES)


def test_only_all_time_institution_ranking_filters_after_aggregation(
    facility_in_two_states,
):
    mart = facility_in_two_states

    def collect_patient_counts(ranking_df):
        return [row.patients for row in ranking_df.collect()]

    assert collect_patient_counts(audit.rank_institutions(mart, Scope(state="A"))) == [
        2
    ]
    assert collect_patient_counts(audit.rank_institutions_all_time(mart, "A")) == []
    assert collect_patient_counts(audit.rank_institutions_all_time(mart, "B")) == [3]


@pytest.mark.parametrize(
    "expected",
    [
        ("77", "UNIDADE:1", "77", "B", 2, 3),
        ("CNES:77", "UNIDADE:1", "77", "B", 2, 3),
        ("UNIDADE:2", "UNIDADE:2", "77", "B", 1, 1),
        ("CNES:9", "CNES:9", "9", None, 0, 0),
        ("UNIDADE:9", "UNIDADE:9", None, None, 0, 0),
        (f"UNIDADE:{2**63 - 1}", f"UNIDADE:{2**63 - 1}", None, None, 0, 0),
    ],
)
def test_institution_key_selects_facility_or_unit(facility_in_two_states, expected):
    assert_same_rows(
        institution_drill.summary(facility_in_two_states, expected[0]), [expected]
    )


def test_inactivity_is_measured_from_latest_activity_of_any_doctor(mart_of):
    inactive_days = [30, 31, 60, 61, 120, 121]
    rows = [
        make_document(DAY_1 - timedelta(days), doctor=days) for days in inactive_days
    ]
    doctor_rows = [(days, days, "0", "A") for days in inactive_days]
    mart = mart_of(
        **build_document_tables(make_document(DAY_1, doctor=999), *rows),
        doctors=doctor_rows,
    )
    assert_same_rows(doctors.kpis(mart), [("--", 6, 0, 1)])
    bands_df = doctors.inactivity_bands(mart, EACH).select("band", "persons")
    assert_same_rows(bands_df, [("31-60", 2), ("61-90", 1), ("91-120", 1), ("120+", 1)])


def test_pool_coverage_includes_exhausted_pools_and_accepts_custom_numbered_types(
    mart_of,
):
    mart = mart_of(
        **build_document_tables(make_document(doctor=1), make_document(doctor=2)),
        doctors=ONE_DOCTOR,
        reserved_numbers=[(1, 1, "U")] * 3,
        lookups=[("type", "1", "Note")],
    )
    assert_same_rows(pool.coverage(mart, types=[1]), [(1, "Note", 3, 2, 2, 1, 150.0)])
    assert_same_rows(pool.coverage(mart), [(1, "Note", 3, 0, 0, 0, None)])


def test_load_durations_are_whole_seconds_and_never_negative(spark):
    start = datetime(2025, 1, 1)
    end_times = [start + timedelta(seconds=seconds) for seconds in (1.499, 1.5, -3)] + [
        None
    ]
    runs_df = spark.createDataFrame(
        [(load_id, start, end) for load_id, end in enumerate(end_times)],
        "load_id long, started_at timestamp_ntz, finished_at timestamp_ntz",
    )
    durations_df = operations.recent_loads(runs_df).select(
        "position", "duration_seconds"
    )
    assert_same_rows(durations_df, [(1, None), (2, 0), (3, 2), (4, 1)])
    assert_same_rows(operations.recent_loads(runs_df, 1).select("load_id"), [(3,)])


def test_logins_are_sorted_newest_first_with_id_tiebreaker(spark):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 1, 2)
    logins_df = spark.createDataFrame(
        [(1, early), (3, late), (2, late), (4, None)],
        "login_id long, logged_at timestamp_ntz",
    )
    assert_same_rows(
        operations.recent_logins(logins_df).drop("logged_at"), [(1, 2), (2, 3), (3, 1)]
    )


@pytest.mark.parametrize(
    ("given", "used"),
    [
        (None, 20),
        ("x", 20),
        ("nan", 20),
        ("inf", 20),
        (7.9, 7),
        ("3", 3),
        (0, 1),
        (900, 500),
    ],
)
def test_ranking_limits_are_clamped(given, used):
    assert audit.clamp_limit(given) == used


@pytest.mark.parametrize("doctor_id", [0, -1, 1.5, "1 OR 1=1", "", True, 2**63])
def test_malformed_doctor_ids_are_rejected(awkward_live, doctor_id):
    with pytest.raises(ValueError):
        doctor_drill.profile(awkward_live, doctor_id)


@pytest.mark.parametrize(
    "day", ["2025-1-1", "20250101", "2025-02-30", "", datetime(2025, 1, 1)]
)
def test_malformed_days_are_rejected(awkward_live, day):
    with pytest.raises(ValueError):
        doctor_drill.day_type_mix(awkward_live, 1, day)


@pytest.mark.parametrize(
    "key",
    ["", "free text", "UNIDADE:", "UNIDADE:x", f"UNIDADE:{2**63}", "12 ", "cnes:1"],
)
def test_malformed_institution_keys_are_rejected(awkward_live, key):
    with pytest.raises(ValueError):
        institution_drill.units(awkward_live, key)
