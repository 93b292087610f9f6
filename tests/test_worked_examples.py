"""Small test cases with hand-computed expected results, independent of the reference SQL."""

from datetime import date

import pytest

from rxmart import PublishedMart, Scope, refresh, tables
from rxmart.triage.identity import summarize_patient_identity
from rxmart.triage.networks import find_care_networks
from rxmart.views import case_files, doctors, documents, pool
from tests.builders import make_document, build_document_tables
from tests.comparison import assert_same_rows

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


@pytest.fixture
def pools(mart_of):
    """Build a mart with reserved number pools.

    Doctor 1 has used one of three numbers, doctor 2 has a single unused number, doctor 3 has no
    pool and doctor 4 is registered in another state.
    """
    docs = [make_document(doctor=doctor_id, type_code=5) for doctor_id in (1, 3, 4)]
    return mart_of(
        **build_document_tables(
            *docs,
            make_document(doctor=2, unit=2, type_code=5),
            make_document(doctor=3, type_code=6),
        ),
        care_units=[(1, "XA"), (2, "XB")],
        doctors=[(n, n, "0", "XB" if n == 4 else "XA") for n in (1, 2, 3, 4)],
        reserved_numbers=[
            *[(1, 5, "D")] * 2,
            (1, 5, "U"),
            (2, 5, "D"),
            (4, 5, "U"),
            (9, 5, "U"),
        ],
        lookups=[("type", "5", "Five"), ("type", "6", "Six")],
    )


def test_pool_coverage_filters_pools_by_registration_state_and_documents_by_unit_state(
    pools,
):
    assert_same_rows(
        pool.coverage(pools, Scope(state="XA")), [(5, "Five", 1, 3, 3, 1, 33.3)]
    )


def test_pool_kpis_exclude_unregistered_doctors_and_types_without_pools(pools):
    assert_same_rows(pool.kpis(pools), [(5, 2, 40.0, 3, 1, 1)])


def test_person_registered_in_two_states_counts_once_in_total_signups(mart_of):
    mart = mart_of(
        **build_document_tables(
            make_document(MAY, 1),
            make_document(MAY, 3),
            make_document(MAY, 3, unit=9),
            make_document(date(2025, 5, 2), 1),
        ),
        care_units=[(1, "XA")],
        doctors=[
            (1, 1, "0", "XA"),
            (2, 1, "0", "XB"),
            (3, 3, "0", "XA"),
            (4, 4, "0", "XA"),
        ],
        persons=[
            (1, "A", None, MAY),
            (3, "B", None, JUNE),
            (4, "C"),
            (5, "D", None, MAY),
        ],
    )
    expected_may = [(MAY, "XA", 1, 2), (MAY, "XB", 1, 0), (MAY, "--", 1, 1)]
    expected_june = [(JUNE, "XA", 1, 0), (JUNE, "--", 1, 0)]
    assert_same_rows(mart.table(tables.SIGNUPS_DAILY), expected_may + expected_june)
    expected_monthly = [("--", "2025-05", 1, 1), ("--", "2025-06", 1, 2)]
    assert_same_rows(doctors.new_doctors_by_month(mart), expected_monthly)


@pytest.fixture
def specialists(mart_of):
    """Build a mart with doctor specialties.

    Doctors 1 and 2 share a person ID and have three documents in total. Doctor 3 has one document
    and a null person ID.
    """
    entries = [(1, "Heart", "S"), (1, "Skin", "N"), (2, " Heart", "S"), (3, None, "S")]
    return mart_of(
        **build_document_tables(
            make_document(doctor=1),
            make_document(doctor=1, signed="N"),
            make_document(doctor=2),
            make_document(doctor=3),
        ),
        doctors=[(1, 1), (2, 1), (3, None)],
        doctor_specialties=[
            (n, *entry[:2], None, entry[2]) for n, entry in enumerate(entries)
        ],
    )


def test_top_specialties_groups_by_raw_name(specialists):
    expected = [(1, "Heart", 2, 50.0), (2, " Heart", 1, 25.0), (3, None, 1, 25.0)]
    assert_same_rows(documents.top_specialties(specialists), expected)


def test_specialty_workforce_groups_by_trimmed_name_and_counts_distinct_persons(
    specialists,
):
    expected = [(1, "Heart", 1, 3, 3), (2, "NAO_INFORMADO", 0, 1, None)]
    assert_same_rows(doctors.specialty_workforce(specialists), expected)


def test_facility_code_colliding_with_unit_label_does_not_merge_networks(mart_of):
    units = [(6, "XA", "UNIDADE:7"), (7, "XA", None)]
    mart = mart_of(
        **build_document_tables(
            make_document(doctor=1, unit=6), make_document(doctor=2, unit=7)
        ),
        care_units=units,
    )
    assert_same_rows(find_care_networks(mart), [(1, 1, 1, 1), (2, 2, 1, 1)])


def test_patient_ids_merge_by_tax_id_within_each_state_and_overall(mart_of):
    visits = [(1, 1, 10), (1, 1, 11), (2, 2, 12), (1, 1, 13), (2, 2, 13), (None, 1, 14)]
    mart = mart_of(
        **build_document_tables(*(make_document(MAY, *visit) for visit in visits)),
        care_units=[(1, "XA"), (2, "XB")],
        # The tax IDs are synthetic test data.
        persons=[(10, "", "t"), (11, "", "t"), (12, "", "t"), (13, "", "")],
    )
    expected = [
        ("XA", 3, 2, 1, 2, 0, 200 / 3),
        ("XB", 2, 1, 1, 2, 0, 50.0),
        ("--", 1, 0, 0, 1, 0, 0.0),
        ("**", 5, 3, 1, 3, 1, 60.0),
    ]
    assert_same_rows(summarize_patient_identity(mart), expected)


def test_case_files_include_evidence_for_free_text_facility_code(source_of, store):
    docs = [
        make_document(MAY, patient=1),
        make_document(JUNE, patient=1),
        make_document(JUNE),
        make_document(JUNE, 1, 1, 2, signed="N"),
    ]
    source = source_of(
        **build_document_tables(
            *docs, make_document(MAY, doctor=2, unit=2, type_code=9)
        ),
        care_units=[(1, "XA", " no code ")],
        doctors=[(1,), (2,)],
        lookups=[("type", "1", "Note")],
    )
    refresh(source, store, only=case_files.REQUIRED_TABLES)
    evidence_by_case = {
        ("documents", 1, "1", None, 4): {"2025-05": 1, "2025-06": 3, "Note": 4},
        ("patients", 1, "1", None, 2): {"2025-05": 1, "2025-06": 2},
        ("peak_day", 1, "1", JUNE, 2): {"Note": 2},
        ("institution", 1, " no code ", None, 1): {
            "2025-05": 1,
            "2025-06": 1,
            "Note": 3,
        },
    }
    expected = [
        (*case, "type" if label == "Note" else "month", label, total)
        for case, evidence in evidence_by_case.items()
        for label, total in evidence.items()
    ]
    assert_same_rows(
        case_files.build_case_files(PublishedMart(store), limit=0), expected
    )
