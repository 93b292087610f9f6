"""Test triage estimates and anomaly scores against exact counts and injected outliers."""

import math
import random
from datetime import date, datetime, timedelta

import pytest

from rxmart import Scope
from rxmart.reports import triage
from rxmart.reports.common_sql import WITH
from rxmart.triage import reach, scores, speed
from tests.builders import make_document, build_document_tables
from tests.comparison import assert_same_rows, connect


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query(folder, sql):
    with connect(folder) as db:
        return db.sql(f"{WITH} {sql}").fetchall()


def test_approx_quantiles_are_within_rank_error(spark, folder):
    volumes_sql = """SELECT state, list(n ORDER BY n) FROM (
        SELECT coalesce(l.state, '**') AS state, count(*) AS n FROM linked l WHERE signed = 'S'
        GROUP BY doctor_id, day, ROLLUP (l.state)
    ) GROUP BY state"""
    exact = dict(query(folder, volumes_sql))
    rows = triage.approx_daily_volume_quantiles(spark, folder).collect()
    assert sorted(row.state for row in rows) == sorted(exact)
    for row in rows:
        values = exact[row.state]
        assert (row.doctor_days, row.max_documents) == (len(values), values[-1])
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            min_rank = max(math.floor((quantile - 0.001) * len(values)), 1)
            assert (
                estimate
                in values[min_rank - 1 : math.ceil((quantile + 0.001) * len(values))]
            )


def test_approx_patient_counts_are_close_to_exact_counts(spark, folder):
    counts_sql = """SELECT institution_key, coalesce(month[:4], 'all'), count(*),
        count(DISTINCT patient_id) FROM attended GROUP BY institution_key, ROLLUP (month[:4])"""
    exact = {row[:3]: row[3] for row in query(folder, counts_sql)}
    rows = triage.approx_patients_by_institution(spark, folder).collect()
    assert_same_rows([row[:3] for row in rows], exact)
    assert all(
        abs(row.patients - exact[row[:3]]) <= 0.05 * exact[row[:3]] for row in rows
    )


def test_sketches_have_bounded_size_and_deduplicate_patients_across_months(
    mart_of, store
):
    patients_by_month = {
        1: range(0, 20_000),
        2: range(10_000, 30_000),
        3: range(50_000, 60_000),
    }
    visits = [
        make_document(date(2025, month, 9), patient=n)
        for month, ids in patients_by_month.items()
        for n in ids
    ]
    reach.load_patient_sketches(
        mart_of(**build_document_tables(*visits), care_units=[(1, "XA", "7")]), store
    )
    (row,) = reach.estimate_patients_in_period(
        store, Scope(date(2025, 1, 20), date(2025, 2, 1))
    ).collect()
    assert row.documents == 40_000
    assert row.patients == pytest.approx(30_000, rel=0.05)
    assert all(
        len(row.sketch) < 4200 for row in store.read(reach.PATIENT_SKETCHES).collect()
    )


def test_signals_match_reference_sql(spark, folder):
    signals_sql = """, each AS (
        SELECT doctor_id, patient_id,
               count(*) FILTER (signed = 'S') OVER (PARTITION BY doctor_id, day) AS on_day,
               if(cancelled = 'S', 0, count(*) FILTER (cancelled <> 'S') OVER (
                   PARTITION BY doctor_id ORDER BY epoch_us(issued_at) RANGE 59999999 PRECEDING
               )) AS in_minute
        FROM registered
    ) SELECT doctor_id, count(*), count(DISTINCT patient_id), max(on_day), max(in_minute)
    FROM each GROUP BY doctor_id"""
    scores_df = triage.doctor_anomaly_scores(spark, folder)
    assert_same_rows(
        scores_df.select("doctor_id", *scores.SIGNALS), query(folder, signals_sql)
    )
    assert all(0 <= row.score < math.inf for row in scores_df.collect())


def test_injected_outliers_score_highest_with_expected_leading_signal(mart_of):
    rng = random.Random(8)
    start = datetime(2024, 1, 1, 8)

    def generate_documents(
        doctor_id, num_days, docs_per_day, interval_seconds, num_patients
    ):
        return [
            make_document(
                start + timedelta(day, n * interval_seconds),
                doctor_id,
                patient=rng.randrange(num_patients),
            )
            for day in range(num_days)
            for n in range(docs_per_day)
        ]

    documents = (
        generate_documents(101, 600, 3, 900, 12)
        + generate_documents(102, 1, 45, 900, 12)
        + generate_documents(103, 5, 6, 1, 12)
    )
    for doctor_id in range(1, 60):
        documents += generate_documents(
            doctor_id, rng.randrange(8, 14), rng.randrange(2, 5), 900, 12
        )
    doctors = [(n, n, "0", "XA") for n in [*range(1, 60), 101, 102, 103]]
    rows = scores.compute_anomaly_scores(
        mart_of(**build_document_tables(*documents), doctors=doctors)
    ).collect()
    top_rows = sorted(rows, key=lambda row: -row.score)[:3]
    assert {row.doctor_id: row.leading_signal for row in top_rows} == {
        101: "documents",
        102: "peak_day_documents",
        103: "peak_minute_documents",
    }


def test_burst_combines_registrations_spans_midnight_and_excludes_cancelled_documents(
    mart_of,
):
    start = datetime(2025, 1, 1, 23, 59, 40)
    times = [start + timedelta(seconds=5 * n) for n in range(10)]
    burst_docs = [
        make_document(issued_at, doctor=1 + n % 2, patient=n % 3)
        for n, issued_at in enumerate(times)
    ]
    cancelled_doc = make_document(times[-1] + timedelta(seconds=2), cancelled="S")
    doc_after_gap = make_document(times[-1] + timedelta(seconds=5, microseconds=1))
    mart = mart_of(
        **build_document_tables(*burst_docs, cancelled_doc, doc_after_gap),
        doctors=[(1, 9), (2, 9)],
    )
    assert_same_rows(speed.issuing_bursts(mart), [(9, times[0], times[-1], 10, 3)])
