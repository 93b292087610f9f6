from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rxmart import LiveMart, ParquetSource, PublishedMart, quality, refresh, tables
from rxmart.jobs.refresh import STAGES
from rxmart.reports import audit, checks, dashboard
from rxmart.storage.store import MissingTableError
from tests.awkward import SECRET_REPORT, SECRET_TAX_PREFIX
from tests.builders import TODAY, make_document, build_document_tables
from tests.comparison import assert_same_rows
from tests.faults import FailingStore, SimulatedCrash

DAILY_TABLES = [tables.DOCUMENTS_DAILY]


def read_load_statuses(store):
    return [
        row.status for row in store.read(tables.LOAD_RUNS).orderBy("load_id").collect()
    ]


def documents(store):
    return sum(row.documents for row in store.read(tables.DOCUMENTS_DAILY).collect())


def test_stages_cover_every_table_exactly_once():
    assert sorted(t.name for stage in STAGES for t in stage) == sorted(
        t.name for t in tables.REFRESHED_TABLES
    )


@pytest.mark.parametrize("table", tables.REFRESHED_TABLES, ids=lambda table: table.name)
def test_published_table_matches_live_table(awkward_published, awkward_live, table):
    assert_same_rows(awkward_published.table(table), awkward_live.table(table))


@pytest.mark.parametrize("table", [tables.VERSION_DAILY, tables.DOCTOR_PATIENT_DAILY])
def test_fact_table_is_independent_of_source_partitioning(awkward_live, table):
    source = awkward_live.source
    repartitioned_df = source.table("issued_documents").repartitionByRange(
        40, "document_id"
    )
    repartitioned_mart = LiveMart(source.replacing(issued_documents=repartitioned_df))
    assert_same_rows(repartitioned_mart.table(table), awkward_live.table(table))


def test_mart_files_contain_no_tax_ids_or_report_text(awkward_published):
    files = list(Path(awkward_published.store.root).rglob("*.parquet"))
    content = "".join(str(pq.ParquetFile(path).read().to_pydict()) for path in files)
    assert len(files) > len(tables.REFRESHED_TABLES)
    assert SECRET_REPORT not in content and SECRET_TAX_PREFIX not in content


def test_refresh_is_idempotent_and_logs_each_run(
    awkward_source, awkward_published, store
):
    run_metadata = {"kind": "scheduled", "requested_by": "cron"}
    assert [
        refresh(awkward_source, store, TODAY, **run_metadata) for _ in range(2)
    ] == [1, 2]
    for table in tables.REFRESHED_TABLES:
        assert_same_rows(store.read(table), awkward_published.table(table), table.name)
    for run in store.read(tables.LOAD_RUNS).collect():
        assert (run.status, run.kind, run.requested_by) == (
            "success",
            "scheduled",
            "cron",
        )
        assert run.started_at < run.finished_at and run.message


def test_source_deletes_propagate_to_facts_but_not_dimensions_or_lookups(
    source_of, store
):
    first_day = date(2025, 1, 1)
    before = source_of(
        **build_document_tables(make_document(first_day)),
        care_units=[(1, "XA")],
        doctors=[(1, 1, "old", "XA"), (2, None, "gone", "XB")],
        persons=[(1, "A", "t", first_day)],
        lookups=[("synonym", "X", "first")],
    )
    after = source_of(
        **build_document_tables(
            make_document(first_day, 1, type_code=2),
            make_document(first_day, 3, type_code=2),
        ),
        care_units=[(1, "XA")],
        doctors=[(1, None, "new", "XA")],
        lookups=[("synonym", "X", "second"), ("synonym", "Y", "added")],
    )
    merged_tables = [
        tables.DIM_DOCTOR,
        tables.SYNONYMS,
        tables.DOCTOR_CENSUS,
        tables.SIGNUPS_DAILY,
    ]
    for source in (before, after):
        refresh(source, store, only=DAILY_TABLES + merged_tables)
    doctors, synonyms, census, signups = map(store.read, merged_tables)
    assert_same_rows(store.read(*DAILY_TABLES), [(first_day, "XA", 2, 2, 2, 0)])
    assert_same_rows(
        doctors.select("doctor_id", "license_no"), [(1, "new"), (2, "gone")]
    )
    assert_same_rows(synonyms.select("code", "label"), [("X", "first"), ("Y", "added")])
    assert_same_rows(census, [("XA", 1, 0), ("XB", 1, 0), ("--", 1, 0)])
    assert_same_rows(signups, [(first_day, "XA", 1, 2), (first_day, "--", 1, 0)])


@pytest.mark.parametrize(
    ("table", "broken"),
    [
        (tables.DIM_DOCTOR, {"doctors": [(1,), (1,)]}),
        (tables.DIM_UNIT, {"care_units": [(None, "XA")]}),
        (
            tables.EMISSIONS,
            build_document_tables(
                make_document(document_id=5), make_document(document_id=5)
            ),
        ),
    ],
)
def test_primary_key_violation_fails_run_and_preserves_table(
    source_of, store, table, broken
):
    refresh(
        source_of(
            **build_document_tables(make_document()), doctors=[(1,)], care_units=[(1,)]
        ),
        store,
        only=[table],
    )
    original_rows = store.read(table).collect()
    later_stage_tables = [tables.NUMBER_POOL, tables.PEAK_DAYS]
    with pytest.raises(Exception, match="repeated or null key"):
        refresh(source_of(**broken), store, only=[table, *later_stage_tables])
    assert_same_rows(store.read(table), original_rows)
    assert not any(store.open(other).exists for other in later_stage_tables)
    (failed_run,) = store.read(tables.LOAD_RUNS).filter("status = 'failed'").collect()
    assert table.name in failed_run.message and failed_run.finished_at


def test_crashed_run_is_not_published_and_is_marked_failed_on_restart(source_of, store):
    refresh(
        source_of(**build_document_tables(make_document())), store, only=DAILY_TABLES
    )
    updated_source = source_of(
        **build_document_tables(make_document(), make_document(), make_document())
    )
    with pytest.raises(SimulatedCrash):
        refresh(
            updated_source,
            FailingStore(store, *DAILY_TABLES, error=SimulatedCrash),
            only=DAILY_TABLES,
        )
    assert (documents(store), read_load_statuses(store)) == (1, ["success", "running"])
    refresh(updated_source, store, only=DAILY_TABLES)
    assert (documents(store), read_load_statuses(store)) == (
        3,
        ["success", "failed", "success"],
    )


def test_incremental_refresh_preserves_history_and_matches_full_refresh(
    source_of, store
):
    def make_source(*recent_docs):
        old_docs = [
            make_document(date(2023, 5, 1), patient=1, lines=["a"]),
            make_document(date(2025, 6, 30), patient=2),
        ]
        return source_of(
            **build_document_tables(*old_docs, *recent_docs),
            doctors=[(1, 1, "1", "XA")],
            care_units=[(1, "XA")],
            doctor_specialties=[(1, 1, "Heart", None, "S")],
        )

    refresh(
        make_source(
            make_document(date(2025, 7, 1), signed="N", lines=["b"]),
            make_document(),
            make_document(),
        ),
        store,
        TODAY,
    )
    historical_files = store.read(
        tables.DOCTOR_DAILY, high=date(2025, 6, 30)
    ).inputFiles()
    updated_source = make_source(
        make_document(date(2025, 7, 1), patient=3, lines=["c"]),
        make_document(date(2025, 9, 2), 2),
    )
    refresh(updated_source, store, TODAY, since=date(2025, 7, 20))
    rebuilt_mart = LiveMart(updated_source, TODAY)
    for table in tables.REFRESHED_TABLES:
        assert_same_rows(
            PublishedMart(store).table(table), rebuilt_mart.table(table), table.name
        )
    assert set(historical_files) < set(store.read(tables.DOCTOR_DAILY).inputFiles())


def test_incremental_refresh_requires_initial_full_load(source_of, store):
    with pytest.raises(MissingTableError, match="full load"):
        refresh(
            source_of(**build_document_tables(make_document())),
            store,
            only=DAILY_TABLES,
            since=TODAY,
        )


def test_incremental_refresh_applies_changes_affecting_older_partitions(
    source_of, store
):
    january, february, march, june, july, august = (
        date(2025, n, 1) for n in (1, 2, 3, 6, 7, 8)
    )
    fact_tables = [tables.DOCUMENTS_DAILY, tables.DOCTOR_DAILY, tables.EMISSIONS]
    initial_docs = [
        make_document(january),
        make_document(february, signed="N"),
        make_document(june),
        make_document(july),
        make_document(july, None),
    ]
    refresh(source_of(**build_document_tables(*initial_docs)), store, only=fact_tables)
    january_files = store.read(tables.DOCTOR_DAILY, high=january).inputFiles()

    # An old document is signed, one enters the refresh window, two leave it, and one arrives late.
    updated_docs = [
        make_document(january),
        make_document(february),
        make_document(august),
        make_document(march),
        make_document(june, None),
        make_document(march),
    ]
    refresh(
        source_of(**build_document_tables(*updated_docs)),
        store,
        only=fact_tables,
        since=july,
    )
    daily_df = store.read(tables.DOCUMENTS_DAILY).select("day", "documents", "signed")
    expected_counts = {january: 1, february: 1, march: 2, june: 1, august: 1}
    assert_same_rows(
        daily_df, [(day, count, count) for day, count in expected_counts.items()]
    )
    emissions_df = store.read(tables.EMISSIONS).select("document_id", "day")
    assert_same_rows(
        emissions_df, [(1, january), (2, february), (3, august), (4, march), (6, march)]
    )
    assert store.read(tables.DOCTOR_DAILY, high=january).inputFiles() == january_files
    assert store.open(tables.DOCTOR_DAILY).partitions(june, july) == []


def test_date_dimension_respects_calendar_start(source_of, store):
    refresh(
        source_of(), store, TODAY, [tables.DIM_DATE], calendar_start=date(2025, 8, 23)
    )
    assert_same_rows(
        store.read(tables.DIM_DATE).select("day"), [(date(2025, 8, 23),), (TODAY,)]
    )


@pytest.mark.parametrize("report", [checks.mart_status, checks.audit_specialties])
def test_multi_fact_check_joins_documents_once(spark, awkward_dir, monkeypatch, report):
    tables_read, read_table = [], ParquetSource.table
    monkeypatch.setattr(
        ParquetSource,
        "table",
        lambda *args: tables_read.append(args[1]) or read_table(*args),
    )
    monkeypatch.setattr(quality, "specialty_attribution", lambda source, mart: None)
    report(spark, awkward_dir)
    assert (tables_read.count("issued_documents"), tables_read.count("visits")) == (
        1,
        1,
    )


@pytest.mark.parametrize(
    "report", [dashboard.dashboard_view_bundles, audit.audit_case_files]
)
def test_existing_mart_is_served_without_source(
    spark, awkward_published, tmp_path, report
):
    store = awkward_published.store
    versions = [store.open(table).number for table in tables.ALL_TABLES]
    assert report(spark, str(tmp_path / "no-source"), store.root).columns
    assert [store.open(table).number for table in tables.ALL_TABLES] == versions
