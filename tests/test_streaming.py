"""Tests that each stream matches a full batch rebuild, including after mid-batch failures."""

from datetime import date, datetime
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from rxmart import LiveMart, refresh, tables
from rxmart.jobs import partials
from rxmart.plans.documents import DOCUMENTS
from rxmart.plans.facts import get_peak_day, aggregate_daily_activity
from rxmart.plans.medications import with_category, with_ingredient
from rxmart.sources.changes import with_changes_applied
from rxmart.storage import Table
from rxmart.streaming import (
    doctor_activity,
    documents_daily,
    ingredient_monthly,
    peak_days,
)
from rxmart.streaming.runner import read_feed, start_stream
from tests.awkward import generate_edge_case_tables
from tests.builders import make_document, build_document_tables, write_table
from tests.comparison import assert_same_rows
from tests.faults import FailingStore


def rebuilt_daily_fact(source):
    return LiveMart(with_changes_applied(source)).table(tables.DOCUMENTS_DAILY)


def rebuilt_peaks(source):
    daily_df = aggregate_daily_activity(
        LiveMart(with_changes_applied(source)), ["doctor_id"]
    )
    return get_peak_day(daily_df, ["doctor_id"]).drop("patients")


def rebuilt_activity(source):
    documents_df = LiveMart(source).table(DOCUMENTS).dropna(subset=["doctor_id"])
    agg_exprs = [count("*"), count_distinct("patient_id"), F.min("day"), F.max("day")]
    return documents_df.groupBy("doctor_id").agg(*agg_exprs)


def rebuilt_ingredients(source):
    mart = LiveMart(source)
    items_df = with_category(
        with_ingredient(mart.table(tables.MEDICATION_MONTHLY), mart), mart
    )
    return items_df.groupBy("month", "ingredient", "category").sum("items")


class StreamCase(NamedTuple):
    follow: object
    feed: str
    result: Table
    rebuild: object
    written: list[Table]


DOCUMENTS_DAILY_CASE = StreamCase(
    documents_daily.follow_documents_daily,
    "document_changes",
    tables.DOCUMENTS_DAILY,
    rebuilt_daily_fact,
    [tables.DOCUMENTS_DAILY, documents_daily.DOCUMENT_VERSIONS.revised],
)
PEAK_DAYS_CASE = StreamCase(
    peak_days.follow_peak_days,
    "document_changes",
    peak_days.CURRENT_PEAK_DAYS,
    rebuilt_peaks,
    [peak_days.SIGNED_DAILY, peak_days.CURRENT_PEAK_DAYS, peak_days.VERSIONS.revised],
)
DOCTOR_ACTIVITY_CASE = StreamCase(
    doctor_activity.follow_doctor_activity,
    "issued_documents",
    doctor_activity.DOCTOR_ACTIVITY,
    rebuilt_activity,
    [doctor_activity.DOCTOR_ACTIVITY, doctor_activity.PATIENTS_SEEN],
)
INGREDIENT_MONTHLY_CASE = StreamCase(
    ingredient_monthly.follow_ingredient_monthly,
    "prescription_lines",
    ingredient_monthly.INGREDIENT_MONTHLY,
    rebuilt_ingredients,
    [ingredient_monthly.INGREDIENT_MONTHLY],
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes one input file per batch and runs a stream to completion."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_stream(stream, source, store, *batches):
        for rows in batches:
            write_table(
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
                stream.feed,
                rows,
            )
        rows = read_feed(spark, stream.feed, input_dir, files_per_batch=1)
        stream.follow(rows, source, store).awaitTermination()

    return run_stream


def make_change_row(change_id, document_id, day, signed="S"):
    timestamp = datetime(2025, 1, day)
    return (change_id, timestamp, document_id, 1, 1, timestamp, signed)


@pytest.mark.parametrize(
    "stream",
    [
        DOCUMENTS_DAILY_CASE,
        PEAK_DAYS_CASE,
        DOCTOR_ACTIVITY_CASE,
        INGREDIENT_MONTHLY_CASE,
    ],
    ids=lambda stream: stream.result.name,
)
def test_stream_matches_full_rebuild_despite_failure_after_each_write(
    stream, feed, awkward_source, store
):
    rows = generate_edge_case_tables()[stream.feed]
    num_batches = len(stream.written) + 1
    first_batch, *remaining_batches = (rows[i::num_batches] for i in range(num_batches))
    feed(stream, awkward_source, store, first_batch, [])
    for table, batch in zip(stream.written, remaining_batches):
        with pytest.raises(StreamingQueryException, match="injected failure"):
            feed(
                stream,
                awkward_source,
                FailingStore(store, table, after_publish=True),
                batch,
            )
        feed(stream, awkward_source, store)
    assert_same_rows(store.read(stream.result), stream.rebuild(awkward_source))


def test_date_change_retracts_old_day_and_stale_versions_are_ignored(
    feed, source_of, store
):
    source = source_of(**build_document_tables(make_document(date(2023, 1, 1))))
    feed(DOCUMENTS_DAILY_CASE, source, store, [make_change_row(5, 1, day=2)])
    documents_daily.DOCUMENT_VERSIONS.compact(store)
    feed(
        DOCUMENTS_DAILY_CASE,
        source,
        store,
        [make_change_row(4, 1, day=3), make_change_row(5, 1, day=2)],
    )
    assert_same_rows(
        store.read(DOCUMENTS_DAILY_CASE.result), [(date(2025, 1, 2), "--", 1, 1, 1, 0)]
    )
    assert_same_rows(
        documents_daily.DOCUMENT_VERSIONS.latest(store).select("change_id"), [(5,)]
    )


def test_stream_resumes_after_refresh_replaces_fact_table(feed, source_of, store):
    feed(
        DOCUMENTS_DAILY_CASE,
        source_of(**build_document_tables(make_document(date(2025, 1, 1)))),
        store,
        [make_change_row(1, 1, day=2)],
    )
    updated_source = source_of(
        **build_document_tables(
            make_document(date(2025, 1, 3)), make_document(date(2025, 1, 9))
        )
    )
    refresh(updated_source, store, only=[DOCUMENTS_DAILY_CASE.result])
    feed(DOCUMENTS_DAILY_CASE, updated_source, store, [make_change_row(2, 1, day=3)])
    daily_df = store.read(DOCUMENTS_DAILY_CASE.result).select("day", "documents")
    assert_same_rows(daily_df, [(date(2025, 1, 3), 1), (date(2025, 1, 9), 1)])


def test_peak_day_is_updated_or_deleted_when_documents_become_unsigned(
    feed, source_of, store
):
    source = source_of(
        **build_document_tables(
            *[make_document(date(2025, 1, day)) for day in (1, 2, 2)]
        )
    )
    feed(PEAK_DAYS_CASE, source, store)
    assert_same_rows(store.read(PEAK_DAYS_CASE.result), [(1, date(2025, 1, 2), 2)])
    feed(PEAK_DAYS_CASE, source, store, [make_change_row(1, 3, day=2, signed="N")])
    assert_same_rows(store.read(PEAK_DAYS_CASE.result), [(1, date(2025, 1, 1), 1)])
    feed(
        PEAK_DAYS_CASE,
        source,
        store,
        [make_change_row(2, 1, 1, signed=None), make_change_row(3, 2, 2, signed="s")],
    )
    assert store.read(PEAK_DAYS_CASE.result).isEmpty()


def test_table_rejects_batches_from_another_checkpoint(
    spark, feed, source_of, store, tmp_path
):
    source = source_of(**build_document_tables(make_document()))
    feed(INGREDIENT_MONTHLY_CASE, source, store, [(1, 1, "alfa")])
    stream_df = read_feed(spark, INGREDIENT_MONTHLY_CASE.feed, tmp_path / "inbox")
    stored_df = store.read(INGREDIENT_MONTHLY_CASE.result)
    query = start_stream(
        stream_df,
        store,
        "other",
        lambda batch: batch.append(INGREDIENT_MONTHLY_CASE.result, stored_df),
        None,
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        query.awaitTermination()
    assert store.read(INGREDIENT_MONTHLY_CASE.result).count() == 1


def partial_refresh(source, store):
    refresh(source, store, only=[DOCUMENTS_DAILY_CASE.result], since=date(2025, 1, 1))


def merged_partials(source, store):
    partials.merge_daily_counts(store, partials.compute_partial_counts(source))


@pytest.mark.parametrize("other_writer", [partial_refresh, merged_partials])
def test_changes_applied_by_another_writer_are_counted_once(
    feed, source_of, store, other_writer
):
    changes = [make_change_row(1, 1, day=1), make_change_row(2, 2, day=2)]
    source = source_of(
        **build_document_tables(make_document(date(2025, 1, 1), signed="N")),
        document_changes=changes,
    )
    feed(DOCUMENTS_DAILY_CASE, source, store)
    other_writer(with_changes_applied(source), store)
    for _ in range(2):
        feed(DOCUMENTS_DAILY_CASE, source, store, changes)
        daily_df = store.read(DOCUMENTS_DAILY_CASE.result).select(
            "day", "documents", "signed"
        )
        assert_same_rows(daily_df, [(date(2025, 1, 1), 1, 1), (date(2025, 1, 2), 1, 1)])


@pytest.mark.parametrize(
    "stream",
    [DOCUMENTS_DAILY_CASE, PEAK_DAYS_CASE, DOCTOR_ACTIVITY_CASE],
    ids=lambda stream: stream.result.name,
)
def test_micro_batch_does_not_read_or_rewrite_unrelated_files(
    stream, feed, source_of, store
):
    high_id = 90_000_000
    old_doc = make_document(
        date(2023, 1, 1), doctor=high_id, patient=1, document_id=high_id
    )
    source_tables = build_document_tables(
        make_document(date(2025, 1, 1), patient=2), old_doc
    )
    source = source_of(**source_tables)
    is_change_feed = stream.feed == "document_changes"
    feed(
        stream,
        source,
        store,
        [] if is_change_feed else source_tables["issued_documents"],
    )
    unrelated_files = [
        path
        for partition in (
            "2023",
            "2023-01",
            high_id // 20_000_000,
            high_id // 1_000_000,
        )
        for path in Path(store.root).glob(f"*/data/*/part={partition}/*.parquet")
    ]
    # Corrupt the files deliberately so that any attempt to read them fails.
    original_contents = {path: path.read_bytes() for path in unrelated_files}
    for path in unrelated_files:
        path.write_bytes(b"not parquet")

    change_row = make_change_row(1, 2, day=1)
    feed(stream, source, store, [change_row if is_change_feed else change_row[2:]])
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert len(unrelated_files) >= 2
    assert sorted(row.documents for row in store.read(stream.result).collect()) == [
        1,
        2,
    ]
