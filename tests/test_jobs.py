from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from rxmart import LiveMart, ParquetSource, PublishedMart, Scope, tables
from rxmart.jobs import backfill, emissions, extract, partials, setup
from rxmart.sources.ranges import (
    IDS_PER_BATCH,
    BATCHES_PER_CORE,
    MAX_BATCH_GROUPS,
    IdRange,
)
from rxmart.storage import ByIdRange, Store, Table
from rxmart.views import bundles
from tests.builders import make_document, build_document_tables
from tests.comparison import assert_same_rows
from tests.faults import FailingStore


class FlakyRecordingSource(ParquetSource):
    """Record the ID ranges read, and fail `failures` reads inside Spark after `sound` successful ones."""

    def __init__(self, source: ParquetSource, failures: int = 0, sound: int = 0):
        super().__init__(source.spark, source.folder)
        self.failing = range(sound + 1, sound + failures + 1)
        self.ranges = []

    def id_range(self, name, ids, batch_ids):
        self.ranges.append(ids)
        df = super().id_range(name, ids, batch_ids)
        if len(self.ranges) not in self.failing:
            return df
        return df.withColumn("qr_code", raise_error("connection lost").cast("string"))


def make_documents_with_ids(*ids, **fields):
    return build_document_tables(*[make_document(document_id=n, **fields) for n in ids])


def read_document_ids(store, table):
    return sorted(row.document_id for row in store.read(table).collect())


def test_batch_groups_cover_range_without_gaps_or_overlaps(spark):
    assert IdRange(1, 45).legs(10, 2) == [(1, 20), (21, 40), (41, 45)]
    assert IdRange(5, 4).legs(10) == []
    batch_groups = IdRange(1, 2**63 - 1).legs(2_000_000)
    assert len(batch_groups) == MAX_BATCH_GROUPS and batch_groups[-1].high == 2**63 - 1
    assert all(
        left.high + 1 == right.low
        for left, right in zip(batch_groups, batch_groups[1:])
    )
    with pytest.raises(ValueError):
        IdRange(1, 5).legs(0)


def test_resumed_full_load_matches_uninterrupted_load(
    awkward_source, awkward_live, store
):
    store.create(tables.EMISSIONS)
    failing_store = FailingStore(store, tables.EMISSIONS, allowed=1)
    with pytest.raises(OSError):
        emissions.load_all(awkward_source, failing_store, batches_per_leg=8)
    last_loaded_id = max(read_document_ids(store, tables.EMISSIONS))
    recording_source = FlakyRecordingSource(awkward_source)
    emissions.load_all(recording_source, store, batches_per_leg=8)
    assert recording_source.ranges[0].low > last_loaded_id
    assert not [
        path
        for path in store.open(tables.EMISSIONS).unused_folders()
        if "part=" in path
    ]
    assert_same_rows(store.read(tables.EMISSIONS), awkward_live.table(tables.EMISSIONS))


@pytest.mark.parametrize(
    ("load", "table"),
    [
        (extract.extract, extract.LANDED_DOCUMENTS),
        (emissions.load_all, tables.EMISSIONS),
    ],
    ids=["extract", "emissions"],
)
def test_resume_rereads_only_failed_batch_group_by_default(
    spark, source_of, store, load, table
):
    group_width = (
        IDS_PER_BATCH * BATCHES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    if table == tables.EMISSIONS:
        # This load overwrites partitions, so its batch group extends to a partition boundary.
        group_width += -(group_width + 1) % tables.BY_DOCUMENT_ID.width
    first_range = (1, group_width)
    second_range = (group_width + 1, group_width + 5)
    source = source_of(**make_documents_with_ids(1, 2, group_width + 5))
    failing_source = FlakyRecordingSource(source, failures=3, sound=1)
    with pytest.raises(Exception, match="connection lost"):
        load(failing_source, store, retry_seconds=0)
    assert failing_source.ranges == [
        first_range,
        second_range,
        second_range,
        second_range,
    ] and read_document_ids(store, table) == [1, 2]
    resumed_source = FlakyRecordingSource(source, failures=1)
    load(resumed_source, store, retry_seconds=0)
    assert resumed_source.ranges == [second_range, second_range] and read_document_ids(
        store, table
    ) == [1, 2, group_width + 5]


def test_full_load_removes_stale_rows(source_of, store):
    emissions.load_all(
        source_of(**make_documents_with_ids(-5, 10, 11, 12, 45_000_000)), store
    )
    emissions.load_all(
        source_of(**make_documents_with_ids(10, 12)),
        store,
        batch_ids=2,
        batches_per_leg=1,
    )
    assert read_document_ids(store, tables.EMISSIONS) == [10, 12]
    emissions.load_all(source_of(), store)
    assert read_document_ids(store, tables.EMISSIONS) == []


def test_backfill_reloads_only_mismatched_data_and_resumes_after_failure(
    source_of, store
):
    days = [date(2025, month, 1) for month in (1, 2, 3, 4)]
    documents = [
        make_document(day, patient=7, document_id=10 * n + 1)
        for n, day in enumerate(days)
    ]
    live_mart = LiveMart(source := source_of(**build_document_tables(*documents)))
    daily_df, patients_df, emissions_df = map(live_mart.table, backfill.CHECKED_FACTS)
    corrupted_signed = when(col("day") == days[2], 0).otherwise(col("signed"))
    store.replace(
        tables.DOCUMENTS_DAILY, daily_df.withColumn("signed", corrupted_signed)
    )
    store.replace(tables.DOCTOR_PATIENT_DAILY, patients_df.filter(col("day") > days[0]))
    store.replace(tables.EMISSIONS, emissions_df.filter("document_id IN (1, 21)"))
    original_files = store.read(tables.DOCTOR_PATIENT_DAILY).inputFiles()

    options = {"batch_ids": 10, "batches_per_leg": 1, "retry_seconds": 0}
    failing_source = FlakyRecordingSource(source, failures=3, sound=1)
    resumed_source = FlakyRecordingSource(source)
    with pytest.raises(Exception, match="connection lost"):
        backfill.reconcile_and_backfill(failing_source, store, **options)
    report_df = backfill.reconcile_and_backfill(resumed_source, store, **options)
    assert (failing_source.ranges, resumed_source.ranges) == (
        [(11, 20), *[(31, 40)] * 3],
        [(31, 40)],
    )
    assert_same_rows(
        report_df.filter("repaired"), [("emissions", "2025-04", 1, 0, True, 1)]
    )
    for fact in backfill.CHECKED_FACTS:
        assert_same_rows(store.read(fact), live_mart.table(fact), fact.name)
    assert set(original_files) < set(
        store.read(tables.DOCTOR_PATIENT_DAILY).inputFiles()
    )
    failed_checks_df = (
        store.read(backfill.MONTH_CHECKS)
        .filter("not intact")
        .select("check_no", "phase")
    )
    assert_same_rows(failed_checks_df, [(1, "before")] * 4 + [(2, "before")])

    versions = [store.open(fact).number for fact in backfill.CHECKED_FACTS]
    rerun_report_df = backfill.reconcile_and_backfill(
        source, store, Scope(days[3]), today=days[3]
    )
    assert_same_rows(
        rerun_report_df.select("month", "repaired"), [("2025-04", False)] * 3
    )
    assert [store.open(fact).number for fact in backfill.CHECKED_FACTS] == versions
    assert_same_rows(store.read(tables.DIM_DATE).select("day"), [(days[3],)])


def test_incremental_load_rereads_only_latest_batches(source_of, store):
    assert emissions.get_incremental_start(store) == 1
    emissions.load_recent(
        source_of(**make_documents_with_ids(0, 29, 30, 57, signed="N")),
        store,
        batch_ids=10,
    )
    updated_source = FlakyRecordingSource(
        source_of(**make_documents_with_ids(29, 30, 64, signed="S"))
    )
    with pytest.raises(OSError):
        emissions.load_recent(
            updated_source, FailingStore(store, tables.EMISSIONS), batch_ids=10
        )
    emissions.load_recent(updated_source, store, batch_ids=10)
    assert updated_source.ranges == [(30, 64), (30, 64)]
    stored_df = store.read(tables.EMISSIONS).select("document_id", "signed")
    assert_same_rows(stored_df, [(29, "N"), (30, "S"), (57, "N"), (64, "S")])


def test_interrupted_extraction_resumes_without_gaps_or_duplicates(source_of, store):
    source = FlakyRecordingSource(
        source_of(**make_documents_with_ids(-3, 0, 1, 10, 11, 35))
    )
    landing_table = extract.LANDED_DOCUMENTS
    options = {"batch_ids": 10, "batches_per_leg": 1}
    store.create(landing_table)
    with pytest.raises(OSError):
        extract.extract(
            source, FailingStore(store, landing_table, allowed=1), **options
        )
    assert read_document_ids(store, landing_table) == [1, 10]
    for _ in range(2):
        extract.extract(source, store, **options)
    assert source.ranges == [(1, 10), (11, 20), (11, 20), (21, 30), (31, 35)]
    assert (
        "report_text"
        not in store.spark.read.parquet(*store.read(landing_table).inputFiles()).columns
    )
    manifest = extract.build_document_manifest(store.read(landing_table), 10).collect()
    assert_same_rows(
        [row[:4] for row in manifest], [(1, 1, 10, 2), (2, 11, 20, 1), (4, 31, 35, 1)]
    )


def test_range_read_is_attempted_up_to_three_times(source_of, store):
    source = source_of(**make_documents_with_ids(1, 2))
    failing_source = FlakyRecordingSource(source, failures=3)
    with pytest.raises(Exception, match="connection lost"):
        extract.extract(failing_source, store, retry_seconds=0)
    assert (
        len(failing_source.ranges) == 3
        and read_document_ids(store, extract.LANDED_DOCUMENTS) == []
    )
    extract.extract(FlakyRecordingSource(source, failures=2), store, retry_seconds=0)
    assert read_document_ids(store, extract.LANDED_DOCUMENTS) == [1, 2]


@pytest.mark.parametrize("batch_ids", [1, 3_000_000, 10**12])
def test_merged_partial_counts_are_independent_of_batch_size(
    awkward_live, store, batch_ids
):
    expected_df = awkward_live.table(tables.DOCUMENTS_DAILY).withColumn(
        "stale", lit(False)
    )
    for _ in range(2):
        counts_df = partials.compute_partial_counts(awkward_live.source, batch_ids)
        assert_same_rows(partials.merge_daily_counts(store, counts_df), expected_df)


def test_setup_is_idempotent_and_makes_views_queryable(awkward_source, store):
    setup.set_up(awkward_source, store)
    seeded_rows = store.read(tables.SYNONYMS).collect()
    setup.set_up(awkward_source, store)
    assert_same_rows(store.read(tables.SYNONYMS), seeded_rows)
    assert all(store.open(table).exists for table in tables.ALL_TABLES)
    assert_same_rows(
        bundles.documents_view(PublishedMart(store))["kpis"], [(0, 0, 0, 0, 0.0)]
    )


CURRENT_SCHEMA_TABLE = Table(
    "things", "id bigint, size bigint, added string", ("id",), ByIdRange("id", 10)
)
OLD_SCHEMA_TABLE = replace(
    CURRENT_SCHEMA_TABLE, ddl="id bigint, size int, obsolete string"
)


@pytest.fixture
def mixed_store(spark, store) -> Store:
    store.replace(
        OLD_SCHEMA_TABLE, spark.createDataFrame([(1, 7, "x")], OLD_SCHEMA_TABLE.ddl)
    )
    current_schema_df = spark.createDataFrame(
        [(2, 2**40, ""), (20, 8, "y")], CURRENT_SCHEMA_TABLE.ddl
    )
    store.open(CURRENT_SCHEMA_TABLE).stage_append(current_schema_df).publish()
    return store


def test_migration_rewrites_outdated_partitions_once(spark, mixed_store):
    (up_to_date_file,) = mixed_store.read(CURRENT_SCHEMA_TABLE, low=20).inputFiles()
    setup.migrate(mixed_store, CURRENT_SCHEMA_TABLE)
    files = mixed_store.read(CURRENT_SCHEMA_TABLE).inputFiles()
    assert up_to_date_file in files
    assert all(
        spark.read.parquet(path).schema == CURRENT_SCHEMA_TABLE.schema for path in files
    )
    assert_same_rows(
        mixed_store.read(CURRENT_SCHEMA_TABLE),
        [(1, 7, None), (2, 2**40, ""), (20, 8, "y")],
    )
    setup.migrate(mixed_store, CURRENT_SCHEMA_TABLE)
    assert sorted(mixed_store.read(CURRENT_SCHEMA_TABLE).inputFiles()) == sorted(files)


def test_failed_or_lossy_migration_leaves_table_unchanged(mixed_store):
    original_files = sorted(mixed_store.read(CURRENT_SCHEMA_TABLE).inputFiles())
    with pytest.raises(OSError):
        setup.migrate(
            FailingStore(mixed_store, CURRENT_SCHEMA_TABLE), CURRENT_SCHEMA_TABLE
        )
    with pytest.raises(ValueError, match="size"):
        setup.migrate(mixed_store, OLD_SCHEMA_TABLE)
    assert sorted(mixed_store.read(CURRENT_SCHEMA_TABLE).inputFiles()) == original_files
    assert len(mixed_store.read(CURRENT_SCHEMA_TABLE).collect()) == 3
