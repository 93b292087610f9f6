from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from rxmart.storage import ByCalendar, ByIdRange, Store, Table
from rxmart.storage.keyed import append_new_keys, merge_partials, upsert_into
from rxmart.storage.scratch import (
    ScratchFolder,
    keeping_results,
    materialize,
    get_shared_root,
)
from rxmart.storage.store import ConcurrentWriteError, MissingTableError
from tests.comparison import assert_same_rows

NOTES = Table(
    "notes", "id bigint, text string, extra string", ("id",), ByIdRange("id", 10)
)
COUNTS = Table("counts", "day date, n bigint", ("day",), ByCalendar("day", "month"))
JOURNAL = Table("journal", "text string")

JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 1)


@pytest.fixture
def rows(spark):
    return lambda table, *values: spark.createDataFrame(list(values), table.ddl)


def test_read_requires_published_or_created_table(store):
    with pytest.raises(MissingTableError):
        store.read(NOTES)
    store.create(NOTES)
    assert store.read(NOTES).dtypes == [
        ("id", "bigint"),
        ("text", "string"),
        ("extra", "string"),
    ]
    assert store.read(NOTES).isEmpty()


def test_create_does_not_overwrite_existing_table(store, rows):
    store.replace(JOURNAL, rows(JOURNAL, ("kept",)))
    store.create(JOURNAL)
    assert_same_rows(store.read(JOURNAL), [("kept",)])


def test_reader_keeps_snapshot_when_table_is_replaced(store, rows):
    store.replace(COUNTS, rows(COUNTS, (JANUARY, 1)))
    snapshot_df = store.read(COUNTS)
    store.replace(COUNTS, rows(COUNTS, (FEBRUARY, 2)))
    assert_same_rows(snapshot_df, [(JANUARY, 1)])
    assert_same_rows(store.read(COUNTS), [(FEBRUARY, 2)])


def test_failed_or_unpublished_write_is_not_visible(store, rows):
    store.replace(COUNTS, rows(COUNTS, (JANUARY, 1)))
    failing_df = rows(COUNTS, (FEBRUARY, 2)).withColumn(
        "n", raise_error("lost").cast("long")
    )
    with pytest.raises(Exception, match="lost"):
        store.replace(COUNTS, failing_df)
    store.open(COUNTS).stage(rows(COUNTS, (FEBRUARY, 3)))
    assert_same_rows(store.read(COUNTS), [(JANUARY, 1)])


def test_concurrent_write_conflict_rejects_later_publish(store, rows):
    staged_write = store.open(JOURNAL).stage(rows(JOURNAL, ("slow",)))
    store.replace(JOURNAL, rows(JOURNAL, ("fast",)))
    with pytest.raises(ConcurrentWriteError):
        staged_write.publish()
    assert_same_rows(store.read(JOURNAL), [("fast",)])


def test_only_superseded_folders_are_reported_as_unused(store, rows):
    store.replace(COUNTS, rows(COUNTS, (JANUARY, 0)))
    superseded = store.read(COUNTS).inputFiles()
    store.replace(COUNTS, rows(COUNTS, (JANUARY, 1), (FEBRUARY, 2)))
    superseded += store.read(COUNTS, low=FEBRUARY).inputFiles()
    upsert_into(store, COUNTS, rows(COUNTS, (FEBRUARY, 3)))
    store.open(COUNTS).stage(rows(COUNTS, (JANUARY, 4)))
    unused = store.open(COUNTS).unused_folders()
    assert all(folder in path for folder, path in zip(unused, superseded, strict=True))


def test_repeated_appends_trigger_compaction(store, rows, monkeypatch):
    monkeypatch.setattr("rxmart.storage.store.MAX_FOLDERS", 2)
    for note_id in range(5):
        append_new_keys(store, NOTES, rows(NOTES, (note_id, None, None)))
        assert len(store.read(NOTES).inputFiles()) <= 2
    assert_same_rows(
        store.read(NOTES).select("id"), [(note_id,) for note_id in range(5)]
    )


def test_read_bounds_prune_partitions(store, rows):
    store.replace(COUNTS, rows(COUNTS, (JANUARY, 1), (FEBRUARY, 2)))
    (scanned_file,) = store.read(COUNTS, low=FEBRUARY).inputFiles()
    assert "2025-02" in scanned_file


def test_store_path_supports_special_characters(spark, tmp_path, rows):
    store = Store(spark, f"file://{tmp_path}/a b,ç/")
    store.replace(COUNTS, rows(COUNTS, (JANUARY, 1), (FEBRUARY, 2)))
    assert store.read(COUNTS).count() == 2


def test_upsert_rewrites_only_affected_partitions(spark, store, rows):
    store.replace(NOTES, rows(NOTES, (-1, "a", "x"), (11, "b", "y"), (12, "c", "z")))
    (unaffected_file,) = store.read(NOTES, high=-1).inputFiles()
    batch_df = spark.createDataFrame([(11, None), (25, "d")], "id bigint, text string")
    for _ in range(2):
        upsert_into(store, NOTES, batch_df)
        expected = [(-1, "a", "x"), (11, None, "y"), (12, "c", "z"), (25, "d", None)]
        assert_same_rows(store.read(NOTES), expected)
    assert unaffected_file in store.read(NOTES).inputFiles()


@pytest.mark.parametrize("stored", [[], [(5, "kept", None)]])
@pytest.mark.parametrize("second_id", [1, None])
def test_upsert_rejects_duplicate_or_null_keys(store, rows, stored, second_id):
    store.replace(NOTES, rows(NOTES, *stored))
    with pytest.raises(Exception, match="repeated or null key"):
        upsert_into(store, NOTES, rows(NOTES, (1, "a", None), (second_id, "b", None)))
    assert_same_rows(store.read(NOTES), stored)


def test_append_inserts_first_row_per_new_key(store, rows):
    store.replace(NOTES, rows(NOTES, (1, "stored", None)))
    batch_df = rows(
        NOTES, (1, "differs", "a"), (2, "late", "b"), *[(2, "early", "a")] * 2
    )
    for _ in range(2):
        append_new_keys(store, NOTES, batch_df, first_by=["extra"])
        assert_same_rows(store.read(NOTES), [(1, "stored", None), (2, "early", "a")])


def test_append_without_primary_key_does_not_deduplicate(store, rows):
    for _ in range(2):
        append_new_keys(store, JOURNAL, rows(JOURNAL, ("same",), ("same",)))
    assert store.read(JOURNAL).count() == 4


def test_merge_partials_upserts_sums_and_preserves_other_keys(store, rows):
    store.replace(COUNTS, rows(COUNTS, (JANUARY, 9), (FEBRUARY, 1)))
    for _ in range(2):
        merge_partials(store, COUNTS, rows(COUNTS, (JANUARY, 2), (JANUARY, 3)))
        assert_same_rows(store.read(COUNTS), [(JANUARY, 5), (FEBRUARY, 1)])


def test_keys_are_deduplicated_across_batches(store, rows):
    pairs = Table("pairs", "a int, b int", ("a", "b"))
    merge_partials(store, pairs, rows(pairs, (1, 1), (1, 1), (1, 2)))
    append_new_keys(store, pairs, rows(pairs, (1, 2), (1, 3), (1, 3)))
    assert_same_rows(store.read(pairs), [(1, 1), (1, 2), (1, 3)])


def test_scratch_folder_cleans_up_only_its_own_files(spark):
    def to_local_path(path):
        return Path(path.removeprefix("file:"))

    with ScratchFolder(spark, "test") as outer:
        outer_df = outer.save(spark.range(3))
        with ScratchFolder(spark, "test") as inner:
            inner.save(spark.range(3))
            assert to_local_path(inner.path).parent == to_local_path(
                get_shared_root(spark)
            )
        assert not to_local_path(inner.path).exists()
        assert outer_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://shared/"}, sparkContext=context
    )
    assert get_shared_root(session) == "hdfs://shared"


def test_materialized_results_are_deleted_when_their_context_exits(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    with keeping_results():
        outer_df = materialize(spark.range(3), "test")
        with keeping_results():
            inner_df = materialize(spark.range(3), "test")
        assert exists_on_disk(outer_df) and not exists_on_disk(inner_df)
    assert not exists_on_disk(outer_df)
