"""Test that sparse 64-bit IDs produce few partitions and balanced batch groups."""

import random
from bisect import bisect_right
from datetime import date

import pytest
from pyspark.sql.functions import col, xxhash64

from rxmart import LiveMart, tables
from rxmart.functions.numbers import count_bounds_at_most
from rxmart.jobs import backfill, emissions, extract
from rxmart.jobs.loads import load_tables
from rxmart.operators.quantiles import sample_every_nth
from rxmart.sources.ranges import FULL_ID_RANGE, IdRange
from tests.builders import make_document, build_document_tables
from tests.comparison import assert_same_rows
from tests.inspection import CLUSTER_LIKE_CONF
from tests.test_jobs import (
    FlakyRecordingSource,
    read_document_ids,
    make_documents_with_ids,
)

LANDED_DOCUMENTS = extract.LANDED_DOCUMENTS


def generate_skewed_ids(count, low=1):
    """Return sorted IDs, half consecutive and half spread from `low` to the maximum ID."""
    rng = random.Random(count)
    random_ids = [rng.randrange(low, FULL_ID_RANGE.high) for _ in range(count // 2 - 2)]
    return sorted([low, *range(10, 10 + count // 2), *random_ids, FULL_ID_RANGE.high])


def count_ids_per_range(ranges, ids):
    return [sum(low <= value <= high for value in ids) for low, high in ranges]


def test_quantiles_are_exact_across_many_partitions(spark, configure):
    configure(CLUSTER_LIKE_CONF)
    values_df = spark.range(5000).select(xxhash64("id"))
    assert (
        sample_every_nth(values_df, 37)
        == sorted(value for (value,) in values_df.collect())[::37]
    )


@pytest.mark.parametrize("bounds", [[3], [-(2**63), -5, 0, 1], list(range(-9, 9, 2))])
def test_count_bounds_at_most_matches_bisect_right(spark, bounds):
    actual_df = spark.range(-12, 12).select(
        "id", count_bounds_at_most(col("id"), bounds)
    )
    assert_same_rows(actual_df, [(n, bisect_right(bounds, n)) for n in range(-12, 12)])


def test_batch_groups_align_to_partition_boundaries_and_split_points(spark):
    assert IdRange(-7, 95).legs(10, 3, align=20) == [(-7, 39), (40, 79), (80, 95)]
    split_points = [25, 100, 900, 5000, 9999]
    assert IdRange(1, 6000).legs(10, 2, split_points) == [
        (1, 20),
        (21, 24),
        (25, 899),
        (900, 6000),
    ]
    assert IdRange(950, 6000).legs(10, 1, split_points) == [(950, 4999), (5000, 6000)]


def test_extraction_of_skewed_ids_is_balanced_and_resumable(source_of, store):
    ids = generate_skewed_ids(600)
    source = source_of(**make_documents_with_ids(*ids))
    options = {"batch_ids": 100, "batches_per_leg": 2, "retry_seconds": 0}
    failing_source = FlakyRecordingSource(source, failures=3, sound=1)
    resumed_source = FlakyRecordingSource(source)
    with pytest.raises(Exception, match="connection lost"):
        extract.extract(failing_source, store, **options)
    for _ in range(2):
        extract.extract(resumed_source, store, **options)
    assert (
        count_ids_per_range(failing_source.ranges[:1] + resumed_source.ranges, ids)
        == [200] * 3
    )
    assert (
        read_document_ids(store, LANDED_DOCUMENTS) == ids
        and len(store.read(LANDED_DOCUMENTS).inputFiles()) == 6
    )
    assert store.read(LANDED_DOCUMENTS, ids[450], ids[460]).count() == 100


def test_appending_sparse_ids_preserves_dense_id_partitions(source_of, store):
    dense_ids = [1, 2, 30_000_000]
    sparse_ids = [2**40 * n for n in range(1, 31)]
    extract.extract(source_of(**make_documents_with_ids(*dense_ids)), store)
    original_files = store.read(LANDED_DOCUMENTS).inputFiles()
    extract.extract(
        source_of(**make_documents_with_ids(*dense_ids, *sparse_ids)),
        store,
        batch_ids=10,
    )
    assert read_document_ids(store, LANDED_DOCUMENTS) == dense_ids + sparse_ids
    assert (
        len(set(store.read(LANDED_DOCUMENTS).inputFiles()) - set(original_files)) == 3
    )


def test_every_emissions_load_mode_keeps_partition_count_low(source_of, store):
    ids = generate_skewed_ids(300, FULL_ID_RANGE.low)
    fact = tables.EMISSIONS
    recording_source = FlakyRecordingSource(
        source_of(**make_documents_with_ids(*ids, signed="N"))
    )
    emissions.load_all(recording_source, store, batch_ids=50, batches_per_leg=3)
    assert (
        count_ids_per_range(recording_source.ranges, ids) == [150, 150]
        and not store.open(fact).unused_folders()
    )

    updated_source = source_of(
        **build_document_tables(
            *(make_document(date(2025, 1, 1), document_id=n) for n in [7, *ids[1:]])
        )
    )
    emissions.load_recent(updated_source, store)
    backfill.reconcile_and_backfill(updated_source, store, batches_per_leg=1000)
    assert_same_rows(store.read(fact), LiveMart(updated_source).table(fact))
    assert len(store.open(fact).partitions()) == 6

    load_tables(LiveMart(updated_source), store, [fact])
    assert len(store.open(fact).partitions()) == 1 and store.read(fact).count() == 300
