"""Tests for bitmap-encoded ID sets and the mart's monthly patient sets."""

import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from rxmart import PublishedMart, Scope, tables
from rxmart.jobs.patient_sets import update_patient_sets
from rxmart.operators import bitmaps
from rxmart.plans.patients import get_patient_bitmaps
from tests.comparison import assert_same_rows
from tests.faults import FailingStore
from tests.inspection import CLUSTER_LIKE_CONF, count_rows_per_task

FACT = tables.DOCTOR_PATIENT_DAILY
SETS = tables.PATIENT_SETS[FACT]
BIT_POSITIONS_SCHEMA = "id long, home long, seat long"
EDGE_IDS = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 32_768, 2**63 - 1]


def patients(mart, scope=Scope()):
    bitmap_df = get_patient_bitmaps(mart, FACT, "doctor_id", scope=scope)
    return bitmaps.count_members(bitmap_df, "patients", ["doctor_id"])


def test_distinct_counts_are_exact_for_mapped_and_raw_signed_ids(spark):
    rng = random.Random(1)
    ids = EDGE_IDS + [rng.randrange(-(2**63), 2**63) for _ in range(300)]
    rows = [(rng.randrange(3), rng.randrange(4), member) for member in ids * 3]
    expected = defaultdict(set)
    for owner, month, member in rows:
        for group in ((owner, month), (owner, None), (None, month)):
            expected[group].add(member)

    df = spark.createDataFrame(rows, "owner long, month int, id long")
    new_ids = df.groupBy("id").agg(F.min("owner").alias("owner"))
    positions = bitmaps.assign_bit_positions(
        spark.createDataFrame([], BIT_POSITIONS_SCHEMA), new_ids
    )
    for bitmap_df in (
        bitmaps.encode_mapped_ids(df, positions),
        bitmaps.encode_raw_ids(df, "id"),
    ):
        counts_df = bitmaps.count_members(
            bitmap_df, "n", ["owner", "month"], ["owner"], ["month"]
        )
        assert_same_rows(
            counts_df, [(*group, len(members)) for group, members in expected.items()]
        )


def test_new_ids_get_next_available_bit_positions_per_owner(spark):
    existing_positions = spark.createDataFrame(
        [(50, 1, 0), (40, 1, 1)], BIT_POSITIONS_SCHEMA
    )
    new_ids = spark.createDataFrame([(9, 1), (-9, 1), (7, 2)], "id long, owner long")
    assert_same_rows(
        bitmaps.assign_bit_positions(existing_positions, new_ids),
        [(-9, 1, 2), (9, 1, 3), (7, 2, 0)],
    )


def test_bit_position_assignment_spreads_skewed_owner_across_tasks(spark, configure):
    configure(CLUSTER_LIKE_CONF)
    new_ids = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS owner"
    )
    positions = bitmaps.assign_bit_positions(
        spark.range(0).selectExpr("id AS home", "id AS seat"), new_ids
    )
    assert max(count_rows_per_task(positions.filter("seat >= 0"))) < 2 * 60_000 / 32
    assert positions.select("home", "seat").distinct().count() == 60_000


def test_patient_sets_track_any_fact_write_and_are_bypassed_when_stale(spark, store):
    def make_fact_df(month, start, end):
        columns = f"DATE '2025-{month}-15'", "'XA'", "1L", "xxhash64(id)"
        return spark.range(start, end).selectExpr(*columns).toDF(*FACT.columns)

    mart = PublishedMart(store)
    store.replace(
        FACT,
        make_fact_df(1, 0, 640)
        .union(make_fact_df(2, 0, 640))
        .union(make_fact_df(3, 700, 710)),
    )
    update_patient_sets(store, [FACT])
    assert store.read(SETS).count() < 32
    assert all(f"/{SETS.name}/" in path for path in patients(mart).inputFiles())
    initial_positions = set(store.read(tables.PATIENT_BIT_POSITIONS).collect())

    store.open(FACT).stage(make_fact_df(2, 600, 670), ["2025-02", "2025-03"]).publish()
    with pytest.raises(OSError):
        update_patient_sets(FailingStore(store, SETS), [FACT])
    assert not mart.holds(SETS)
    assert_same_rows(patients(mart), [(1, 670)])
    update_patient_sets(store, [FACT])
    assert mart.holds(SETS) and initial_positions < set(
        store.read(tables.PATIENT_BIT_POSITIONS).collect()
    )
    assert_same_rows(patients(mart), [(1, 670)])


@pytest.mark.parametrize(
    ("scope", "daily_months"),
    [
        (Scope(date(2025, 5, 1), date(2025, 5, 31)), set()),
        (Scope(date(2024, 8, 24), date(2025, 7, 24), "XA"), {"2024-08", "2025-07"}),
        (Scope(end=date(2025, 5, 25)), {"2025-05"}),
        (
            Scope(date(2025, 4, 26), date(2025, 6, 24)),
            {"2025-04", "2025-05", "2025-06"},
        ),
    ],
    ids=["whole month", "ragged year", "open start", "short"],
)
def test_long_date_range_scans_daily_fact_only_for_partial_months(
    awkward_published, monkeypatch, scope, daily_months
):
    monkeypatch.setattr("rxmart.plans.patients.MIN_RAGGED_DAYS", 90)
    counts_df = patients(awkward_published, scope)
    fact_files = [path for path in counts_df.inputFiles() if f"/{FACT.name}/" in path]
    assert {path.partition("part=")[2][:7] for path in fact_files} == daily_months
    scoped_df = scope.apply(awkward_published.table(FACT))
    assert_same_rows(
        counts_df, scoped_df.groupBy("doctor_id").agg(count_distinct("patient_id"))
    )
