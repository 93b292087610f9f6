"""Tests that all-time rollups update incrementally by month and match a full aggregation."""

import random
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest

from rxmart import (
    PublishedMart,
    roll_up,
    tables,
)
from rxmart.operators.day_sets import (
    as_day_sets,
    count_per_day,
    earliest_day,
    latest_day,
)
from rxmart.operators.merge import sum_by_key
from tests.comparison import assert_same_rows
from tests.faults import FailingStore, unreadable

FACT = tables.MEDICATION_MONTHLY
SUMS = tables.MEDICATION_TOTALS
VISIT_CORRECTION = {"visit_corrections": [(1, 2, -7)]}


def publish(store, items, replacing=None):
    rows = [
        (f"2024-{month:02d}", "XA", 1, medication, count)
        for month, medication, count in items
    ]
    store.open(FACT).stage(
        store.spark.createDataFrame(rows, FACT.ddl), replacing
    ).publish()


def totals(store):
    return dict(store.read(SUMS).select("medication", "items").collect())


@pytest.fixture
def behind(store):
    """Return a store with a stale nine-month rollup: one month replaced, one dropped, one added."""
    publish(store, [(1, "GONE", 5), *((month, "KEPT", 1) for month in range(1, 10))])
    roll_up(store, [SUMS])
    publish(store, [(1, "KEPT", 3), (10, "NEW", 2)], replacing=["2024-01", "2024-02"])
    return store


def test_day_sets_preserve_date_bounds_and_daily_counts(spark):
    rng = random.Random(0)
    owner_days = {
        (rng.randrange(9), date(2024, 1, 1) + timedelta(n % 91)) for n in range(300)
    }
    df = as_day_sets(spark.createDataFrame(sorted(owner_days), "owner int, day date"))
    day_sets = sum_by_key(df.drop("day"), ["owner", "month_start"])
    keys = {(owner, day.month) for owner, day in owner_days}
    days_by_key = {
        key: [day for owner, day in owner_days if (owner, day.month) == key]
        for key in keys
    }
    expected_bounds = [
        (owner, min(days), max(days)) for (owner, _), days in days_by_key.items()
    ]
    assert_same_rows(
        day_sets.select("owner", earliest_day(), latest_day()), expected_bounds
    )
    assert_same_rows(
        count_per_day(day_sets, [], "n"), Counter(day for _, day in owner_days).items()
    )


def test_rollup_applies_changed_months_exactly_once_after_failure(behind):
    assert not PublishedMart(behind).holds(SUMS)
    with unreadable(behind.read(FACT, date(2024, 3, 1), date(2024, 9, 1))):
        with pytest.raises(OSError):
            roll_up(FailingStore(behind, SUMS), [SUMS])
        assert totals(behind) == {"GONE": 5, "KEPT": 9}
        assert [roll_up(behind, [SUMS]) for _ in range(2)] == [[SUMS], []]
    assert totals(behind) == {"KEPT": 10, "NEW": 2} and PublishedMart(behind).holds(
        SUMS
    )


@pytest.mark.parametrize("with_folder", [False, True])
def test_rollup_is_fully_recomputed_when_superseded_files_are_deleted(
    behind, with_folder, caplog
):
    superseded_dir = Path(behind.open(FACT).unused_folders()[0])
    for file in superseded_dir.iterdir():
        file.unlink()
    if with_folder:
        superseded_dir.rmdir()
    roll_up(behind, [SUMS])
    assert totals(behind) == {"KEPT": 10, "NEW": 2} and "summed whole" in caplog.text
