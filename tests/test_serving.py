"""Tests for serving pages whose result sets are computed concurrently."""

import json
import time
from threading import Barrier

import pytest

from rxmart import serve, tables
from rxmart.pools import run_concurrently
from rxmart.views import bundles
from rxmart.views.bundles import Bundle
from tests.comparison import assert_same_rows


def run_long_query(spark):
    return (
        spark.range(10**15, numPartitions=1)
        .selectExpr("bit_xor(xxhash64(id))")
        .collect()
    )


def test_served_page_returns_view_rows_in_display_order(awkward_published):
    results = serve(awkward_published.store, bundles.doctors_view)
    expected = bundles.as_json_rows(
        {"": bundles.doctors_view(awkward_published)}
    ).collect()
    assert_same_rows(
        [
            (name, str(record))
            for name, result in results.items()
            for record in result.value
        ],
        [(name, str(json.loads(row))) for _, name, row in expected],
    )
    assert [record["band_no"] for record in results["inactivity_bands"].value] == [
        1,
        2,
        3,
        4,
    ]


def test_result_sets_run_concurrently_in_separate_pools_on_same_snapshot(spark, store):
    table = tables.DIM_STATE
    barrier = Barrier(2, timeout=60)
    store.create(table)

    def build_page(mart):
        def read_states(should_publish):
            if should_publish:
                mart.table(table)
                store.replace(table, spark.sql("SELECT 'XA' AS state"))
            barrier.wait()
            return mart.table(table)

        return Bundle(
            first=lambda: read_states(True), second=lambda: read_states(False)
        )

    def get_count_and_pool(df):
        return df.count(), spark.sparkContext.getLocalProperty("spark.scheduler.pool")

    results = serve(store, build_page, get_count_and_pool)
    assert [result.value for result in results.values()] == [
        (0, "first"),
        (0, "second"),
    ]
    assert store.read(table).count() == 1


def test_short_job_is_not_starved_by_long_job_using_all_cores(spark):
    def run_long_job():
        df = spark.range(10**12, numPartitions=10_000)
        return df.selectExpr("bit_xor(xxhash64(id))").collect()

    def run_short_job():
        while not spark.sparkContext.statusTracker().getActiveStageIds():
            time.sleep(0.05)
        # Raise to cancel the long job so the test can finish.
        raise OSError(f"counted {spark.range(3).count()} rows")

    with pytest.raises(OSError, match="counted 3 rows"):
        run_concurrently(
            spark, {"refresh": run_long_job, "page": run_short_job}, timeout=60
        )


def test_slow_page_is_cancelled_on_timeout(spark):
    with pytest.raises(TimeoutError, match="slow"):
        run_concurrently(
            spark, {"slow": lambda: run_long_query(spark), "quick": list}, timeout=0.5
        )
