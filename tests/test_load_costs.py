"""Test the shuffle cost of each load by inspecting the query plans of its writes."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rxmart import LiveMart, quality, tables
from rxmart.jobs import emissions
from rxmart.jobs.backfill import CHECKED_FACTS, reconcile_and_backfill
from rxmart.jobs.loads import load_tables
from rxmart.jobs.refresh import load_in_stages
from rxmart.jobs.rollups import roll_up
from rxmart.operators.lookups import narrow_to_batch
from rxmart.operators.totals import with_totals, with_partition_local_totals
from rxmart.plans.facts import aggregate_daily_activity
from tests.builders import make_document, build_document_tables
from tests.comparison import assert_same_rows
from tests.inspection import CLUSTER_LIKE_CONF, plan

MAY, JUNE = date(2025, 5, 9), date(2025, 6, 9)


@pytest.fixture
def written(monkeypatch):
    """Record the path and query plan of every subsequent Parquet write."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        writes.append((path, plan(writer._df)))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return writes


def test_fine_grained_fact_is_aggregated_and_partitioned_in_one_shuffle(
    source_of, store, written
):
    fact = tables.DOCTOR_TYPE_DAILY
    live_mart = LiveMart(
        source_of(
            **build_document_tables(
                make_document(MAY),
                make_document(MAY),
                make_document(JUNE),
                make_document(JUNE, None),
            )
        )
    )
    load_tables(live_mart, store, [fact])
    assert [plan_text.count("Exchange hash") for _, plan_text in written] == [1]
    assert_same_rows(store.read(fact).select("day", "documents"), [(MAY, 2), (JUNE, 1)])


def test_merging_splits_single_month_across_files_and_rejects_null_key(
    spark, store, configure
):
    configure(CLUSTER_LIKE_CONF)
    fact = tables.DOCTOR_PATIENT_DAILY
    df = spark.range(4000).selectExpr(
        f"DATE '{MAY}'", "'XA'", "1L", "nullif(id % 2000, 0)"
    )
    df = df.toDF(*fact.columns)
    store.open(fact).stage(df.dropna(), merging=[]).publish()
    rows_per_file = Counter(store.read(fact).select("_metadata.file_name").collect())
    assert rows_per_file.total() == 1999 and max(rows_per_file.values()) < 1200
    with pytest.raises(Exception, match="repeated or null key"):
        store.open(fact).stage(df, merging=[])


@pytest.mark.parametrize("fact", [tables.DOCTOR_DAILY, tables.DOCTOR_PATIENT_DAILY])
def test_month_overwrite_has_same_shuffle_count_as_full_load(
    mart_of, store, written, fact
):
    load_tables(
        mart_of(
            **build_document_tables(
                make_document(MAY, patient=1), make_document(JUNE, patient=1)
            )
        ),
        store,
        [fact],
    )
    live_mart = mart_of(
        **build_document_tables(
            make_document(MAY, patient=1),
            make_document(JUNE, 2, patient=2),
            make_document(JUNE, 2, patient=2),
        )
    )
    load_tables(live_mart, store, [fact], {fact: ["2025-06"]})
    full_load_shuffles, month_shuffles = (
        plan_text.count("Exchange hash") for _, plan_text in written
    )
    assert month_shuffles == full_load_shuffles
    assert_same_rows(store.read(fact), live_mart.table(fact))


def test_corrections_are_upserted_without_shuffle(source_of, configure):
    configure(CLUSTER_LIKE_CONF)
    source = source_of(
        visits=[(1, 1, 1), (2, 2, 2)], visit_corrections=[(2, 5, None), (3, 6, 7)]
    )
    visits_df = source.upserting(visits=source.table("visit_corrections")).table(
        "visits"
    )
    assert "Exchange hash" not in plan(visits_df)
    assert_same_rows(
        visits_df.select(visits_df.columns[:3]), [(1, 1, 1), (2, 5, None), (3, 6, 7)]
    )


def test_full_document_rows_are_shuffled_only_for_visit_join(awkward_source, configure):
    expected = LiveMart(awkward_source).table(tables.EMISSIONS).collect()
    configure(CLUSTER_LIKE_CONF)
    emissions_df = LiveMart(awkward_source).table(tables.EMISSIONS)
    plan_above_document_scan = plan(emissions_df).partition("FileScan")[0]
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)", plan_above_document_scan
    ) == ["visit_id"]
    assert Counter(emissions_df.collect()) == Counter(expected)


def test_staged_load_prunes_shared_document_columns_and_writes_zstd(
    mart_of, store, written
):
    live_mart = mart_of(
        **build_document_tables(make_document(MAY, patient=1)), care_units=[(1, "XA")]
    )
    target_tables = tables.PLATFORM_DAILY, tables.DOCTOR_DAILY
    load_in_stages(live_mart, store, target_tables)
    (shared_plan,) = (
        plan_text for path, plan_text in written if "rxmart-refresh" in path
    )
    assert "platform" in shared_plan and not re.search(
        "qr_code|app_version|facility_code", shared_plan
    )
    for table in target_tables:
        assert_same_rows(store.read(table), live_mart.table(table), table.name)
        assert all(
            path.endswith(".zstd.parquet") for path in store.read(table).inputFiles()
        )


def test_daily_activity_and_rollup_use_one_shuffle_each(mart_of, store, written):
    live_mart = mart_of(
        **build_document_tables(
            make_document(MAY, patient=1),
            make_document(MAY, patient=1),
            make_document(MAY, signed="N"),
        )
    )
    daily_df = aggregate_daily_activity(live_mart, ["doctor_id"])
    assert plan(daily_df).count("Exchange hash") == 1
    assert_same_rows(daily_df, [(1, MAY, 2, 1)])
    load_tables(live_mart, store, [tables.DOCTOR_TYPE_DAILY])
    roll_up(store, [tables.SNAP_DOCTOR_TYPE])
    assert written[-1][1].count("Exchange") == 1
    assert_same_rows(
        store.read(tables.SNAP_DOCTOR_TYPE), live_mart.table(tables.SNAP_DOCTOR_TYPE)
    )


def test_batched_load_does_not_broadcast_visit_ids(
    source_of, store, configure, written
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    partition_width = tables.BY_DOCUMENT_ID.width
    source = source_of(
        **build_document_tables(
            *(
                make_document(MAY, n + 1, document_id=n * partition_width + 1)
                for n in range(3)
            )
        )
    )
    # The first and last batch groups share a visit; the middle one has a null visit ID.
    shared_visit_id = source.id_bounds("visits").high
    visit_id_col = when(
        col("document_id") != partition_width + 1, lit(shared_visit_id).cast("long")
    )
    documents_df = source.table("issued_documents").withColumn("visit_id", visit_id_col)
    source = source.replacing(issued_documents=documents_df)
    emissions.load_all(source, store, batches_per_leg=1)
    batch_group_plans = [
        plan_text for path, plan_text in written if "/emissions/" in path
    ]
    assert len(batch_group_plans) == 3 and not any(
        "Broadcast" in plan_text for _, plan_text in written
    )
    stored_df = store.read(tables.EMISSIONS).select("document_id", "doctor_id")
    assert_same_rows(stored_df, [(1, 3), (2 * partition_width + 1, 3)])


def test_fact_and_snapshot_load_without_materialising_documents(
    mart_of, store, written
):
    live_mart = mart_of(
        **build_document_tables(
            make_document(MAY, lines=["a", "b"]), make_document(JUNE, lines=["a"])
        )
    )
    load_in_stages(
        live_mart, store, [tables.MEDICATION_MONTHLY, tables.SNAP_MEDICATION_TOP]
    )
    assert all(
        path.startswith(store.root) and "Expand" not in plan_text
        for path, plan_text in written
    )
    assert_same_rows(
        store.read(tables.SNAP_MEDICATION_TOP),
        live_mart.table(tables.SNAP_MEDICATION_TOP),
    )


def test_partition_local_totals_match_grouping_sets(spark):
    rows = [
        ("a", "XA", 1, 1),
        ("a", "**", 1, 2),
        ("a", None, 0, 4),
        (None, "XA", None, 8),
    ]
    df = spark.createDataFrame(
        rows * 2, "text string, state string, code int, items long"
    )
    args = df, ["text"], {"state": "**", "code": 0}, F.sum("items").alias("items")
    assert plan(with_partition_local_totals(*args)).count("Exchange") == 1
    assert_same_rows(with_partition_local_totals(*args), with_totals(*args))


def test_rebuilding_monthly_medication_counts_uses_one_shuffle(mart_of, store, written):
    fact = tables.MEDICATION_MONTHLY
    live_mart = mart_of(
        **build_document_tables(
            make_document(MAY, lines=["a  b", " A\tB", None]),
            make_document(JUNE, lines=["c"]),
        )
    )
    store.create(fact)
    load_tables(live_mart, store, [fact], {fact: ["2025-01", "2025-03", "2025-05"]})
    assert [plan_text.count("Exchange hash") for _, plan_text in written] == [1]
    counts_df = store.read(fact).select("month", "medication", "items")
    assert_same_rows(
        counts_df, [("2025-05", "A B", 2), ("2025-05", "NAO_INFORMADO", 1)]
    )


def test_dense_batch_filters_scan_with_single_range_predicate(spark, configure):
    configure(CLUSTER_LIKE_CONF)
    filtered_df = narrow_to_batch(
        spark.range(10_000), spark.range(1000, 9000), "id", max_keys=1
    )
    assert plan(filtered_df).count(">=") == 1 and filtered_df.count() == 8000


def test_backfill_compares_rows_only_in_mismatched_months(
    source_of, store, monkeypatch
):
    unchanged_document = make_document(date(2025, 1, 9), patient=1)
    load_tables(
        LiveMart(
            source_of(
                **build_document_tables(
                    unchanged_document, make_document(MAY, patient=1)
                )
            )
        ),
        store,
        CHECKED_FACTS,
    )
    source = source_of(
        **build_document_tables(
            unchanged_document,
            make_document(JUNE, patient=1),
            make_document(JUNE, 2, patient=2),
        )
    )
    drift_rows = []
    original_emission_drift = quality.emission_drift

    def record_drift(*args):
        drift_rows.extend(
            original_emission_drift(*args)
            .select("documents", "missing", "outdated")
            .collect()
        )
        return original_emission_drift(*args)

    monkeypatch.setattr(quality, "emission_drift", record_drift)
    reconcile_and_backfill(source, store)
    assert drift_rows == [(2, 1, 1)]
    for fact in CHECKED_FACTS:
        assert_same_rows(store.read(fact), LiveMart(source).table(fact), fact.name)
