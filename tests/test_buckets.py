"""Tests that a landed, bucketed source returns the same rows with fewer shuffles."""

import re

import pytest
from pyspark.sql.functions import count, month

from rxmart import (
    LandedSource,
    LiveMart,
    Store,
    land,
    tables,
)
from rxmart.plans.documents import DOCUMENTS
from tests.comparison import assert_same_rows
from tests.inspection import CLUSTER_LIKE_CONF, plan, count_rows_per_task

JOIN_CHAIN_TABLES = [
    "issued_documents",
    "visits",
    "unit_links",
    "care_units",
    "prescription_lines",
]


def get_shuffle_keys(df):
    """Return the first partitioning key of each shuffle required by a join or aggregation."""
    return re.findall(
        r"Exchange hashpartitioning\((\w+)#.*ENSURE_REQUIREMENTS", plan(df)
    )


@pytest.fixture(scope="module")
def landed(spark, awkward_source, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("landed"))
    with pytest.MonkeyPatch.context() as patch:
        # Treat every sampled key as a hot key, including null.
        patch.setattr("rxmart.operators.lookups._MIN_HITS", 1)
        land(awkward_source, store, JOIN_CHAIN_TABLES, buckets=7)
    return LandedSource(store)


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_landing_preserves_rows_and_drops_report_text(spark, landed, awkward_source):
    assert landed.bucketed("visits").salted.count() > landed.table("visits").count()
    for name in ("issued_documents", "visits", "prescription_lines"):
        landed_df, source_df = (
            source.table(name).drop("report_text")
            for source in (landed, awkward_source)
        )
        assert_same_rows(landed_df, source_df, name)
    files = landed.table("issued_documents").inputFiles()
    assert len(files) == 7 and "report_text" not in spark.read.parquet(*files).columns
    assert not spark.catalog.listTables()


def test_documents_join_visits_without_shuffle(landed, awkward_source, no_broadcasts):
    bucketed_df, baseline_df = (
        LiveMart(source).table(DOCUMENTS) for source in (landed, awkward_source)
    )
    assert (
        get_shuffle_keys(bucketed_df).count("visit_id"),
        get_shuffle_keys(baseline_df).count("visit_id"),
    ) == (0, 2)
    assert_same_rows(bucketed_df, baseline_df)


def test_prescription_lines_join_shuffles_only_documents(
    landed, awkward_source, no_broadcasts
):
    fact = tables.MEDICATION_MONTHLY
    bucketed_df, baseline_df = (
        LiveMart(source).table(fact) for source in (landed, awkward_source)
    )
    assert [
        get_shuffle_keys(df).count("document_id") for df in (bucketed_df, baseline_df)
    ] == [1, 2]
    assert_same_rows(bucketed_df, baseline_df)


def test_filtering_documents_preserves_bucketed_joins_to_visits_and_lines(
    landed, awkward_source, no_broadcasts
):
    fact = tables.MEDICATION_MONTHLY
    predicate = month("issued_at") % 2 == 0
    filtered_df = awkward_source.table("issued_documents").filter(predicate)
    sources = landed.of_documents(predicate), awkward_source.replacing(
        issued_documents=filtered_df
    )
    bucketed_df, baseline_df = (LiveMart(source).table(fact) for source in sources)
    assert [
        get_shuffle_keys(bucketed_df).count(key) for key in ("visit_id", "document_id")
    ] == [0, 1]
    assert not bucketed_df.isEmpty()
    assert_same_rows(bucketed_df, baseline_df)


def test_joins_tables_landed_separately_with_different_bucket_counts(
    awkward_source, store, no_broadcasts
):
    land(awkward_source, store, ["issued_documents"], buckets=3)
    land(awkward_source, store, ["visits"], buckets=4)
    bucketed_df, baseline_df = (
        LiveMart(source).rows(DOCUMENTS, "document_id", "patient_id")
        for source in (LandedSource(store), awkward_source)
    )
    assert_same_rows(bucketed_df, baseline_df)


def test_hot_and_null_join_keys_stay_distributed_across_tasks(
    spark, source_of, store, configure, monkeypatch
):
    configure(CLUSTER_LIKE_CONF)
    n_rows = 60_000
    make_df = spark.range(n_rows).selectExpr
    visit_id_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS visit_id"
    source = source_of().replacing(
        issued_documents=make_df("id AS document_id", visit_id_expr),
        visits=make_df(
            "id AS visit_id", "if(id % 2 = 0, 0, id) AS link_id", "id AS patient_id"
        ),
        unit_links=make_df("id AS link_id", "id AS doctor_id", "id AS unit_id"),
    )
    land(source, store, JOIN_CHAIN_TABLES[:3])
    monkeypatch.delattr("rxmart.operators.lookups.hot_keys")
    for column in ("patient_id", "doctor_id"):
        df = LiveMart(LandedSource(store)).rows(DOCUMENTS, column)
        rows_per_task = count_rows_per_task(df)
        assert sum(rows_per_task) == n_rows and max(rows_per_task) < 2 * n_rows / 32
        assert df.agg(count(column)).first()[0] == n_rows * 2 // 3
