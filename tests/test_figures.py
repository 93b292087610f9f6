"""Tests for metrics collected during writes and the quality gate that checks them."""

from dataclasses import replace

import pytest

from rxmart import Gate, PublishedMart, Store, quality, tables
from rxmart.operators.constraints import count_violations
from rxmart.storage import ByIdRange, Table
from rxmart.storage.figures import LoadValidationError, QualityRules
from rxmart.storage.keyed import append_new_keys, upsert_into
from tests.comparison import assert_same_rows

RULES = QualityRules(["flag"], {"flag": ["S"]}, "sum(id)")
FLAGS = Table(
    "flags", "id bigint, flag string", ("id",), ByIdRange("id", 10), rules=RULES
)


@pytest.fixture
def flags(spark):
    return lambda start, end, flag_expr: spark.range(start, end).selectExpr(
        "id", f"string({flag_expr}) AS flag"
    )


def get_recorded_figures(store, table=FLAGS):
    return list(store.open(table).figures.values())


def test_recorded_metrics_match_recount_without_scanning_files(awkward_published):
    status_df = quality.get_table_status(
        awkward_published, tables.REFRESHED_TABLES, recount=False
    )
    assert_same_rows(
        status_df, quality.get_table_status(awkward_published, tables.REFRESHED_TABLES)
    )

    fact = tables.EMISSIONS
    violations_df = quality.get_observed_violations(
        awkward_published.store, [fact]
    ).drop("table_name")
    rules = fact.rules.required, fact.rules.domains
    assert_same_rows(
        violations_df, count_violations(awkward_published.table(fact), (), *rules)
    )
    assert any(row.violations for row in violations_df.collect())
    assert status_df.inputFiles() == violations_df.inputFiles() == []


def test_metrics_stay_accurate_after_appends_and_upserts(store, flags, monkeypatch):
    with monkeypatch.context() as patch:
        patch.delattr(QualityRules, "measure")
        store.create(FLAGS)
        assert get_recorded_figures(store) == [0, 0, 0, 0]
        store.replace(FLAGS, flags(0, 20, "if(id < 15, 'x', NULL)"))
        append_new_keys(store, FLAGS, flags(18, 22, "'S'"))
        assert get_recorded_figures(store) == [22, 231, 5, 15]
    upsert_into(store, FLAGS, flags(13, 17, "'S'"))
    assert get_recorded_figures(store) == [22, 231, 3, 13]


def test_changing_quality_rules_invalidates_recorded_metrics(store, flags):
    store.replace(replace(FLAGS, rules=QualityRules()), flags(0, 20, "NULL"))
    upsert_into(store, FLAGS, flags(0, 5, "'S'"))
    assert store.open(FLAGS).figures is None
    status_df = quality.get_table_status(PublishedMart(store), [FLAGS], recount=False)
    assert_same_rows(status_df, [("flags", 20, 190)])
    assert_same_rows(
        quality.get_observed_violations(store, [FLAGS]).select("violations"),
        [(15,), (0,)],
    )


def test_quality_gate_blocks_loads_exceeding_shrink_or_violation_thresholds(
    store, flags
):
    gated_store = Store(
        store.spark, store.root, Gate(max_shrink_pct=20, max_violation_pct=25)
    )
    gated_store.replace(FLAGS, flags(0, 10, "'S'"))
    with pytest.raises(LoadValidationError, match="shrink from 10 rows to 7"):
        gated_store.replace(FLAGS, flags(0, 7, "'S'"))
    with pytest.raises(
        LoadValidationError, match="3 of the 10 rows of flags break the domain rule"
    ):
        upsert_into(gated_store, FLAGS, flags(0, 3, "'x'"))
    assert store.open(FLAGS).number == 1
    gated_store.replace(FLAGS, flags(0, 8, "if(id < 2, NULL, 'S')"))
