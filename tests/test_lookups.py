"""Test data skipping for stored rankings and doctor or unit lookups by counting scanned rows."""

from datetime import date

import duckdb
import pytest
from pyspark.sql.functions import col, lit

from rxmart import LiveMart, PublishedMart, Scope, Store, tables
from rxmart.reports import drilldowns
from rxmart.storage.arrangement import LOOKUP_ROW_GROUP_ROWS
from rxmart.views import audit, doctor_drill, institution_drill, workplaces
from tests.comparison import assert_same_rows
from tests.inspection import count_scanned_rows

RANKED_ROW_COUNT = 200_000
DOCUMENT_COUNT = 500_000
DAY = date(2025, 6, 3)


def published(spark, folder, row_counts, expressions_by_table):
    """Build a published mart, filling each table's leading columns in order from SQL expressions over `id`."""
    store = Store(spark, folder)
    for table, expressions in expressions_by_table.items():
        row_count = row_counts.get(table, row_counts[None])
        column_names = table.columns[: len(expressions)]
        store.replace(
            table,
            spark.range(row_count, numPartitions=1)
            .selectExpr(*expressions)
            .toDF(*column_names),
        )
    return PublishedMart(store)


def build_unoptimized_mart(mart, source, *stored_tables):
    """Build a mart with the same rows but no storage layout metadata."""
    return LiveMart(
        source, computed={table: mart.table(table) for table in stored_tables}
    )


@pytest.fixture(scope="module")
def rankings(spark, tmp_path_factory):
    # Half of the rows tie for the top score. XA has few registered doctors, XB has almost none,
    # and XC has fewer rows than any top-k cutoff.
    state_expr = "CASE WHEN id < 9 THEN 'XC' WHEN id < 3000 THEN 'XA' WHEN id < 9000 THEN 'XB' END"
    score_expr = "greatest(pmod(xxhash64(id), 90), (id % 2) * 90)"
    doctor_expr = "if(id < 3000 AND id % 5 = 0 OR id % 701 = 0 OR id >= 9000, id, -id)"
    expressions_by_table = {
        tables.DIM_DOCTOR: [doctor_expr, "id", "string(id)"],
        tables.SNAP_DOCTOR_PATIENTS: [
            "id",
            f"coalesce({state_expr}, '**')",
            score_expr,
        ],
        tables.SNAP_INSTITUTIONS: [
            "string(id)",
            "NULL",
            "NULL",
            state_expr,
            "1L",
            "1L",
            score_expr,
        ],
    }
    return published(
        spark,
        tmp_path_factory.mktemp("rankings"),
        {None: RANKED_ROW_COUNT},
        expressions_by_table,
    )


@pytest.mark.parametrize(
    ("state", "limit"),
    [(None, 20), (None, 500), ("XA", 20), ("XB", 20), ("XC", 20), ("NO", 1)],
)
def test_top_k_prefix_read_matches_full_ranking(rankings, source_of, state, limit):
    stored_tables = (
        tables.DIM_DOCTOR,
        tables.SNAP_DOCTOR_PATIENTS,
        tables.SNAP_INSTITUTIONS,
    )
    marts = rankings, build_unoptimized_mart(rankings, source_of(), *stored_tables)
    assert_same_rows(
        *(audit.rank_by_patients(mart, Scope(state=state), limit) for mart in marts)
    )
    assert_same_rows(
        *(audit.rank_institutions_all_time(mart, state, limit) for mart in marts)
    )


def test_top_k_scans_only_leading_row_groups_despite_ties(rankings):
    # One row group each for the top-k prefix, the end of the tie and the end of the aggregation level.
    max_scanned_rows = 3 * LOOKUP_ROW_GROUP_ROWS
    for table, row_limit in {
        tables.SNAP_DOCTOR_PATIENTS: max_scanned_rows,
        tables.DIM_DOCTOR: max_scanned_rows // 3,
    }.items():
        assert (
            20
            <= count_scanned_rows(audit.rank_by_patients(rankings), table.name)
            <= row_limit
        )
    for state in (None, "XB"):
        top_df = audit.rank_institutions_all_time(rankings, state)
        assert (
            20
            <= count_scanned_rows(top_df, tables.SNAP_INSTITUTIONS.name)
            <= max_scanned_rows
        )


def test_append_invalidates_top_k_prefixes(spark, tmp_path):
    table = tables.SNAP_DOCTOR_PATIENTS
    mart = published(spark, tmp_path, {None: 3}, {table: ["id", "'**'", "id + 1"]})
    assert [prefix.is_whole for prefix in mart.leaders(table, "**", 20)] == [True]
    low_ranked_df = mart.table(table).withColumn("patients", lit(0))
    mart.store.open(table).stage_append(low_ranked_df).publish()
    assert not list(mart.leaders(table, "**", 20))


@pytest.fixture(scope="module")
def emitted(spark, tmp_path_factory):
    # Each of 20,000 doctors works at two units, assigned by hash so that the IDs are uncorrelated.
    doctor_expr = "pmod(xxhash64(id), 20000)"
    day_expr = f"date_add(DATE '{DAY}', int(id % 3))"
    unit_expr = f"pmod(xxhash64({doctor_expr}, id % 2), 20000)"
    expressions_by_table = {
        tables.EMISSIONS: [
            "id",
            day_expr,
            day_expr,
            doctor_expr,
            "'XA'",
            "1",
            unit_expr,
            "'S'",
        ],
        tables.DIM_UNIT: ["id", "NULL", "'XA'", "string(id div 2)"],
        tables.DIM_TYPE: ["string(id)", "int(id)", "'Note'"],
        tables.DOCTOR_UNITS: ["id", "id", "'S'"],
    }
    row_counts = {None: 20_000, tables.EMISSIONS: DOCUMENT_COUNT}
    return published(
        spark, tmp_path_factory.mktemp("emitted"), row_counts, expressions_by_table
    )


@pytest.mark.parametrize(
    "lookup",
    [
        lambda mart: doctor_drill.day_documents(mart, 7, DAY),
        lambda mart: institution_drill.type_mix(mart, "UNIDADE:10001"),
        lambda mart: institution_drill.type_mix(mart, "CNES:5000"),
        lambda mart: workplaces.aggregate_pair_activity(
            mart, Scope(DAY), col("doctor_id") == 10_000
        ),
        lambda mart: workplaces.aggregate_pair_activity(
            mart, Scope(DAY), col("unit_id") == 10_001
        ),
    ],
    ids=[
        "doctor's day",
        "unit's types",
        "facility's types",
        "doctor's units",
        "unit's doctors",
    ],
)
def test_lookup_by_doctor_or_unit_skips_most_row_groups(emitted, lookup):
    assert (
        0
        < count_scanned_rows(lookup(emitted), tables.EMISSIONS.name)
        < DOCUMENT_COUNT / 4
    )


def test_bloom_filters_skip_row_groups_when_keys_exceed_dictionary_limit(
    spark, tmp_path
):
    day_expr = f"DATE '{DAY}'"
    expressions_by_table = {
        tables.EMISSIONS: ["id", day_expr, day_expr, "id", "'XA'", "1", "-id"]
    }
    emissions_df = published(
        spark, tmp_path, {None: RANKED_ROW_COUNT}, expressions_by_table
    ).table(tables.EMISSIONS)
    for condition in ("doctor_id = 100000", "unit_id = -100000"):
        assert (
            0
            < count_scanned_rows(emissions_df.filter(condition), tables.EMISSIONS.name)
            < RANKED_ROW_COUNT / 4
        )
    column_chunks = duckdb.sql(f"FROM parquet_metadata('{tmp_path}/**/*.parquet')")
    bloom_filter_columns = (
        column_chunks.filter("bloom_filter_offset > 0")
        .select("path_in_schema")
        .distinct()
    )
    assert sorted(bloom_filter_columns.fetchall()) == [("doctor_id",), ("unit_id",)]


@pytest.mark.parametrize(
    ("key", "other_share"), [("doctor_id", "pct_of_unit"), ("unit_id", "pct_of_doctor")]
)
def test_doctor_unit_lookup_matches_filtered_full_report(
    spark, awkward_published, key, other_share
):
    def get_pair_activity(**filters):
        root = awkward_published.store.root
        return drilldowns.doctor_unit_activity(
            spark, "no source is read", root, **filters
        )

    assert_same_rows(
        get_pair_activity(**{key: 1}),
        get_pair_activity().filter(col(key) == 1).drop(other_share),
    )
