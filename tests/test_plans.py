"""Physical plan assertions for the optimizations that keep jobs fast on large tables."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from rxmart import LiveMart, PublishedMart, Scope, refresh, tables
from rxmart.operators.constraints import enforce_primary_key
from rxmart.operators.lookups import allocate_salts
from rxmart.plans.documents import DOCUMENTS
from rxmart.plans.institutions import attendance
from rxmart.triage import reach, speed
from rxmart.views import (
    audit,
    bundles,
    case_files,
    doctor_drill,
    doctors,
    documents,
    institution_drill,
)
from tests.builders import make_document, build_document_tables
from tests.inspection import CLUSTER_LIKE_CONF, plan

JUNE_SCOPE = Scope(date(2025, 6, 1), date(2025, 6, 30))
PAGE_VIEWS = [
    bundles.documents_view,
    bundles.doctors_view,
    bundles.pool_view,
    bundles.audit_view,
]


def get_scanned_tables(df) -> set[str]:
    return {
        path.rpartition("/")[2].removesuffix(".parquet") for path in df.inputFiles()
    }


@pytest.fixture(autouse=True)
def full_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def test_plans_avoid_cross_joins_python_udfs_and_forced_broadcasts(
    awkward_live, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    results = [awkward_live.table(table) for table in tables.REFRESHED_TABLES]
    for page in PAGE_VIEWS:
        results += [
            *page(awkward_live).values(),
            *page(awkward_live, JUNE_SCOPE).values(),
        ]
    for result in results:
        assert not re.search(
            "Cartesian|NestedLoop|Python|Broadcast|report_text", plan(result)
        )


def test_view_scans_only_tables_required_by_filters(awkward_live):
    assert get_scanned_tables(documents.by_month(awkward_live, JUNE_SCOPE)) == {
        "issued_documents"
    }
    assert "care_units" in get_scanned_tables(
        documents.by_month(awkward_live, Scope(state="XA"))
    )
    assert get_scanned_tables(doctors.new_doctors_by_month(awkward_live)) == {
        "doctors",
        "persons",
    }
    assert "persons" not in get_scanned_tables(doctors.inactivity_bands(awkward_live))


def test_date_and_type_filters_are_pushed_down(awkward_live):
    result = documents.by_state(
        awkward_live, Scope(JUNE_SCOPE.start, JUNE_SCOPE.end, type_code=6)
    )
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[.*?\]", plan(result)))
    assert "GreaterThanOrEqual(issued_at,2025-06-01" in pushed_filters
    assert "LessThan(issued_at,2025-07-01" in pushed_filters
    assert "EqualTo(type_code,6)" in pushed_filters


def test_drill_down_prunes_partitions_and_pushes_down_filters(awkward_published):
    result = doctor_drill.patients_by_month(awkward_published, 1, JUNE_SCOPE)
    assert result.inputFiles() and all(
        "part=2025-06" in path for path in result.inputFiles()
    )
    assert "EqualTo(doctor_id,1)" in plan(result)


def test_primary_key_check_on_aggregate_adds_no_shuffle(awkward_live):
    table = tables.DOCTOR_PATIENT_DAILY
    df = awkward_live.table(table)
    validated_df = enforce_primary_key(df, table.keys, table.name)
    assert (
        plan(validated_df).count("Exchange hash")
        == plan(df).count("Exchange hash")
        == 1
    )


@pytest.mark.parametrize(
    "ranking",
    [doctor_drill.day_documents, lambda mart: mart.table(tables.SNAP_MEDICATION_TOP)],
    ids=["documents", "medications"],
)
def test_top_k_per_group_applies_limit_before_shuffle(awkward_live, ranking):
    assert re.search("WindowGroupLimit .*Partial", plan(ranking(awkward_live)))


@pytest.mark.parametrize("hot", ["visit_id", "link_id", "unit_id", "missing visit"])
def test_skewed_join_key_is_balanced_across_partitions(
    spark, source_of, configure, hot
):
    configure(CLUSTER_LIKE_CONF)
    num_rows, row_id = 60_000, col("id")

    def make_skewed_df(primary_key, key, *extra_cols):
        value = {key: 0, "missing visit": None if key == "visit_id" else row_id}.get(
            hot, row_id
        )
        skewed_key = when(row_id % 3 == 0, value).otherwise(row_id)
        columns = [row_id, skewed_key, *[row_id] * len(extra_cols)]
        return spark.range(num_rows).select(columns).toDF(primary_key, key, *extra_cols)

    source = source_of().replacing(
        issued_documents=make_skewed_df("document_id", "visit_id"),
        visits=make_skewed_df("visit_id", "link_id"),
        unit_links=make_skewed_df("link_id", "unit_id", "doctor_id"),
        care_units=make_skewed_df("unit_id", "state").withColumn("state", lit("XA")),
    )
    df = LiveMart(source).rows(DOCUMENTS, "document_id", "known_unit_id")
    rows = df.withColumn("task", spark_partition_id()).collect()
    hot_unit = None if hot == "missing visit" else 0
    assert sorted(row[:2] for row in rows) == [
        (n, n if n % 3 else hot_unit) for n in range(num_rows)
    ]
    assert max(Counter(row.task for row in rows).values()) < 2 * num_rows / 32


def stored_attendance(live):
    df = live.rows(tables.UNIT_PATIENT_DAILY, "day", "state", "unit_id", "patient_id")
    return attendance(live.holding({tables.UNIT_PATIENT_DAILY: df}), Scope())


@pytest.mark.parametrize(
    "rows_of",
    [
        speed.timeline,
        reach.signed_visits,
        lambda mart: attendance(mart, Scope()),
        stored_attendance,
    ],
    ids=["timeline", "sketches", "attendance", "stored attendance"],
)
def test_skewed_doctor_and_unit_are_balanced_across_partitions(
    spark, source_of, configure, rows_of
):
    configure(CLUSTER_LIKE_CONF)
    num_rows = 60_000
    make_df = spark.range(num_rows).selectExpr
    constant_cols = (
        "TIMESTAMP_NTZ '2025-01-01' AS issued_at",
        "'S' AS signed",
        "'N' AS cancelled",
    )
    source = source_of().replacing(
        issued_documents=make_df("id AS document_id", "id AS visit_id", *constant_cols),
        visits=make_df(
            "id AS visit_id", "if(id % 3 = 0, 0, id) AS link_id", "id AS patient_id"
        ),
        unit_links=make_df("id AS link_id", "id AS doctor_id", "id AS unit_id"),
        doctors=make_df("id AS doctor_id", "id AS person_id"),
        care_units=make_df(
            "id AS unit_id", "'XA' AS state", "string(id) AS facility_code"
        ),
    )
    counts_df = rows_of(LiveMart(source)).groupBy(spark_partition_id()).count()
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == num_rows and max(partition_sizes) < 2 * num_rows / 32


def test_salting_limits_replication_of_mildly_skewed_keys():
    salts = allocate_salts(
        {"top": 1 / 3, **dict.fromkeys(range(1000), 1e-5)}, partitions=100_000
    )
    assert salts["top"] > 100_000 / 3 and sum(salts.values()) < 1_000_000


def test_visits_are_filtered_by_state_before_shuffle(awkward_source, configure):
    configure(CLUSTER_LIKE_CONF)
    lines = plan(
        documents.by_month(LiveMart(awkward_source), Scope(state="XA"))
    ).splitlines()
    scan_index = next(i for i, line in enumerate(lines) if "visits.parquet" in line)
    ancestor_node = next(
        line for line in lines[scan_index::-1] if re.search("Exchange|Join", line)
    )
    assert re.search(r"BroadcastHashJoin \[link_id.*LeftSemi", ancestor_node)


@pytest.mark.parametrize("view", [doctors.kpis, doctors.inactivity_bands])
def test_latest_day_does_not_require_second_join(awkward_live, view):
    assert plan(view(awkward_live)).count("visits.parquet") == 1


def test_busiest_days_and_their_documents_share_one_join(awkward_live):
    assert "visits" not in get_scanned_tables(doctor_drill.day_documents(awkward_live))


def test_date_filter_prunes_id_range_partitions(source_of, store):
    width = tables.BY_DOCUMENT_ID.width
    day_by_id = {
        1: date(2025, 1, 1),
        width: JUNE_SCOPE.start,
        2 * width: date(2025, 8, 1),
    }
    issued_docs = [
        make_document(day, patient=1, document_id=doc_id)
        for doc_id, day in day_by_id.items()
    ]
    dimensions = {
        "doctors": [(1,)],
        "care_units": [(1,)],
        "lookups": [("type", "1", "Note")],
    }
    refresh(
        source_of(**build_document_tables(*issued_docs), **dimensions),
        store,
        only=case_files.REQUIRED_TABLES,
    )
    mart = PublishedMart(store)
    for result in (
        doctor_drill.day_summary(mart, 1, JUNE_SCOPE.start),
        doctor_drill.day_type_mix(mart, 1, JUNE_SCOPE.start),
        doctor_drill.day_documents(mart, 1, JUNE_SCOPE.start),
        institution_drill.type_mix(mart, "UNIDADE:1", JUNE_SCOPE),
        audit.rank_by_peak_day(mart, JUNE_SCOPE),
        case_files.build_case_files(mart, JUNE_SCOPE),
    ):
        (scanned_file,) = [
            path for path in result.inputFiles() if "/emissions/" in path
        ]
        assert "part=1/" in scanned_file and not result.isEmpty()
