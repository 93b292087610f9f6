"""Tests for table profiling, and for prescriber cohorts against hand-computed results."""

from datetime import date

from rxmart.operators.profile import ProfileSpec
from rxmart.reports import checks
from rxmart.views.cohorts import build_prescriber_cohorts
from tests.builders import make_document, build_document_tables
from tests.comparison import assert_same_rows
from tests.inspection import plan


def test_profiles_tables_with_arbitrary_schemas(spark):
    # The two timestamps are distinct, although both display as 01:30 in the session time zone.
    things_df = spark.sql("""
        SELECT * FROM VALUES
            (10, 1.5D, X'FF', array(1), TIMESTAMP '2024-11-03 05:30:00Z', '', 'x'),
            (9, NULL, X'FE', array(1), TIMESTAMP '2024-11-03 06:30:00Z', ' ', 'x'),
            (NULL, NULL, X'', NULL, NULL, '', 'x')
        AS t(`kind.id`, value, raw, list, seen, note, secret)
    """)
    tables = {
        "things": things_df,
        "kinds": spark.sql("VALUES (9), (9), (NULL) AS t(id)"),
    }
    profile = ProfileSpec(
        tables, {("things", "kind.id"): "kinds"}, ["secret", "id"], ["kind.id"]
    )
    day = date(2024, 11, 3)
    assert_same_rows(
        profile.columns().drop("table_name", "row_count"),
        [
            ("kind.id", 1, 0, 2, 1, "10", None, None, 1),
            ("value", 2, 0, 1, 1, None, None, None, None),
            ("raw", 0, 0, 3, 1, None, None, None, None),
            ("list", 1, 0, 1, 2, None, None, None, None),
            ("seen", 1, 0, 2, 1, None, day, day, None),
            ("note", 0, 2, 2, 2, None, None, None, None),
        ],
    )
    value_counts = profile.values().select("value", "row_count")
    assert_same_rows(value_counts, [("10", 1), ("9", 1), (None, 1)])


def test_source_profile_does_not_read_report_text(spark, awkward_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    assert "report_text" not in plan(checks.profile_sources(spark, awkward_dir))


def test_cohorts_track_early_start_retention_churn_and_reactivation_across_licenses(
    mart_of,
):
    activity = [(2024, 12, 1), (2025, 1, 1), (2025, 1, 2), (2025, 4, 2), (2025, 5, 99)]
    mart = mart_of(
        **build_document_tables(
            *(
                make_document(date(year, month, 28), doctor)
                for year, month, doctor in activity
            )
        ),
        doctors=[(1, 7), (2, 7), (3, 8), (4, 9)],
        persons=[(n, None, None, date(2025, 1 + n // 9, 15)) for n in (6, 7, 8, 9)],
    )
    assert_same_rows(
        build_prescriber_cohorts(mart),
        [
            ("2025-01", "2024-12", -1, 2, 1, 1, 0, 0, 0, 50.0),
            ("2025-01", "2025-01", 0, 2, 1, 0, 1, 0, 0, 50.0),
            ("2025-01", "2025-02", 1, 2, 0, 0, 0, 0, 1, 0.0),
            ("2025-01", "2025-04", 3, 2, 1, 0, 0, 1, 0, 50.0),
            ("2025-01", "2025-05", 4, 2, 0, 0, 0, 0, 1, 0.0),
            ("2025-02", "2025-02", 0, 1, 0, 0, 0, 0, 0, 0.0),
        ],
    )
