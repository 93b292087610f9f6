import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import count_distinct, desc
from pyspark.sql.types import StructType

from rxmart.operators import constraints, merge, ranking, series, shares, totals
from rxmart.operators.lookups import narrow_to_batch
from tests.comparison import assert_same_rows


@pytest.fixture
def table(spark):
    return lambda schema, *rows: spark.createDataFrame(list(rows), schema)


def test_upsert_overwrites_with_nulls_and_keeps_unmatched_rows(table):
    target_df = table("id int, a string", (1, "old"), (2, "kept"))
    batch_df = table("a string, id int", (None, 1), ("new", 3))
    assert_same_rows(
        merge.upsert(target_df, batch_df, ["id"]), [(1, None), (2, "kept"), (3, "new")]
    )


def test_upsert_preserves_columns_missing_from_batch(table):
    target_df = table("a string, id int, b string", ("old", 1, "x"), ("kept", 2, "y"))
    batch_df = table("id int, a string", (1, None), (3, "new"))
    expected = [(None, 1, "x"), ("kept", 2, "y"), ("new", 3, None)]
    assert_same_rows(merge.upsert(target_df, batch_df, ["id"]), expected)


def test_upsert_rejects_unknown_columns(table):
    with pytest.raises(ValueError, match="typo"):
        merge.upsert(table("id int, a int"), table("id int, typo int"), ["id"])


def test_add_counts_drops_rows_with_all_zero_counts(table):
    schema = "key string, a long, b long"
    target_df = table(schema, ("gone", 1, 1), ("half", 1, 1))
    deltas_df = table(
        schema, ("gone", -1, -1), ("half", 0, -1), ("new", 1, 0), ("new", 1, 0)
    )
    assert_same_rows(
        merge.add_counts(target_df, deltas_df, ["key"]), [("half", 1, 0), ("new", 2, 0)]
    )


@pytest.mark.parametrize("cut_before_shuffle", ["1000", "-1"])
def test_top_k_per_group_matches_sorting_each_group(
    table, configure, cut_before_shuffle
):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": cut_before_shuffle})
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 5 + ["a", None]), rng.randrange(9), n)
        for n in range(3000)
    ]
    rows.append(("short", 0, 0))
    expected = [
        (rank, *row)
        for group in ("hot", "a", None, "short")
        for rank, row in enumerate(
            sorted((r for r in rows if r[0] == group), key=lambda r: (-r[1], r[2]))[:3],
            start=1,
        )
    ]
    df = table("g string, score int, id int", *rows)
    assert_same_rows(
        ranking.top_k_per_group(df, ["g"], [desc("score"), "id"], 3), expected
    )


def test_min_and_max_row_per_group_return_entire_row_including_nulls(table):
    df = table("g int, rank int, value string", (1, 1, None), (1, 2, "later"))
    assert_same_rows(ranking.min_row_per_group(df, ["g"], ["rank"]), [(1, 1, None)])
    assert_same_rows(ranking.max_row_per_group(df, ["g"], ["rank"]), [(1, 2, "later")])


def test_totals_recompute_distinct_counts_and_merge_rows_with_total_label(table):
    df = table("state string, person int", ("A", 1), ("B", 1), ("--", 2))
    counts_df = totals.with_totals(df, [], {"state": "--"}, count_distinct("person"))
    assert_same_rows(counts_df, [("A", 1), ("B", 1), ("--", 2)])
    assert_same_rows(totals.select_level(counts_df, "state", None, "--"), [("--", 2)])
    assert_same_rows(totals.select_level(counts_df, "state", "B", "--"), [("B", 1)])


def test_group_small_slices_keeps_exactly_two_percent_and_ranks_other_last(table):
    slices_df = table(
        "name string, n long", ("a", 95), (None, 2), ("c", 1), ("d", 1), ("e", 1)
    )
    assert_same_rows(
        shares.group_small_slices(slices_df, "name", "n"),
        [
            (1, "a", 95, 95.0, 0.0, 95.0, 100, 5),
            (2, None, 2, 2.0, 95.0, 97.0, 100, 5),
            (3, "Outros", 3, 3.0, 97.0, 100.0, 100, 5),
        ],
    )


def test_trend_excludes_open_month_and_requires_two_closed_months(table):
    declining_rows = [
        ("a", "2025-01", 10),
        ("a", "2025-02", 8),
        ("a", "2025-04", 5),
        ("a", "2025-05", 1),
    ]
    df = table("key string, month string, n long", *declining_rows, ("b", "2025-01", 4))
    assert_same_rows(
        series.closed_month_trend(df, "n", "2025-05", ["key"]),
        [("a", 3, 10, 5, -2, True), ("b", 1, 4, 4, None, False)],
    )


def test_counts_unique_required_and_domain_violations(table):
    df = table(
        "a int, b string", (1, ""), (1, ""), (1, ""), (1, None), (1, None), (None, "x")
    )
    violations_df = constraints.count_violations(df, [["a", "b"]], ["a"], {"b": ["x"]})
    assert_same_rows(
        violations_df, [("unique", "a,b", 2), ("required", "a", 1), ("domain", "b", 3)]
    )


@pytest.mark.parametrize("bad_row", [(1, "again"), (None, "no key")])
def test_enforce_primary_key_rejects_duplicate_or_null_key(table, bad_row):
    df = table("id int, value string", (1, "first"), bad_row)
    with pytest.raises(PySparkException, match="repeated or null key"):
        constraints.enforce_primary_key(df, ["id"], "example").collect()


def test_conform_to_schema_adds_widens_and_drops_columns_but_rejects_narrowing(table):
    df = table("id int, obsolete string, big long", (1, "x", 2))
    conformed_df = constraints.conform_to_schema(
        df, StructType.fromDDL("added date, id bigint")
    )
    assert conformed_df.dtypes == [("added", "date"), ("id", "bigint")]
    assert_same_rows(conformed_df, [(None, 1)])
    with pytest.raises(ValueError, match="big"):
        constraints.conform_to_schema(df, StructType.fromDDL("big int"))


def test_batch_is_broadcast_only_within_max_keys(spark, table):
    large_df = spark.range(100)
    batch_df = table("id long", (10,), (13,), (None,))
    assert_same_rows(narrow_to_batch(large_df, batch_df, "id"), [(10,), (13,)])
    range_filtered_df = narrow_to_batch(large_df, batch_df, "id", max_keys=1)
    assert_same_rows(range_filtered_df, [(10,), (11,), (12,), (13,)])
    assert narrow_to_batch(large_df, table("id long"), "id").isEmpty()


def test_outlier_key_does_not_widen_large_table_scan(spark, table, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    batch_df = table("id long", (3,), (9000,), (9002,))
    filtered_df = narrow_to_batch(spark.range(10_000), batch_df, "id", max_keys=1)
    assert_same_rows(filtered_df, [(3,), (9000,), (9001,), (9002,)])
