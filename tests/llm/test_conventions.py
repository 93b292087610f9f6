"""Tests for the column and query plan conventions shared by all operators."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from rxmart.llm.additive_model import AdditiveModel
from rxmart.llm.decontamination import find_contamination
from rxmart.llm.jaccard_join import jaccard_classes
from rxmart.llm.license_scan import scan_licenses
from rxmart.llm.packing import tokenize_and_split, pack_pieces
from rxmart.llm.periodic_runs import collapse_runs
from rxmart.llm.quality_classifier import score_quality
from rxmart.llm.quality_rules import NgramRatioModel, apply_quality_rules
from rxmart.llm.secret_scan import scan_secrets
from rxmart.llm.sharding import assign_shards
from rxmart.llm.shuffles import lookup
from rxmart.llm.substring_dedup import remove_repeats
from rxmart.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.corpora import create_docs_df, generate_text, table

SCAN_OPERATORS = {
    "licenses": scan_licenses,
    "secrets": scan_secrets,
    "n_hit": lambda df: find_contamination(df, table(df.sparkSession, "benchmark", [])),
    "kept": lambda df: apply_quality_rules(df, NgramRatioModel((0.0,))),
    "score": lambda df: score_quality(df, AdditiveModel(0.0, ())),
    "n_dropped": collapse_runs,
    "predicted": lambda df: score_toxicity(
        df, ToxicityModel(np.arange(1), 0.0, np.ones(1))
    ),
}
# Each operator is keyed by the name of a column it adds.
OPERATORS = {
    **SCAN_OPERATORS,
    "component_id": jaccard_classes,
    "n_removed": remove_repeats,
    "slot": assign_shards,
    "offset": lambda df: pack_pieces(df.withColumn("length", lit(5))),
}
INTERNAL_COLUMN_NAMES = (
    "key _key _KEY_ _salt _result _class _cell _number row end name a.b".split()
)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("added", OPERATORS)
def test_replaces_conflicting_column_and_preserves_others(spark, added):
    # The last text is deliberately not valid UTF-8.
    docs_df = create_docs_df(
        spark, [(1, generate_text(1, 50)), (2, generate_text(1, 50))]
    )
    docs_df = docs_df.union(spark.sql("SELECT 3L, CAST(X'61FF' AS string)"))
    extra_columns = dict.fromkeys([*INTERNAL_COLUMN_NAMES, added.upper()], lit("mine"))
    rows = OPERATORS[added](docs_df.withColumns(extra_columns)).collect()
    assert sorted(row.doc_id for row in rows) == [1, 2, 3]
    for row in rows:
        assert [
            name for name, value in row.asDict().items() if value == "mine"
        ] == INTERNAL_COLUMN_NAMES
        assert row[added] is not None


@pytest.mark.parametrize("added", SCAN_OPERATORS)
def test_filtered_scan_evaluates_each_text_once_without_shuffle(
    spark, sample_dir, added
):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan_text = plan(
        SCAN_OPERATORS[added](docs_df).where(col(added).cast("string") != "x")
    )
    assert "Exchange" not in plan_text and len(re.findall("EvalPython", plan_text)) == (
        added != "kept"
    )
    assert (
        plan_text.count("Generate ") == 1
        and "Filter " not in plan_text.partition("Generate ")[2]
    )


def test_splitting_tokenizes_once_and_sharding_uses_no_python_udfs(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert plan(tokenize_and_split(docs_df)).count("EvalPython") == 1
    assert not re.search("Python|Arrow|Pandas|RDD", plan(assign_shards(docs_df)))


def test_lookup_distributes_skewed_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(60_000)
    join_key = expr("if(id % 3 = 0, 0, id)")
    counts_df = df.groupBy(join_key.alias("key")).agg(count("*").alias("n_rows"))
    joined_df = lookup(df, join_key, counts_df, "found", spread=col("id"))
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(count("found.n_rows")).collect()
    )
    partition_sizes = [size for _, size in partition_counts]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 2 * 60_000 / 32
