"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains `labels` and `benchmark`, and
processes the full output of the previous stage. All stages except the last preserve their input
columns, regardless of name. Null text is treated as empty, nulls in other columns are preserved,
text is never truncated, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from rxmart.llm.decontamination import find_contamination
from rxmart.llm.jaccard_join import drop_near_duplicates
from rxmart.llm.packing import tokenize_and_split, pack_pieces
from rxmart.llm.quality_rules import apply_quality_rules, fit_ngram_ratio
from rxmart.llm.reports import read_table, trusted_documents
from rxmart.llm.secret_scan import redact_secrets
from rxmart.llm.shuffles import workspace
from rxmart.storage.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty or fail the quality rules. Duplicates get the same result."""
    model = fit_ngram_ratio(docs, trusted_documents(spark, sf_dir))
    return _filter_by_text(
        docs, lambda texts: apply_quality_rules(texts, model), col("kept")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Duplicates get the same result."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _filter_by_text(
        docs, lambda texts: find_contamination(texts, benchmark), ~col("contaminated")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, and recompute `n_chars` if present."""
    masked = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_pieces(tokenize_and_split(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing intermediate results to shared scratch storage."""
    docs = read_table(spark, sf_dir)
    *cleaning_stages, (final_name, final_stage) = STAGES
    with workspace(spark, "corpus") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def _filter_by_text(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on the columns that `annotate` derives from the text, preserving the input columns."""
    return (
        annotate(docs.select("text", struct("*").alias("row")))
        .filter(condition)
        .select("row.*")
    )
