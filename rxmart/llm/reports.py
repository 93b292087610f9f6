"""Entry points that run each operator on a directory of Parquet tables as `f(spark, corpus_dir)`.

The directory contains `documents`, `labels`, `benchmark`, `conversations` and `embeddings`. Reports
process full tables with each operator's default settings. They return counts and digests instead
of texts and spans, so runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    get,
    lit,
    posexplode,
    sha2,
    size,
    transform,
)

from rxmart.functions.numbers import floor_div
from rxmart.llm.chat import format_chats
from rxmart.llm.columns import WORD_PATTERN, matches, whole_text
from rxmart.llm.decontamination import find_contamination
from rxmart.llm.jaccard_join import jaccard_classes
from rxmart.llm.license_scan import scan_licenses
from rxmart.llm.license_templates import PHRASES
from rxmart.llm.packing import tokenize_and_split, pack_pieces
from rxmart.llm.periodic_runs import collapse_runs
from rxmart.llm.quality_classifier import fit_quality_model, is_held_out, score_quality
from rxmart.llm.quality_rules import apply_quality_rules, fit_ngram_ratio
from rxmart.llm.secret_scan import scan_secrets
from rxmart.llm.sharding import assign_shards
from rxmart.llm.substring_dedup import remove_repeats
from rxmart.llm.toxicity import fit_toxicity_model, estimate_class_prior, score_toxicity
from rxmart.llm.whitening import fit_whitening, whiten


def read_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def trusted_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return (
        read_table(spark, corpus_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )


def license_notices(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's license labels and top score. `base` columns cover short phrases."""

    def format_labels(license_matches: Column) -> Column:
        return array_join(array_sort(array_distinct(license_matches.label)), ",")

    licenses = col("licenses")
    base = F.filter(
        licenses, lambda match: match.label.isin([phrase.label for phrase in PHRASES])
    )
    return scan_licenses(read_table(spark, corpus_dir)).select(
        "doc_id",
        "n_words",
        size(base).cast("long").alias("n_base"),
        array_min(base.first_word).alias("first_word"),
        array_max(base.first_word).alias("last_word"),
        format_labels(base).alias("base_labels"),
        format_labels(licenses).alias("labels"),
        coalesce(array_max(licenses.score), lit(0.0)).alias("score"),
    )


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster."""
    clusters = jaccard_classes(read_table(spark, corpus_dir), count_links=False)
    return clusters.select("doc_id", "n_shingles", "component_id")


def near_duplicate_links(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and its number of direct matches."""
    clusters = jaccard_classes(read_table(spark, corpus_dir))
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's secrets as kind:start:end, with counts and a digest of regex matches.

    Spans cover the full regex match, so an assignment span starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        formatted = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(formatted, ",")

    regex_kinds = ("assign", "access", "hex")
    return scan_secrets(read_table(spark, corpus_dir), whole_assignments=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in regex_kinds
        ),
        sha2(format_spans(filter_by_kind(*regex_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def shard_slots(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's shard and slot across 16 shards balanced by byte size.

    `grown_shard` is null because adding a size-balanced shard requires a full reshard.
    """
    docs = read_table(spark, corpus_dir).withColumn("text_crc32", crc32(whole_text()))
    return assign_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlapping words and matched items."""
    docs = read_table(spark, corpus_dir)
    benchmark = read_table(spark, corpus_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def rendered_chats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Render maximal conversations as training text, with assistant spans as start:end."""
    spans = transform(
        "trained_spans", lambda span: concat_ws(":", span.start, span.end)
    )
    chats = format_chats(read_table(spark, corpus_dir, "conversations"))
    return chats.withColumn("trained_spans", array_join(spans, ","))


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report quality metrics and pass/fail flags, trusting documents labelled as high quality."""
    docs = read_table(spark, corpus_dir)
    model = fit_ngram_ratio(docs, trusted_documents(spark, corpus_dir))
    return apply_quality_rules(docs, model).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "log_ratio"),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the number of words removed by substring deduplication and a digest of the rest."""
    text_digest = sha2(array_join(matches(col("text"), WORD_PATTERN), " "), 256)
    deduplicated = remove_repeats(read_table(spark, corpus_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the position of each document chunk after packing into 2,048-token sequences."""
    chunks = tokenize_and_split(read_table(spark, corpus_dir))
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, corpus_dir)
    labels = read_table(spark, corpus_dir, "labels")
    model = fit_quality_model(docs, labels.filter(~is_held_out()))
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def periodic_runs(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the periodic runs in each document. See `summarize_runs`."""
    return summarize_runs(read_table(spark, corpus_dir))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's longest run, with digests of all its runs and the collapsed text.

    Ties go to the first run. The four longest-run columns are null for documents with no runs.
    """
    runs = col("runs")
    fields = ("start", "length", "period")
    longest = get(
        runs, array_position(runs.length, array_max(runs.length)).cast("int") - 1
    )
    lines = transform(
        runs, lambda run: format_string("%d,%d,%d\n", *map(run.getField, fields))
    )
    return collapse_runs(docs).select(
        "doc_id",
        size(runs).cast("long").alias("n_runs"),
        *(longest[name].alias(name) for name in fields),
        floor_div(1000 * longest.length, longest.period).alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2(array_join(matches(whole_text(), WORD_PATTERN), " "), 256).alias(
            "collapsed_sha256"
        ),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training.

    Training labels of 1 are confirmed positives. Labels of 0 only help estimate the class prior.
    """
    docs = read_table(spark, corpus_dir)
    labels = read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    model = fit_toxicity_model(
        docs, labels.filter(col("toxic") == 1), estimate_class_prior(labels)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def whitened_embeddings(
    spark: SparkSession, corpus_dir: str, components: int = 4
) -> DataFrame:
    """Return one row per valid vector and leading component, with whitening fit statistics."""
    vectors = read_table(spark, corpus_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors, components=components)
    exploded = posexplode("whitened").alias("place", "whitened")
    return (
        whiten(vectors, model)
        .select("vec_id", "deviation", exploded)
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            lit(model.explained).cast("array<double>")[col("place")].alias("explained"),
            lit(model.identity_error).alias("identity_error"),
        )
    )
