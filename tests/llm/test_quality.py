from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import avg, col, spark_partition_id, when

from rxmart.llm import quality_rules, reports
from rxmart.llm.additive_model import BoostingConfig, fit_additive_model
from rxmart.llm.quality_classifier import fit_quality_model, is_held_out, score_quality
from rxmart.llm.quality_rules import (
    NgramRatioModel,
    apply_quality_rules,
    fit_ngram_ratio,
)
from tests.llm import brute_force
from tests.llm.corpora import assert_rows_equal, create_docs_df, generate_text, table


def recall_by_label(predictions_df, labels_df):
    joined_df = predictions_df.toDF("doc_id", "verdict").join(labels_df, "doc_id")
    is_correct = (col("verdict").cast("int") == col("quality")).cast("int")
    return dict(joined_df.groupBy("quality").agg(avg(is_correct)).collect())


def test_quality_rules_have_high_recall_on_held_out_documents(spark, sample_dir):
    docs_df, labels_df = (
        reports.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_ngram_ratio(
        docs_df, labels_df.filter("quality = 1").filter(~is_held_out())
    )
    predictions_df = (
        apply_quality_rules(docs_df, model)
        .filter("n_words >= 20")
        .select("doc_id", "kept")
    )
    recall = recall_by_label(predictions_df, labels_df.filter(is_held_out()))
    assert recall[1] >= 0.97 and recall[0] >= 0.9


def test_log_ratio_matches_smoothed_multinomials(spark):
    docs_df = create_docs_df(spark, [(1, "a"), (2, "a"), (3, "b"), (4, "b"), (5, None)])
    model = fit_ngram_ratio(
        docs_df, create_docs_df(spark, [(1, None), (1, None)]), pseudo_count=1
    )
    ratios = dict(
        apply_quality_rules(docs_df, model).select("text", "log_ratio").collect()
    )
    assert ratios == pytest.approx(
        {"a": np.log(2 / 1.5), "b": np.log(1 / 1.5), None: 0}, abs=1e-4
    )


def test_log_ratio_matches_reference_hashed_ngram_counts(spark):
    def hash_values(*values, seed=42):
        for value in values:
            encoded = (
                value.encode()
                if isinstance(value, str)
                else value.to_bytes(8, "little")
            )
            seed = xxhash.xxh64_intdigest(encoded, seed)
        return seed

    def hash_ngrams(text):
        words = brute_force.split_on_whitespace(text)
        unigrams = [hash_values(word) for word in words]
        bigrams = [
            hash_values(*unigrams[max(i - 1, 0) : i + 1]) for i in range(len(words))
        ]
        return [
            h % 64
            for h in unigrams
            + bigrams
            + [hash_values(word[-2:], "ending") for word in words]
        ]

    texts = ["", "é", *(generate_text(seed, seed * 3) for seed in range(1, 20))]
    raw_counts = Counter(bucket for text in texts for bucket in hash_ngrams(text))
    trusted_counts = Counter(
        bucket for text in texts[:8] for bucket in hash_ngrams(text)
    )
    scale = trusted_counts.total() / raw_counts.total()
    weights = {
        bucket: np.log((trusted_counts[bucket] + 4) / (raw_counts[bucket] * scale + 4))
        for bucket in raw_counts
    }
    expected = {
        text: np.mean([weights[bucket] for bucket in hash_ngrams(text)] or [0])
        for text in texts
    }

    docs_df = create_docs_df(spark, list(enumerate(texts)))
    scored_df = apply_quality_rules(
        docs_df, fit_ngram_ratio(docs_df, docs_df.filter("doc_id < 8"), buckets=64)
    )
    assert dict(scored_df.select("text", "log_ratio").collect()) == pytest.approx(
        expected, abs=1e-4
    )


def test_fitting_and_scoring_hash_consistently_without_whole_stage_codegen(
    spark, configure
):
    configure({"spark.sql.codegen.wholeStage": "false"})
    docs_df = create_docs_df(
        spark, [(1, "good text " * 20_000), (2, "junk!! mail!! " * 20_000)]
    )
    model = fit_ngram_ratio(docs_df, create_docs_df(spark, [(1, None)]), pseudo_count=1)
    ratios = dict(
        apply_quality_rules(docs_df, model).select("doc_id", "log_ratio").collect()
    )
    # After scaling by 0.5, counts are 10,000 per junk unigram or bigram and 20,000 for the shared suffix.
    junk_log_ratio = -np.log([10_001, 10_001, 20_001]).mean()
    assert ratios == pytest.approx({1: np.log(2), 2: junk_log_ratio}, abs=1e-3)


def test_keeps_documents_exactly_at_threshold(spark):
    def make_text_with_repeat(n_words):
        unique_words = [f"u{i}" for i in range(n_words - 9)]
        return " ".join(unique_words + unique_words[:9])

    texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        make_text_with_repeat(60),
        make_text_with_repeat(59),
    ]
    scored_df = apply_quality_rules(
        create_docs_df(spark, list(enumerate(texts))), NgramRatioModel((-0.25,))
    )
    assert_rows_equal(
        scored_df.select("doc_id", "kept"), enumerate([False, True, True, False])
    )
    assert (
        apply_quality_rules(scored_df, NgramRatioModel((-0.31,)))
        .filter("kept")
        .isEmpty()
    )


def test_classifier_has_high_held_out_recall_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs_df, labels_df = (
        reports.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored_df = reports.quality_scores(spark, sample_dir)
    recall = recall_by_label(
        scored_df.filter("held_out").select("doc_id", "predicted"), labels_df
    )
    assert recall[1] >= 0.97 and recall[0] >= 0.9

    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.drop("lang", "source").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(
        reports.quality_scores(spark, str(tmp_path)), map(tuple, scored_df.collect())
    )


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def fit_and_evaluate(pairs):
        model = fit_additive_model(
            features[:2000], labels[:2000], BoostingConfig(pairs=pairs)
        )
        return model, np.mean(
            (model.probability(features[2000:]) >= 0.5) == labels[2000:]
        )

    (_, baseline_accuracy), (model, pairwise_accuracy) = fit_and_evaluate(
        0
    ), fit_and_evaluate(1)
    assert (
        baseline_accuracy < 0.6
        and pairwise_accuracy > 0.93
        and model.terms[-1].features == (1, 3)
    )


def test_training_respects_max_examples_and_empty_labels_give_neutral_scores(spark):
    docs_df = create_docs_df(
        spark, [(doc_id, generate_text(doc_id, 5)) for doc_id in range(50)]
    )
    labels_df = table(spark, "labels", [(doc_id, 1) for doc_id in range(50)])
    assert fit_quality_model(
        docs_df, labels_df, max_examples=9
    ).intercept == pytest.approx(np.log(10))
    scored_df = score_quality(docs_df, fit_quality_model(docs_df, labels_df.limit(0)))
    assert_rows_equal(scored_df.select("score", "predicted").distinct(), [(0.5, 1)])


def test_large_trusted_set_matches_broadcast_weights_without_full_shuffle(
    spark, configure, monkeypatch, caplog
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    docs_df = create_docs_df(
        spark, [(None, "x"), *((n, generate_text(n, 5)) for n in range(1000))]
    ).coalesce(1)
    trusted_df = spark.range(0, 1000, 10).toDF("doc_id")
    broadcast_model = fit_ngram_ratio(docs_df, trusted_df)
    monkeypatch.setattr(quality_rules, "_MAX_BROADCAST_IDS", 50)
    assert fit_ngram_ratio(docs_df, trusted_df) == broadcast_model
    partition_counts_df = (
        quality_rules._with_trusted_flag(docs_df, trusted_df)
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(count for _, count in partition_counts_df.collect()) > 880

    fit_ngram_ratio(docs_df, trusted_df.limit(0))
    assert "will reject nothing" in caplog.text
