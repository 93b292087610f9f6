"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    struct,
    xxhash64,
)

from rxmart.llm.additive_model import AdditiveModel, BoostingConfig, fit_additive_model
from rxmart.llm.batches import map_texts
from rxmart.llm.columns import whole_text, with_fields
from rxmart.llm.text_features import FEATURES, extract_text_features


def is_held_out(n_folds: int = 3, fold: int = 1) -> Column:
    """Return whether a row is in `fold`, by the CRC-32 of its id string. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 30_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model that predicts `label_col` (0 or 1) from the text of the documents in `labels`.

    At most `max_examples` documents are sampled by id hash, which limits the size of the label
    broadcast and of the features collected to the driver. Null ids and labels are skipped, and
    multiple labels for a document are averaged. With no training examples, the model scores
    every document 0.5.
    """
    sample_hash = xxhash64("doc_id")
    sampled_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(sample_hash, "doc_id")
        .limit(max_examples)
    )
    features = map_texts(
        lambda texts: list(extract_text_features(texts)), "array<double>", whole_text()
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(sample_hash.alias("draw"), "label", features.alias("features"))
        .distinct()
        .orderBy(xxhash64("draw", "features"))
        .limit(max_examples)
        .toArrow()
    )
    feature_matrix = np.array(examples["features"].to_pylist()).reshape(
        -1, len(FEATURES)
    )
    return fit_additive_model(feature_matrix, examples["label"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `score` (the probability of label 1, based only on the text) and `predicted` (0 or 1).

    A score of exactly 0.5 predicts 1. Null and empty texts are both scored as having no words, and
    long texts are not truncated. Null ids and duplicate rows are preserved, empty input gives
    empty output, and existing columns with the same names are overwritten.
    """
    score = map_texts(
        lambda texts: model.probability(extract_text_features(texts)),
        "double",
        whole_text(),
    )
    scored = with_fields(docs, struct(score.alias("score")))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
