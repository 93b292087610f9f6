"""Train a toxicity classifier with positive-unlabelled (PU) learning and score a corpus.

Moderators only confirm reported documents, so there are no negative labels. The classifier is
trained on confirmed toxic documents and unlabelled ones, a known fraction of which are also toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    lit,
    struct,
    when,
    xxhash64,
)

from rxmart.llm.batches import iter_blocks, map_texts, nest, unnest
from rxmart.llm.columns import whole_text, with_fields
from rxmart.llm.pu_learning import OptimizerConfig, SparseRows, fit_pu, sigmoid
from rxmart.llm.shuffles import total
from rxmart.llm.word_cues import CueKeys
from rxmart.storage.scratch import ScratchFolder


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits, which also cap the amount of data broadcast and collected.

    Training uses at most `max_confirmed` positive and `max_unlabelled` unlabelled documents,
    sampled by id hash. The `max_candidates` most frequent cues in the positive sample are counted
    across the corpus. Up to `max_cues` of them are selected as features. Each must reach
    `min_precision` and a significance threshold that at most `chance_cues` are expected to pass
    by chance.
    """

    max_confirmed: int = 5_000
    max_unlabelled: int = 25_000
    max_candidates: int = 100_000
    max_cues: int = 1_024
    min_precision: float = 0.35
    chance_cues: int = 20
    descent: OptimizerConfig = OptimizerConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with sorted cue keys and one weight per cue."""

    cues: np.ndarray
    bias: float
    weights: np.ndarray

    def probability(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            self.bias + CueKeys(texts).features(self.cues).times(self.weights)
        )


def estimate_class_prior(labels: DataFrame, label_col: str = "toxic") -> float:
    """Estimate the class prior from a random audit as the fraction of 0/1 labels that are 1.

    Laplace smoothing keeps the estimate strictly between 0 and 1.
    """
    n_pos, n_neg = labels.agg(
        *(count_if(col(label_col) == value) for value in (1, 0))
    ).first()
    return (n_pos + 1) / (n_pos + n_neg + 2)


def fit_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model with the `doc_id`s in `confirmed` as positives and all documents as unlabelled.

    `prior` is the fraction of toxic documents in the corpus. Features come from the text only.
    Null and unmatched confirmed ids are ignored, positives are deduplicated by text, and at most
    one row is sampled per id. With no positives, the model predicts the prior for every document.
    """
    if not 0 < prior < 1:
        raise ValueError(
            f"the share of toxic documents lies between 0 and 1, not at {prior}"
        )
    docs = docs.select("doc_id", whole_text().alias("text"))
    with ScratchFolder(docs.sparkSession, "toxicity") as scratch:
        examples = scratch.save(_sample_examples(docs, confirmed, config))
        positive_counts_df = scratch.save(_occurrences(examples.filter("known")))
        cues = _select_discriminative_cues(positive_counts_df, docs, prior, config)
        features, is_positive = _collect_features(examples, cues)
    return ToxicityModel(cues, *fit_pu(features, is_positive, prior, config.descent))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `predicted`, a 0/1 label.

    A score equal to `threshold` predicts 1. Null and empty texts match no cues and get the minimum
    score. Long texts are not truncated. Null ids and duplicate rows are preserved, empty input
    gives empty output, and existing columns with the same names are overwritten. No shuffle is
    required.
    """
    score = map_texts(model.probability, "double", whole_text())
    scored = with_fields(docs, struct(score.alias("score")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_examples(
    docs: DataFrame, confirmed: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample positive and unlabelled documents.

    The estimator assumes independent samples, so a confirmed document may appear in both.
    """

    def sample_ids(ids: DataFrame, is_positive: bool, size: int) -> DataFrame:
        labelled = ids.withColumn("known", lit(is_positive))
        return labelled.orderBy(xxhash64("doc_id", "known"), "doc_id").limit(size)

    ids, confirmed = (
        df.select("doc_id").dropna().distinct() for df in (docs, confirmed)
    )
    sampled = sample_ids(ids.join(confirmed, "doc_id"), True, config.max_confirmed)
    sampled = sampled.union(sample_ids(ids, False, config.max_unlabelled))
    grouped = docs.join(broadcast(sampled), "doc_id").groupBy("doc_id", "known")
    dedup_id = when(~col("known"), col("doc_id")).alias("doc_id")
    return (
        grouped.agg(F.min("text").alias("text"))
        .select(dedup_id, "known", "text")
        .distinct()
    )


def _occurrences(docs: DataFrame) -> DataFrame:
    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cues in _iter_block_cues(batches):
            yield pa.record_batch(list(cues.occurrences()), ["key", "n"])

    partial_counts = docs.select("text").mapInArrow(count_cues, "key long, n long")
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


def _count_occurrences(keys: np.ndarray, docs: DataFrame) -> np.ndarray:
    """Count each of the sorted `keys` in the documents. A final element counts all other keys."""
    broadcast_keys = docs.sparkSession.sparkContext.broadcast(keys)

    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_keys.value) + 1, np.int64)
        for cues in _iter_block_cues(batches):
            counts += cues.occurrences_of(broadcast_keys.value)
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(count_cues, "place long, n long")
    indices, totals = partial_counts.groupBy("place").sum("n").toArrow().columns
    return np.bincount(indices.to_numpy(), totals.to_numpy(), len(keys) + 1)


def _iter_block_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[CueKeys]:
    return (CueKeys(block["text"]) for batch in batches for block in iter_blocks(batch))


def _select_discriminative_cues(
    positive_counts_df: DataFrame, docs: DataFrame, prior: float, config: TrainingConfig
) -> np.ndarray:
    """Return the sorted keys of cues that are significantly overrepresented in the positives."""
    top_df = (
        positive_counts_df.filter("n > 1")
        .orderBy(desc("n"), "key")
        .limit(config.max_candidates)
    )
    keys, observed = (
        column.to_numpy() for column in top_df.toArrow().sort_by("key").columns
    )
    if not len(keys):
        return keys
    counts = _count_occurrences(keys, docs)
    corpus_counts = counts[:-1]
    expected = corpus_counts * total(positive_counts_df, "n") / (counts.sum() + 1)
    other_counts = corpus_counts - observed
    # Binomial log-likelihood ratio. Under the null hypothesis, P(llr > t) <= exp(-t).
    llr = observed * np.log(observed / expected)
    llr += other_counts * np.log(
        np.maximum(other_counts, 1) / (corpus_counts - expected)
    )
    is_precise = prior * observed / expected >= config.min_precision
    eligible = np.flatnonzero(
        is_precise & (llr >= np.log(len(keys) / config.chance_cues))
    )
    return np.sort(
        keys[eligible[np.argsort(-llr[eligible], stable=True)[: config.max_cues]]]
    )


def _collect_features(
    examples: DataFrame, cues: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in iter_blocks(batch)):
            row, column, value, _ = CueKeys(block["text"]).features(cues)
            lists = nest(row, len(block), {"column": column, "value": value})
            yield pa.record_batch(
                {"known": block["known"], "draw": block["draw"], **lists}
            )

    schema = "known boolean, draw long, column array<long>, value array<double>"
    hashed = examples.withColumn("draw", xxhash64("doc_id", "known", "text"))
    # A deterministic row order makes the optimizer's floating-point sums bitwise reproducible.
    features = hashed.mapInArrow(extract_features, schema).toArrow().sort_by("draw")
    entries = (
        column.to_numpy() for _, column in unnest(features, ["column", "value"]).items()
    )
    return (
        SparseRows(*entries, (len(features), len(cues))),
        features["known"].to_numpy(),
    )
