"""Tests for positive-unlabelled (PU) toxicity scoring. Toxic terms are synthetic nonsense words."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rxmart.llm import reports
from rxmart.llm.pu_learning import SparseRows, fit_pu, pu_risk, sigmoid
from rxmart.llm.toxicity import (
    TrainingConfig,
    fit_toxicity_model,
    estimate_class_prior,
    score_toxicity,
)
from rxmart.llm.word_cues import CueKeys
from tests.llm import brute_force
from tests.llm.corpora import (
    create_docs_df,
    generate_text,
    read_rows,
    table,
    write_corpus,
)


def generate_toxic_text(seed):
    suffixes = random.Random(seed).sample(["a", "er", "ish", "oid", "um", "y"], 3)
    return " ".join(
        [generate_text(seed, 40), *(f"Zworf{suffix}!" for suffix in suffixes)]
    )


DOCS = [
    (n, generate_text(n, 43) if n % 10 else generate_toxic_text(n)) for n in range(600)
]


def confirmed(spark, doc_ids):
    return table(spark, "labels", [(n,) for n in doc_ids])


def test_pu_risk_corrects_for_prior_and_gradient_matches_finite_differences():
    margins = np.array([2.0, -1.0, 0.5, -2.0, 1.0])
    is_labelled = np.arange(5) < 2

    def logistic_loss(values, sign):
        return sum(math.log1p(math.exp(-sign * value)) for value in values) / len(
            values
        )

    risk, gradient = pu_risk(margins, is_labelled, 0.2)
    negative_risk = logistic_loss(margins[2:], -1) - 0.2 * logistic_loss(
        margins[:2], -1
    )
    assert risk == pytest.approx(0.2 * logistic_loss(margins[:2], 1) + negative_risk)
    perturbed_risks = [
        pu_risk(margins + step, is_labelled, 0.2)[0] for step in 1e-7 * np.eye(5)
    ]
    assert (np.array(perturbed_risks) - risk) / 1e-7 == pytest.approx(
        gradient, abs=1e-6
    )


def test_overfitting_positives_clamps_negative_risk_and_reverses_gradient():
    risk, gradient = pu_risk(np.array([9.0, -9.0, -9.0]), np.arange(3) < 1, 0.3)
    assert risk == pytest.approx(0.3 * math.log1p(math.exp(-9)))
    assert gradient[0] > 0 > gradient[1]


def test_unlabelled_positives_are_not_learned_as_negatives():
    # The feature is set for 20 labelled positives and 200 of the 1,000 unlabelled examples.
    features = SparseRows(np.arange(220), np.zeros(220, int), np.ones(220), (1020, 1))
    bias, (weight,) = fit_pu(features, np.arange(1020) < 20, prior=0.2)
    assert sigmoid(bias) < 0.05 and sigmoid(bias + weight) > 0.9


def test_cues_and_features_match_brute_force():
    texts = [
        "",
        "a A ab Abcd abcd abce, abcdefghijk!",
        "É é\x00éééé",
        generate_text(1, 300),
        generate_toxic_text(2),
    ]
    expected = [brute_force.cues(text) for text in texts]
    cues = CueKeys(pa.array(texts))
    keys, counts = cues.occurrences()
    assert sorted(counts) == sorted(sum(expected, Counter()).values())
    assert cues.occurrences_of(keys[::2]).tolist() == [*counts[::2], counts[1::2].sum()]
    features = cues.features(keys)
    for row, cue_counts in enumerate(expected):
        n_words = sum(kind == "word" for kind, _ in cue_counts)
        values = [
            math.log1p(10 * count / math.sqrt(n_words)) for count in cue_counts.values()
        ]
        assert sorted(features.value[features.row == row]) == pytest.approx(
            sorted(values)
        )


def test_generalizes_from_few_positives_to_unlabelled_docs_and_unseen_suffixes(spark):
    model = fit_toxicity_model(
        create_docs_df(spark, DOCS), confirmed(spark, range(0, 150, 10)), 0.1
    )
    unseen = [
        (1000, f"{generate_text(-1, 40)} zworfling zworfs zworfed"),
        (1001, None),
        (1002, ""),
    ]
    rows = score_toxicity(create_docs_df(spark, DOCS + unseen), model).collect()
    assert all(row.predicted == (row.doc_id % 10 == 0) for row in rows)


def test_bounded_fit_is_invariant_to_partitioning_and_duplicate_labels(spark):
    config = TrainingConfig(
        max_confirmed=20, max_unlabelled=300, max_candidates=500, max_cues=3
    )
    ids = [*range(0, 600, 10)]
    baseline = fit_toxicity_model(
        create_docs_df(spark, DOCS).coalesce(1), confirmed(spark, ids), 0.1, config
    )
    variant_inputs = create_docs_df(spark, DOCS).repartition(5), confirmed(
        spark, [*ids, *ids, None, -1]
    )
    variant = fit_toxicity_model(*variant_inputs, 0.1, config)
    assert len(baseline.cues) == 3 and (baseline.cues == variant.cues).all()
    assert (baseline.weights == variant.weights).all()


def test_scores_default_to_prior_without_labelled_positives(spark):
    docs = create_docs_df(spark, DOCS[:20])
    model = fit_toxicity_model(docs, confirmed(spark, []), 0.25)
    assert all(
        row.score == pytest.approx(0.25)
        for row in score_toxicity(docs, model).collect()
    )
    assert (
        estimate_class_prior(
            table(spark, "labels", [(1, 0, 0), (2, 0, 0), (3, 0, None)])
        )
        == 0.25
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        fit_toxicity_model(docs, docs, 1.0)


def test_predicts_held_out_labels(spark, sample_dir):
    labels = {doc_id: toxic for doc_id, _, toxic in read_rows(sample_dir, "labels", 3)}
    rows = reports.toxicity_scores(spark, sample_dir).filter("held_out").collect()
    confusion = Counter(
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    )
    assert (
        confusion[1, 1] >= 2 * confusion[1, 0]
        and confusion[0, 0] >= 30 * confusion[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    def compute_scores(flipped_ids):
        labels = [(n, 1, int((n % 10 == 0) != (n in flipped_ids))) for n, _ in DOCS]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=DOCS, labels=labels
        )
        return sorted(reports.toxicity_scores(spark, corpus_dir).collect())

    baseline = compute_scores(set())
    assert compute_scores({row.doc_id for row in baseline if row.held_out}) == baseline
