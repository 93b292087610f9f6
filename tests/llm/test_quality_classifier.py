"""Test the classifier's features and scores against a per-text reference implementation."""

import math
import string
from itertools import pairwise

import pyarrow as pa
import pytest

from rxmart.llm.additive_model import BoostingConfig
from rxmart.llm.quality_classifier import fit_quality_model, score_quality
from rxmart.llm.text_features import extract_text_features
from tests.llm.corpora import EDGE_CASE_DOCS, create_docs_df, generate_text, table

BYTE_CLASSES = [
    *(
        chars.encode()
        for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    ),
    bytes(range(128, 256)),
    *(b"\n", b".", b",;", b"!?", b"#*$%&|<>{}[]~^\\"),
]


def compute_reference_features(text):
    text_bytes = (text or "").encode()
    words = text_bytes.split()

    def average_per_word(values):
        return sum(values) / max(len(words), 1)

    def distinct_ngram_ratio(n):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        return len(set(ngrams)) / max(len(ngrams), 1)

    return [
        math.log1p(len(words)),
        average_per_word(map(len, words)),
        average_per_word(len(word) <= 3 for word in words),
        average_per_word(len(word) >= 15 for word in words),
        average_per_word(first == second for first, second in pairwise(words)),
        *map(distinct_ngram_ratio, (1, 2, 8)),
        *(
            sum(map(text_bytes.count, byte_class)) / (len(text_bytes) + 1)
            for byte_class in BYTE_CLASSES
        ),
    ]


def compute_reference_score(model, text):
    features = compute_reference_features(text)
    log_odds = model.intercept
    for term in model.terms:
        axes = zip(term.features, term.edges)
        log_odds += term.table[
            tuple(sum(edge < features[f] for edge in edges) for f, edges in axes)
        ]
    return 1 / (1 + math.exp(-log_odds))


def test_batch_features_match_per_text_reference():
    texts = [text or "" for _, text in EDGE_CASE_DOCS] + [
        "Buy NOW!!! $5, {a} {a}.\nsupercalifragilistic"
    ]
    for text, features in zip(
        texts, extract_text_features(pa.array(texts)), strict=True
    ):
        assert features.tolist() == pytest.approx(compute_reference_features(text))


def test_scores_match_reference_table_lookups(spark):
    # Every other text is deliberately corrupted.
    docs = [
        (100 + n, generate_text(n, 20 + n).replace(" ", " " if n % 2 else "!! "))
        for n in range(60)
    ]
    labels_df = table(spark, "labels", [(doc_id, doc_id % 2) for doc_id, _ in docs])
    model = fit_quality_model(
        create_docs_df(spark, docs), labels_df, boosting=BoostingConfig(cycles=5)
    )
    assert any(term.table.ndim == 2 and term.table.any() for term in model.terms)
    for row in score_quality(
        create_docs_df(spark, docs + EDGE_CASE_DOCS), model
    ).collect():
        assert row.score == pytest.approx(compute_reference_score(model, row.text))
