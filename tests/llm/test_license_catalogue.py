"""Tests for SPDX tags, clause variants and the inverted index. All notices are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from rxmart.llm.license_scan import _InvertedIndex
from rxmart.llm.license_templates import TEMPLATES
from tests.llm.corpora import generate_text


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


IDF = {
    word: 1 + len(word) % 5
    for template in TEMPLATES
    for word in words_of(template.text)
}


def scan_texts(*texts):
    return [
        matches
        for _, matches in _InvertedIndex(TEMPLATES, IDF, 0.75).scan(pa.array(texts))
    ]


def labels(*texts):
    return [[match[0] for match in matches] for matches in scan_texts(*texts)]


def best_score(template, words):
    """Return the highest IDF-weighted score among alignments that match every key phrase."""
    template_words = words_of(template.text)
    max_score = 0
    tolerance = len(template_words) // 4 if template.key_phrases else 0

    def occurs_near(phrase, position):
        positions = range(max(position - tolerance, 0), position + tolerance + 1)
        return any(words[i : i + len(phrase)] == phrase for i in positions)

    phrase_positions = [
        (
            phrase,
            next(
                i
                for i in range(len(template_words))
                if template_words[i : i + len(phrase)] == phrase
            ),
        )
        for phrase in map(words_of, template.key_phrases or [template.text])
    ]
    for offset in range(-len(template_words), len(words)):
        if all(occurs_near(phrase, offset + i) for phrase, i in phrase_positions):
            matched_words = [
                word
                for i, word in enumerate(template_words)
                if occurs_near([word], offset + i)
            ]
            max_score = max(
                max_score,
                sum(map(IDF.get, matched_words)) / sum(map(IDF.get, template_words)),
            )
    return max_score


def test_inverted_index_matches_brute_force_alignment():
    rng, texts = random.Random(0), []
    for template in [t for t in TEMPLATES if t.key_phrases] * 5:
        words = words_of(template.text)
        for _ in range(rng.randint(1, 3)):
            i = rng.randrange(len(words))
            words[i : i + 1] = rng.choice([[], ["other"], [words[i], "more"]])
        texts.append(" ".join([generate_text(len(texts), 3), *words]))
    for text, matches in zip(texts, scan_texts(*texts)):
        scores = sorted((best_score(t, words_of(text)), t.label) for t in TEMPLATES)
        expected = {label: score for score, label in scores if score >= 0.75}
        assert {match[0]: match[1] for match in sorted(matches)} == pytest.approx(
            expected
        )


def test_parses_arbitrary_spdx_tags_with_offsets():
    text = "é x\n# spdx-license-identifier: (EPL-2.0 OR Made-Up-1.1+) y"
    assert scan_texts(text) == [
        [("epl-2.0", 1.0, 2, 8, 6, 39), ("made-up-1.1", 1.0, 2, 13, 6, 54)]
    ]


def test_spdx_tags_skip_exceptions_and_stay_distinct_from_short_phrases():
    tags = [
        "GPL-2.0-only WITH Classpath-exception-2.0 AND MIT",
        "GPL",
        "\nMIT",
        "MIT orange",
    ]
    actual = labels(*(f"SPDX-License-Identifier: {tag}" for tag in tags))
    assert actual == [["gpl-2.0", "mit"], ["gpl-unversioned"], [], ["mit"]]


def test_distinguishes_bsd_licenses_by_clause():
    preamble, clause_3, clause_4 = (
        t.text for t in TEMPLATES if t.label.startswith("bsd")
    )
    texts = (
        f"{preamble} {clause_3}",
        f"{preamble} {clause_4} {clause_3}",
        f"{clause_4} {generate_text(1, 300)} {clause_3}",
    )
    assert labels(*texts) == [
        ["bsd", "bsd-3-clause"],
        ["bsd", "bsd-4-clause"],
        ["bsd-4-clause", "bsd-3-clause"],
    ]


def test_older_and_restrictive_licenses_have_distinct_labels():
    texts = (
        "Creative Commons Attribution-NonCommercial 3.0",
        "Business Source License 1.1",
    )
    assert labels(*texts) == [["cc-by-nc-3.0"], ["busl-1.1"]]
