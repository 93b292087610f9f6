"""Tests for Re-Pair compression, grammar-based run detection and run collapsing."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxmart.llm.grammar_runs import find_runs
from rxmart.llm.periodic_runs import collapse_runs
from rxmart.llm.re_pair import re_pair
from tests.llm import brute_force
from tests.llm.corpora import assert_rows_equal, create_docs_df, generate_text

SEQUENCES = st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=60), max_size=3)


def flatten_sequences(sequences):
    symbols = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int64
    )
    return symbols, np.repeat(
        np.arange(len(sequences)), [len(seq) for seq in sequences]
    )


def fibonacci_word(length):
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


def nested_loops(seed):
    rng = random.Random(seed)
    parts = [[letter] for letter in "abcde"[: rng.randint(2, 5)]]
    for _ in range(rng.randint(1, 8)):
        part = (
            rng.choice(parts) * rng.randint(1, 4)
            + rng.choice(parts)
            + rng.choice(parts)
        )
        parts.append(part[rng.randrange(2) : 150])
    return parts[-1] + [f"once{seed}"] * rng.randrange(2) + rng.choice(parts)


@settings(deadline=None, max_examples=60)
@given(SEQUENCES)
def test_rule_expansions_match_input_at_every_occurrence(sequences):
    symbols, sequence_ids = flatten_sequences(sequences)
    grammar = re_pair(symbols, sequence_ids)
    expansions = [[symbol] for symbol in range(grammar.terminals)]
    for rule in grammar.rules.itertuples():
        expansions.append(expansions[rule.left] + expansions[rule.right])
        assert symbols[rule.start : rule.middle].tolist() == expansions[rule.left]
    for rule, position in grammar.uses.itertuples(index=False):
        expansion = expansions[grammar.terminals + rule]
        assert symbols[position : position + len(expansion)].tolist() == expansion
    assert all(seq in expansions for seq in sequences)
    assert len(grammar.uses) == len(symbols) - len(sequences)


def test_re_pair_replaces_most_frequent_pair_first_and_compresses_repeats():
    grammar = re_pair(*flatten_sequences([[0, 1, 2, 0, 1, 2, 3, 1, 2]]))
    assert grammar.rules[["left", "right"]].values[:2].tolist() == [[1, 2], [0, 4]]
    assert len(re_pair(*flatten_sequences([list(range(50)) * 1000])).rules) < 150


@settings(deadline=None, max_examples=80)
@given(SEQUENCES, st.integers(2, 12))
def test_finds_each_run_exactly_once(sequences, min_length):
    expected, offset = [], 0
    for sequence in sequences:
        runs = brute_force.runs(sequence, min_length)
        expected += [
            [offset + start, offset + start + length, period]
            for start, length, period in runs
        ]
        offset += len(sequence)
    assert (
        find_runs(*flatten_sequences(sequences), min_length).values.tolist() == expected
    )


@pytest.mark.parametrize("min_words", [3, 7, 12])
def test_nested_and_overlapping_runs_match_brute_force(spark, min_words):
    thue_morse = [str(n.bit_count() % 2) for n in range(2100)]
    sequences = [fibonacci_word(1500), thue_morse, "a" * 300 + "b" + "a" * 299]
    sequences += map(nested_loops, range(300))
    docs_df = create_docs_df(
        spark, [(n, " ".join(words)) for n, words in enumerate(sequences)]
    )
    for row in collapse_runs(docs_df, min_words).collect():
        assert row.runs == brute_force.runs(list(sequences[row.doc_id]), min_words)


def test_collapse_preserves_first_period_and_surrounding_text(spark):
    docs = [
        (1, " Dear\tall,\n" + "é b c\n" * 4 + "é  bye\n"),
        (2, "a " * 11),
        (3, "a A " * 3 + "A a " * 3),
        (4, None),
    ]
    collapsed_df = collapse_runs(create_docs_df(spark, docs)).select(
        "doc_id", "text", "n_dropped"
    )
    assert_rows_equal(
        collapsed_df,
        [(1, " Dear\tall,\né b c  bye\n", 10), *((*doc, 0) for doc in docs[1:])],
    )


def test_detects_very_long_runs_in_full(spark):
    passage = f"start {generate_text(1, 39_999)} "
    collapsed_df = collapse_runs(
        create_docs_df(spark, [(1, "ha " * 400_000), (2, passage * 3)])
    )
    assert [(row.runs, row.n_dropped) for row in sorted(collapsed_df.collect())] == [
        ([(0, 400_000, 1)], 399_999),
        ([(0, 120_000, 40_000)], 80_000),
    ]


def test_rejects_min_words_below_three(spark):
    with pytest.raises(ValueError, match="three words"):
        collapse_runs(create_docs_df(spark, []), 2)
