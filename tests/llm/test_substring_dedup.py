import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxmart.llm.substring_dedup import ShardSizes, remove_repeats
from rxmart.llm.suffix_automaton import RepeatAutomaton
from tests.llm import brute_force
from tests.llm.corpora import replace_words, create_docs_df, generate_text


@settings(deadline=None, max_examples=300, database=None)
@given(
    passages=st.lists(
        st.tuples(st.text("abc", min_size=1), st.integers(1, 2)), min_size=1
    ),
    stream=st.text("abcd", max_size=30),
)
def test_matching_statistics_return_longest_repeated_suffix_lengths(passages, stream):
    def to_hashes(text):
        return np.array(list(text.encode()), np.uint64)

    def is_repeated(substring):
        counts = (
            n
            for text, n in passages
            for i in range(len(text))
            if text.startswith(substring, i)
        )
        return not substring or sum(counts) > 1

    texts, copy_counts = zip(*passages)
    automaton = RepeatAutomaton.build(
        to_hashes("".join(texts)), np.array([*map(len, texts)]), copy_counts
    )
    statistics = RepeatAutomaton.from_bytes(automaton.to_bytes()).matching_statistics(
        to_hashes(stream)
    )
    assert statistics.tolist() == [
        max(
            length
            for length in range(end + 1)
            if is_repeated(stream[end - length : end])
        )
        for end in range(1, len(stream) + 1)
    ]


def make_repetitive_docs():
    rng = random.Random(0)
    boilerplate = generate_text(1, 14)
    article = generate_text(2, 300)
    texts = [
        f"{generate_text(seed, seed % 9)} {boilerplate} {generate_text(-seed, seed % 7)}"
        for seed in range(5, 90)
    ]
    texts += [replace_words(article, seed, 12, ["yes", "no"]) for seed in range(45)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(40)]
    texts += [
        "solo " * 12,
        "twin " * 13,
        "tick tock " * 3000,
        generate_text(3, 12),
        generate_text(3, 12),
    ]
    texts += [
        f"{generate_text(n, 5)} {'tick tock ' * n}{n} {'tick tock ' * 7}"
        for n in range(4, 30)
    ]
    texts += [generate_text(4, 11)] * 100
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "sizes",
    [
        ShardSizes(shard_words=5000),
        ShardSizes(
            shard_words=5000, family_words=400, broadcast_words=0, slice_words=2000
        ),
    ],
    ids=["broadcast", "joined and scattered"],
)
def test_each_shard_routing_strategy_matches_brute_force(spark, sizes):
    docs = make_repetitive_docs()
    rows = remove_repeats(
        create_docs_df(spark, docs).repartition(3), 12, sizes
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(row.text.split()))
        for row in rows
    ]
    assert sorted(actual) == brute_force.remove_repeated_spans(docs, 12)


def test_reports_original_offsets_and_preserves_remaining_whitespace(spark):
    docs = [(1, "é\tstays  a b\nc d, too\n"), (2, "a b c"), (3, "A b c d"), (4, None)]
    rows = (
        remove_repeats(create_docs_df(spark, docs), min_words=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == ["é\tstays   d, too\n", "", "A b c d", ""]
    assert [row.removed for row in rows] == [[(2, 5, 9, 14)], [(0, 3, 0, 5)], [], []]
