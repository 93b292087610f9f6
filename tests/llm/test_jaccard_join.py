import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxmart.llm import jaccard_join, shingle_sets, shuffles
from rxmart.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from rxmart.llm.set_trie import SetTrie, WeightedSets
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    replace_words,
    create_docs_df,
    generate_text,
)

WEIGHTED_SETS = st.lists(
    st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 3)),
    min_size=1,
    max_size=12,
)


@settings(deadline=None, max_examples=300, database=None)
@given(
    drawn=WEIGHTED_SETS,
    weights=st.lists(st.integers(1, 9), min_size=8, max_size=8),
    opens=st.lists(st.booleans(), min_size=8, max_size=8),
    threshold=st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
)
def test_trie_finds_each_similar_pair_once(drawn, weights, opens, threshold):
    def sum_weights(tokens):
        return sum(weights[token] for token in tokens)

    sets = [tokens for tokens, _ in drawn]
    sizes = [sum_weights(tokens) + unshared_weight for tokens, unshared_weight in drawn]
    expected = [
        (a, b)
        for a in range(len(sets))
        for b in range(len(sets))
        if (overlap := sum_weights(sets[a] & sets[b]))
        >= threshold * (sizes[a] + sizes[b] - overlap)
        and opens[min(sets[a] & sets[b])]
    ]
    tokens = [np.array(sorted(tokens)) for tokens in sets]
    set_ids = np.arange(len(sets))
    trie = SetTrie(
        WeightedSets(tokens, *map(np.array, (sizes, weights, opens))), set_ids
    )
    actual = [
        (member, probe)
        for member, matches in trie.join(set_ids, threshold)
        for probe in matches
    ]
    assert sorted(actual) == expected


def make_near_duplicate_docs():
    template = generate_text(1, 120)
    chain_words = generate_text(2, 400).split()
    footer = generate_text(3, 40)
    texts = [replace_words(template, seed, 1 + seed % 3) for seed in range(120)]
    texts += [replace_words(template, seed, 2, ["yes", "no"]) for seed in range(40)]
    texts += [f"{footer} serial{i}" for i in range(20)]
    # Sliding windows where only adjacent ones match, then texts that share little but a footer.
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 10)]
    texts += [
        f"{generate_text(seed, 5 + seed % 20)} {footer}" for seed in range(100, 140)
    ]
    texts += [template, template.upper(), template.replace(" ", "\n")] * 40
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_tiling_skewed_groups_neither_drops_nor_duplicates_links(spark):
    docs = make_near_duplicate_docs()
    classes_df = jaccard_classes(
        create_docs_df(spark, docs).repartition(5), part_shapes=16
    )
    assert_rows_equal(classes_df.drop("text"), brute_force.jaccard_classes(docs))


@pytest.mark.parametrize("part_shapes", [16, 128])
def test_classes_are_exact_without_counting_links(spark, part_shapes):
    docs = make_near_duplicate_docs()
    classes_df = jaccard_classes(
        create_docs_df(spark, docs), part_shapes=part_shapes, count_links=False
    )
    assert_rows_equal(
        classes_df.drop("text"), [row[:3] for row in brute_force.jaccard_classes(docs)]
    )


def test_join_input_scales_linearly_with_cluster_size(spark, monkeypatch):
    original_text = generate_text(1, 120)
    original_joined = jaccard_join._joined
    tile_row_counts = []

    def spy_joined(tiles, threshold):
        tile_row_counts[-1] += tiles.count()
        return original_joined(tiles, threshold)

    monkeypatch.setattr(jaccard_join, "_joined", spy_joined)
    for size in (5_000, 20_000):
        # Each variant matches the original, which comes last, but few of the other variants.
        texts = [
            *(replace_words(original_text, seed, 2) for seed in range(size)),
            original_text,
        ]
        tile_row_counts.append(0)
        classes_df = jaccard_classes(
            create_docs_df(spark, list(enumerate(texts))), count_links=False
        )
        assert_rows_equal(classes_df.groupBy("component_id").count(), [(0, size + 1)])
    assert (
        tile_row_counts[1] <= 4 * tile_row_counts[0]
        and tile_row_counts[1] <= 4 * 20_000
    )


def test_block_postings_are_bounded_by_shingle_count_not_bucket_count():
    block = pa.record_batch({"key": [b"only"], "text": [generate_text(1, 104)]})
    assert (
        len(shingle_sets._build_block_postings(block, width=5, buckets=1_000_000))
        <= 100 + 1
    )


def test_links_are_unchanged_with_far_more_buckets_than_shingles(spark, monkeypatch):
    monkeypatch.setattr(shingle_sets, "_FEWEST_BUCKETS", 1_000_000)
    texts = [
        None,
        "alone",
        *(replace_words(generate_text(1, 60), seed, seed % 2) for seed in range(8)),
    ]
    docs = list(enumerate(texts))
    assert_rows_equal(
        jaccard_classes(create_docs_df(spark, docs)).drop("text"),
        brute_force.jaccard_classes(docs),
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(12)]
    docs = [
        (1, " ".join(words[:8])),
        (2, " ".join(words[:11])),
        (3, " ".join(words[5:11])),
    ]
    classes_df = jaccard_classes(create_docs_df(spark, docs), width=2, threshold=0.7)
    assert_rows_equal(
        classes_df.drop("text"), [(1, 7, 1, 1), (2, 10, 1, 1), (3, 5, 3, 0)]
    )


def test_deduplication_shuffles_only_duplicate_rows(spark, monkeypatch):
    original_leading_rows = jaccard_join._leading_rows
    shuffled_ids = []

    def spy_leading_rows(docs_df, *args):
        shuffled_ids.extend(row.doc_id for row in docs_df.collect())
        return original_leading_rows(docs_df, *args)

    monkeypatch.setattr(jaccard_join, "_leading_rows", spy_leading_rows)
    expected = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(100)]
    duplicates = [(100, expected[0][1]), (101, replace_words(expected[1][1], 1, 1))]
    assert_rows_equal(
        drop_near_duplicates(create_docs_df(spark, expected + duplicates)), expected
    )
    assert sorted(shuffled_ids) == [0, 100, 101]


def test_saturated_bloom_filter_assigns_each_row_to_exactly_one_split(
    spark, monkeypatch
):
    monkeypatch.setattr(shuffles, "_FILTER_WORDS", 4)
    split_dfs = shuffles.split_by_bloom_filter(
        spark.range(1000), spark.range(100), "id"
    )
    matched, unmatched = ([row.id for row in df.collect()] for df in split_dfs)
    assert sorted(matched + unmatched) == list(range(1000)) and min(
        unmatched
    ) >= 100 < len(matched)


def test_deduplication_keeps_one_row_per_class(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    null_id_text = generate_text(3, 200)
    expected = [
        (3, replace_words(text, 1, 1)),
        (8, other_text),
        (None, null_id_text),
        (20, None),
        (21, ""),
    ]
    duplicates = [
        (5, text),
        (4, text),
        (None, text),
        (8, other_text),
        (None, null_id_text),
    ]
    assert_rows_equal(
        drop_near_duplicates(create_docs_df(spark, duplicates + expected)), expected
    )


@pytest.mark.parametrize(
    "settings", [{"width": 0}, {"threshold": 0}, {"threshold": 1.1}]
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        jaccard_classes(create_docs_df(spark, []), **settings)
