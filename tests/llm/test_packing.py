import os
from functools import cache
from itertools import combinations, permutations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rxmart.llm.bin_search import best_fit_decreasing, improve_packing
from rxmart.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from rxmart.llm.vocabularies import TextEncoder, to_tiktoken_ranks
from tests.llm.corpora import create_docs_df, generate_text

EDGE_CASE_FRAGMENTS = [
    *"aé7_'s.<\n\t\x1c\x85\xa0́　中",
    " ",
    " ",
    " ",
    "'ll",
    "<|endoftext|>",
]


@cache
def encoders(name="byte_bpe_50k.json"):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_bytes()
    return TextEncoder(
        tokenizer_json, to_tiktoken_ranks(tokenizer_json)
    ), Tokenizer.from_buffer(tokenizer_json)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=500, database=None)
@given(
    text=st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
        "".join
    )
)
def test_fast_encoder_matches_reference_tokenizer(name, text):
    fast_encoder, tokenizer = encoders(name)
    assert (
        fast_encoder.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_local_search_uses_fewer_bins_than_best_fit():
    sizes = np.array([4, 4, 3, 3, 3, 3])
    assert best_fit_decreasing(sizes, 10).max() + 1 == 3
    assert np.bincount(
        improve_packing(sizes, best_fit_decreasing(sizes, 10), 10), sizes
    ).tolist() == [10, 10]


@settings(deadline=None, max_examples=200, database=None)
@given(sizes=st.lists(st.integers(1, 30), min_size=1, max_size=25).map(np.array))
def test_local_search_stops_at_lower_bound_or_local_optimum(sizes):
    assignments = improve_packing(sizes, np.arange(len(sizes)), 30)
    bins = [
        sizes[assignments == bin_id].tolist() for bin_id in range(assignments.max() + 1)
    ]
    assert all(0 < sum(items) <= 30 for items in bins)
    if len(bins) == max(-(-sizes.sum() // 30), (sizes > 15).sum()):
        return
    for target_bin, source_bin in permutations(bins, 2):
        for outgoing in (
            subset for count in range(3) for subset in combinations(target_bin, count)
        ):
            for delta in (incoming - sum(outgoing) for incoming in source_bin):
                max_load = max(sum(target_bin) + delta, sum(source_bin) - delta)
                assert not max(sum(target_bin), sum(source_bin)) < max_load <= 30


def test_sequences_from_multiple_pools_decode_to_original_documents(spark):
    docs = {doc_id: generate_text(doc_id, doc_id % 50) for doc_id in range(150)}
    pieces_df = tokenize_and_split(
        create_docs_df(spark, docs.items()), capacity=32, end_id=50256
    )
    packed_df = pack_pieces(pieces_df, capacity=32, pool_pieces=40)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        len(row.ids) == 4 * sum(row.lengths) <= 4 * 32 for row in sequences.values()
    )

    token_ids = {doc_id: [] for doc_id in docs}
    for row in packed_df.orderBy("doc_id", "piece").collect():
        sequence = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
        token_ids[row.doc_id] += sequence[row.offset : row.offset + row.length].tolist()
    decoded = {
        doc_id: encoders()[1].decode(ids, skip_special_tokens=False)
        for doc_id, ids in token_ids.items()
    }
    assert decoded == {doc_id: f"{text}<|endoftext|>" for doc_id, text in docs.items()}


def test_rejects_empty_and_oversized_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.range(6).selectExpr("id AS doc_id", "id AS length"), capacity=4
        )
