import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rxmart.llm.batches import BLOCK_BYTES, iter_blocks
from rxmart.llm.words import ALPHANUMERIC, TokenizedTexts, window_hashes
from tests.llm import brute_force

TEXTS = st.lists(st.text("aAb1é\U0001f600\x00\x1c\xa0-_ \t\n\x0b"), min_size=1)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokens_and_offsets_match_reference_tokenizers(texts):
    raw = TokenizedTexts(pa.array(texts))
    normalized = TokenizedTexts(pa.array(texts), ALPHANUMERIC, fold_case=True)
    for row, text in enumerate(texts):
        spans = raw.char_spans(row, [(n, n + 1) for n in range(raw.counts[row])])
        assert [
            text[start:end] for start, end in spans
        ] == brute_force.split_on_whitespace(text)
        row_tokens = normalized.array()[
            normalized.bounds[row] : normalized.bounds[row + 1]
        ]
        assert row_tokens.cast(
            pa.string()
        ).to_pylist() == brute_force.split_normalized_words(text)


def test_word_hash_depends_on_every_byte_and_ignores_context():
    words = {
        "a" * pos + char + "a" * suffix_len
        for pos in range(70)
        for suffix_len in range(9)
        for char in "ab\0"
    }
    hashes = TokenizedTexts(
        pa.array([" ".join(sorted(words)), "\n\t".join(sorted(words)[::-1])])
    ).hashes()
    assert len(set(hashes)) == len(words) and (hashes == hashes[::-1]).all()


@settings(deadline=None, database=None)
@given(st.text("ab", max_size=80), st.integers(1, 12))
def test_window_hashes_match_iff_windows_are_equal(letters, width):
    hashes = window_hashes(
        TokenizedTexts(pa.array([" ".join(letters)])).hashes(), width
    ).tolist()
    windows = brute_force.windows(letters, width)
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


def test_blocks_are_size_bounded_without_splitting_rows():
    sizes = [10, BLOCK_BYTES * 2, 0, BLOCK_BYTES // 2, BLOCK_BYTES // 2, 5]
    blocks = iter_blocks(
        pa.record_batch({"text": ["x" * size for size in sizes], "size": sizes})
    )
    assert [block["size"].to_pylist() for block in blocks] == [
        sizes[:2],
        sizes[2:5],
        sizes[5:],
    ]
