"""Detect benchmark contamination in documents with an Aho-Corasick automaton over all items.

Documents and benchmark items are normalised the same way: A-Z is lowercased, and words are split
on non-alphanumeric ASCII. Each text is scanned once, and matches are mapped back to the original.

An item's sliding windows (word n-grams) overlap almost entirely, so the automaton does not store
them all. It stores half-window *anchors*, spaced so that every window contains one, and short items
in full. The few candidate windows around each match are then verified by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, octet_length, pmod, xxhash64

from rxmart.llm.aho_corasick import Automaton, build_automaton
from rxmart.llm.batches import iter_blocks, map_texts
from rxmart.llm.columns import whole_text, with_fields
from rxmart.llm.shuffles import total
from rxmart.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    merge_spans,
    mix64,
    window_starts,
)
from rxmart.storage.scratch import materialize

_SPANS_SCHEMA = "array<struct<first_word long, end_word long, start long, end long>>"
_RESULT_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_SCHEMA}, contaminated boolean"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 128 << 20,
) -> DataFrame:
    """Flag the words in each document that match a window of a benchmark item.

    An item has an `item_id` and the text columns in `fields`, such as a question and an answer. A
    window is `window` consecutive words of one field, or the whole field if it is shorter. Adds:

    - `n_words`, `n_hit` and `contaminated` (true if any word matched);
    - `item_ids`: the distinct matched ids, as sorted strings; a null id becomes the empty string;
    - `spans`: each range of matched words, as word and code point offsets into the original text.

    Null and empty texts have no words in either input, and long texts are not truncated. Duplicate
    items count once. Documents with null ids and duplicate documents pass through, empty input
    stays empty, an empty benchmark matches nothing, and the new columns replace any of the same
    name.

    Documents are normally neither shuffled nor materialised. The broadcast index is about four
    times the size of the benchmark. A benchmark larger than `automaton_bytes` is sharded, which
    gives the same result at the cost of a scan and a materialised copy of the documents per shard.
    """
    if not 0 < window < 64:
        raise ValueError(f"a window has 1 to 63 words, not {window}")
    texts = explode(array(*map(whole_text, fields)))
    items = benchmark.select(
        whole_text("item_id").alias("item_id"), texts.alias("text")
    ).distinct()
    item_bytes = octet_length("item_id") + octet_length("text")
    n_shards = (
        total(items.select(item_bytes.alias("size")), "size") // automaton_bytes + 1
    )

    prev_matches = array().cast("array<string>"), array().cast(_SPANS_SCHEMA)
    for shard in range(n_shards):
        if shard:
            docs = materialize(docs, "contamination")
            prev_matches = (col("item_ids"), col("spans"))
        shard_items = items.filter(pmod(xxhash64("item_id", "text"), n_shards) == shard)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _index(shard_items.toArrow(), window)
        )
        result = map_texts(
            _ContaminationScanner(broadcast_index, window).scan,
            _RESULT_SCHEMA,
            whole_text(),
            *prev_matches,
        )
        docs = with_fields(docs, result)
    return docs


def _anchor_width_and_stride(window: int) -> tuple[int, int]:
    """Return the anchor width and the maximum stride between anchors, both in words."""
    return (window + 1) // 2, window // 2 + 1


def _hash_windows(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    keys = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        keys = mix64(keys) + hashes[starts + offset]
    return keys


def _index(items: pa.Table, window: int) -> tuple:
    """Build the index: the automaton, sorted window hashes, each hash's item row, and item ids.

    A pattern's bitmask has bit `w` set, where `w` is the width of the windows it represents.
    """
    anchor_width, stride = _anchor_width_and_stride(window)
    dtypes = np.uint32, np.int64, np.min_scalar_type(1 << window), np.uint64, np.int32
    chunks = [[np.empty(0, dtype) for dtype in dtypes]]
    row_offset = 0
    for block in (
        block for batch in items.to_batches() for block in iter_blocks(batch)
    ):
        words = TokenizedTexts(block["text"], ALPHANUMERIC, fold_case=True)
        hashes, word_rows = words.hashes(), words.owners()
        for width in range(1, window + 1):
            starts = patterns = words.bounds[:-1][words.counts == width]
            if width == window:
                starts = window_starts(word_rows, window)
                anchor_starts = window_starts(word_rows, anchor_width)
                on_stride = (
                    anchor_starts - words.bounds[word_rows[anchor_starts]]
                ) % stride == 0
                patterns = anchor_starts[
                    on_stride & (words.counts[word_rows[anchor_starts]] >= window)
                ]
            length = anchor_width if width == window else width
            arrays = (
                hashes[patterns[:, None] + np.arange(length)].ravel(),
                np.full(len(patterns), length),
                np.full(len(patterns), 1 << width, np.uint64),
                _hash_windows(hashes, starts, width),
                row_offset + word_rows[starts],
            )
            chunks.append(
                [values.astype(dtype) for values, dtype in zip(arrays, dtypes)]
            )
        row_offset += len(block)
    *patterns, keys, item_rows = map(np.concatenate, zip(*chunks))
    order = keys.argsort()
    return (
        [*build_automaton(*patterns)],
        keys[order],
        item_rows[order],
        items["item_id"].to_pylist(),
    )


class _ContaminationScanner:
    def __init__(self, index: Broadcast, window: int):
        self._index, self._window = index, window

    def scan(
        self, texts: pa.Array, prev_ids: pa.Array, prev_spans: pa.Array
    ) -> list[tuple]:
        _, _, item_rows, benchmark_ids = self._index.value
        words = TokenizedTexts(texts, ALPHANUMERIC, fold_case=True)
        span_lists = prev_spans.to_pylist()
        hits = [
            [(span["first_word"], span["end_word"]) for span in spans]
            for spans in span_lists
        ]
        key_ranges = [set() for _ in hits]
        for row, first_word, end_word, *key_range in self._occurrences(words):
            hits[row].append((first_word, end_word))
            key_ranges[row].add(tuple(key_range))

        results = []
        for row, item_ids in enumerate(prev_ids.to_pylist()):
            item_ids += {
                benchmark_ids[i]
                for low, high in key_ranges[row]
                for i in item_rows[low:high]
            }
            word_spans = merge_spans(hits[row])
            spans = [
                (*span, *chars)
                for span, chars in zip(word_spans, words.char_spans(row, word_spans))
            ]
            n_hit = sum(end_word - first_word for first_word, end_word in word_spans)
            results.append(
                (words.counts[row], n_hit, sorted(set(item_ids)), spans, n_hit > 0)
            )
        return results

    def _occurrences(self, words: TokenizedTexts) -> Iterator[list[int]]:
        """Yield the row, first word, end word and index key range of each matching window."""
        automaton, keys, _, _ = self._index.value
        (anchor_width, stride), hashes, word_rows = (
            _anchor_width_and_stride(self._window),
            words.hashes(),
            words.owners(),
        )
        match_masks = Automaton(*automaton).scan(hashes.astype(np.uint32))
        for width in range(1, self._window + 1):
            ends = np.flatnonzero(match_masks & 1 << width) + 1
            lookback = (
                anchor_width + np.arange(stride) if width == self._window else width
            )
            starts = np.unique(ends[:, None] - lookback)
            starts = starts[starts >= 0]
            starts = starts[starts + width <= words.bounds[word_rows[starts] + 1]]
            probe_keys = _hash_windows(hashes, starts, width)
            low = np.searchsorted(keys, probe_keys)
            high = np.searchsorted(keys, probe_keys, "right")
            first_word = starts - words.bounds[word_rows[starts]]
            candidates = np.column_stack(
                [word_rows[starts], first_word, first_word + width, low, high]
            )
            yield from candidates[low < high].tolist()
