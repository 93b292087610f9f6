"""Detect and collapse periodic runs of words, which are common in generated and scraped text.

Words are encoded as ids and compressed with Re-Pair, and runs are extracted from the grammar.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from rxmart.llm.batches import map_texts, run_starts
from rxmart.llm.columns import unique_column_name, whole_text, with_fields
from rxmart.llm.grammar_runs import find_runs
from rxmart.llm.words import (
    TokenizedTexts,
    doubling_steps,
    merge_spans,
    mix64,
    window_starts,
)

_RUNS_SCHEMA = "array<struct<start long, length long, period long>>"


def collapse_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Collapse every periodic run in each text to its first period, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal span of at least
    `min_words` words that contains at least two repetitions of its smallest period. Runs may
    overlap and nest. The result contains:

    - `n_words`, and `runs` (`start` word, `length` and `period`), sorted by start and period;
    - `text` with the words after each run's first period removed, along with their preceding
      whitespace, and `n_dropped`, the number of words removed.

    Null and empty texts have no words and are unchanged. Long texts are not truncated and use
    memory linear in their length. Null ids and duplicate rows are preserved, empty input gives
    empty output, and existing columns with the same names are overwritten.
    """
    if min_words < 3:
        raise ValueError(f"a run has at least three words, not {min_words}")
    collapsed_col = unique_column_name(docs, "shortened")
    schema = (
        f"n_words long, runs {_RUNS_SCHEMA}, n_dropped long, {collapsed_col} string"
    )
    result = map_texts(
        lambda texts: _collapse_runs(texts, min_words), schema, whole_text()
    )
    text = coalesce(collapsed_col, col("text").cast("string"))
    return with_fields(docs, result).withColumn("text", text).drop(collapsed_col)


def _collapse_runs(texts: pa.Array, min_words: int) -> list[tuple]:
    words = TokenizedTexts(texts)
    results = []
    for text_idx, runs in enumerate(_find_runs_per_text(words, min_words)):
        dropped_spans = merge_spans(
            (start + period, start + length) for start, length, period in runs
        )
        collapsed = (
            _remove_word_spans(words, text_idx, dropped_spans)
            if dropped_spans
            else None
        )
        n_dropped = sum(end - start for start, end in dropped_spans)
        results.append((words.counts[text_idx], runs, n_dropped, collapsed))
    return results


def _find_runs_per_text(
    words: TokenizedTexts, min_words: int
) -> list[list[tuple[int, int, int]]]:
    text_indices = words.owners()
    # Prefix word ids with the text index so that each text gets an independent grammar.
    ids = (
        text_indices.astype(np.int64) << 32
        | words.array().dictionary_encode().indices.to_numpy()
    )
    positions = _find_candidate_positions(ids, text_indices, min_words)
    segment_starts = run_starts(
        positions - np.arange(len(positions)), text_indices[positions]
    )
    segment_ids = np.repeat(
        segment_starts, np.diff(segment_starts, append=len(positions))
    )
    runs = find_runs(
        np.unique(ids[positions], return_inverse=True)[1], segment_ids, min_words
    )

    runs_per_text = [[] for _ in words.counts]
    for start, end, period in runs.itertuples(index=False):
        text_idx = text_indices[positions[start]]
        runs_per_text[text_idx].append(
            (positions[start] - words.bounds[text_idx], end - start, period)
        )
    return runs_per_text


def _find_candidate_positions(
    ids: np.ndarray, text_indices: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the word positions that may be in a run, based on Re-Pair's initial bigram counts.

    A run overlaps itself by at least half, so each of its words is in a window of `min_words / 2`
    words whose bigrams all repeat. Excluding other words from the grammar cannot miss a run.
    """
    starts = window_starts(text_indices, 2)
    bigram_hashes = mix64(ids[starts]) + ids[starts + 1].view(np.uint64)
    order = bigram_hashes.argsort()
    duplicates = np.flatnonzero(np.diff(bigram_hashes[order]) == 0)
    mask = np.zeros(len(ids), bool)
    mask[starts[order[duplicates]]] = mask[starts[order[duplicates + 1]]] = True

    window_size = -(-min_words // 2)
    for step in doubling_steps(window_size - 1):
        mask[:-step] &= mask[step:]
    for step in doubling_steps(window_size):
        mask[step:] |= mask[:-step]
    return np.flatnonzero(mask)


def _remove_word_spans(
    words: TokenizedTexts, text_idx: int, spans: list[tuple[int, int]]
) -> bytes:
    cut_offsets = words.ends[np.ravel(spans) + words.bounds[text_idx] - 1]
    boundaries = [
        words.text_starts[text_idx],
        *cut_offsets,
        words.text_starts[text_idx + 1] - 1,
    ]
    return b"".join(
        words.data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
