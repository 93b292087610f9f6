"""Rule-based quality filtering using only built-in Spark functions.

In addition to word count and repetition checks, each document is scored by the log-likelihood
ratio of its hashed n-grams under trusted text versus the raw corpus. This is the importance weight
from Xie et al., "Data Selection for Language Models via Importance Resampling" (2023), normalized
by length and thresholded instead of used for sampling.

Each word yields three n-grams: its unigram, the bigram ending at it, and its two-character suffix.
Suffixes have low enough cardinality to stand out in their hash buckets, and they capture the
punctuation typical of low-quality text.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    bit_or,
    broadcast,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline_outer,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from rxmart.llm.columns import let, unique_column_name, whole_text, with_fields
from rxmart.llm.words import doubling_steps

log = logging.getLogger(__name__)

# About 120 MB when broadcast. Above this many trusted ids, broadcast a Bloom filter of at most
# this many 64-bit words instead.
_MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class QualityLimits:
    """Quality thresholds. All are inclusive, so a document exactly at a threshold passes."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.3


@dataclass(frozen=True)
class NgramRatioModel:
    """Log ratio of trusted to raw probability for each n-gram hash bucket."""

    weights: tuple[float, ...]

    def as_array(self) -> Column:
        # Spark constant-folds this; a list literal would add one expression node per weight.
        return from_json(lit(json.dumps(self.weights)), "array<double>")


def fit_ngram_ratio(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = 1 << 14,
    pseudo_count: float = 4.0,
) -> NgramRatioModel:
    """Fit bucket weights from n-gram counts of all documents and those with `doc_id` in `trusted`.

    Both counts come from a single scan, and one row per bucket is collected. Raw counts are scaled
    to the trusted total before both are smoothed with `pseudo_count`, so sparse buckets get weights
    near zero. Without trusted text every weight is 0. Null ids are never trusted.
    """
    # Same n-grams as `_hash_words`, but exploded into rows so the count can use Spark codegen.
    word, prev_word = col("word"), col("before")
    word_pairs = arrays_zip("words", concat(array(lit(None).cast("string")), "words"))
    bigram = xxhash64(when(isnotnull(prev_word), xxhash64(prev_word)), xxhash64(word))
    ngrams = array(xxhash64(word), bigram, _hash_suffix(word))
    counts = (
        _with_trusted_flag(docs.select("doc_id", "text"), trusted)
        .select("trusted", _words(whole_text()).alias("words"))
        .select("trusted", inline_outer(word_pairs).alias("word", "before"))
        .filter(isnotnull(word))
        .select("trusted", explode(ngrams).alias("ngram"))
        .groupBy(pmod("ngram", buckets).alias("bucket"))
        .agg(F.count("*").alias("raw"), F.count("trusted").alias("trusted"))
        .collect()
    )
    scale = sum(row.trusted for row in counts) / max(sum(row.raw for row in counts), 1)
    if counts and not scale:
        log.warning(
            "no trusted document has a word, so the n-gram ratio will reject nothing"
        )
    weights = [0.0] * buckets
    for i, n_raw, n_trusted in counts:
        weights[i] = round(
            math.log((n_trusted + pseudo_count) / (n_raw * scale + pseudo_count)), 4
        )
    return NgramRatioModel(tuple(weights))


def _with_trusted_flag(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Add a `trusted` flag (true or null), shuffling at most the documents that may be trusted."""
    trusted_ids = trusted.select("doc_id", lit(True).alias("trusted")).distinct()
    if trusted.count() <= _MAX_BROADCAST_IDS:
        return docs.join(broadcast(trusted_ids), "doc_id", "left")
    # Blocked Bloom filter: each id sets three bits in one 64-bit word. The false positive rate
    # stays low until the ids far outnumber the words.
    block = pmod(xxhash64(col("doc_id").cast("string")), _MAX_BROADCAST_IDS).alias(
        "word"
    )
    mask = expr(
        " | ".join(f"shiftleft(1L, hash(string(doc_id), {n}) & 63)" for n in range(3))
    )
    bloom_filter = broadcast(trusted.groupBy(block).agg(bit_or(mask).alias("taken")))
    probed = docs.select("*", block).join(bloom_filter, "word", "left")
    is_candidate = col("taken").bitwiseAND(mask).eqNullSafe(mask) & isnotnull("doc_id")
    candidates = probed.filter(is_candidate).join(trusted_ids, "doc_id", "left")
    return candidates.unionByName(
        probed.filter(~is_candidate), allowMissingColumns=True
    )


def apply_quality_rules(
    docs: DataFrame, model: NgramRatioModel, limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Add quality metrics and a `kept` flag to each document, without a shuffle.

    Words are split on ASCII whitespace. The added columns are:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (count of `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a window that occurs more than once in the text;
    - `base_failed`: too few words (including null or empty text), or too many repeated words;
    - `log_ratio`: the mean n-gram weight, or 0 if there are no n-grams;
    - `kept`: passed the base checks and scored at least `min_log_ratio`.

    Long texts are not truncated. Null ids and duplicate rows pass through, empty input gives empty
    output, and existing columns with the same names are overwritten.
    """
    # Spark codegen does not apply inside lambdas, so each step gets its own temporary column.
    temp_cols = unique_column_name(docs, "words"), unique_column_name(docs, "hashed")
    text, words, hashed = whole_text(), *map(col, temp_cols)
    docs = docs.withColumn(temp_cols[0], _words(text))
    docs = docs.withColumn(
        temp_cols[1], _hash_words(words, model, limits.repeat_window)
    )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(hashed.windows, limits.repeat_window),
    }
    metrics = struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        (hashed.weight / greatest(3 * size(words), lit(1))).alias("log_ratio"),
    )
    n_words = col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    passes_rules = ~base_failed & (col("log_ratio") >= limits.min_log_ratio)
    metrics_df = with_fields(docs, metrics).drop(*temp_cols)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_rules})


def _words(text: Column) -> Column:
    """Split text into words. A single-character split is far cheaper than matching each word."""
    return array_remove(split(regexp_replace(text, r"[\t-\r]", " "), " "), "")


def _hash_suffix(word: Column) -> Column:
    return xxhash64(substring(word, -2, 2), lit("ending"))


def _hash_pairs(hashes: Column, offset: int) -> Column:
    """Hash each element together with the one `offset` positions before it, if any."""
    return let(
        hashes,
        lambda arr: transform(arr, lambda x, i: xxhash64(get(arr, i - offset), x)),
    )


def _hash_words(words: Column, model: NgramRatioModel, width: int) -> Column:
    """Return the total n-gram `weight` and hashes of the sliding `windows` ending at each word.

    Partial windows at the start of the text all differ in length, so they never repeat.
    """

    def score(
        items: Column, hash_fn: Callable[[Column], Column] = lambda x: x
    ) -> Column:
        def sum_weights(weights: Column) -> Column:
            def add_weight(acc: Column, item: Column) -> Column:
                return acc + weights[pmod(hash_fn(item), len(model.weights))]

            return aggregate(items, lit(0.0), add_weight)

        # Bind the weights once: local relations are evaluated before constant folding.
        return let(model.as_array(), sum_weights)

    def to_struct(unigrams: Column, bigrams: Column) -> Column:
        windows = unigrams if width == 1 else bigrams
        for step in list(doubling_steps(width))[1:]:
            windows = _hash_pairs(windows, step)
        weight = score(unigrams) + score(bigrams) + score(words, _hash_suffix)
        return struct(weight.alias("weight"), windows.alias("windows"))

    word_hashes = transform(words, lambda word: xxhash64(word))
    return let(
        word_hashes, lambda uni: let(_hash_pairs(uni, 1), lambda bi: to_struct(uni, bi))
    )


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_repeated_words(windows: Column, width: int) -> Column:
    def count_covered_words(ends: Column) -> Column:
        # Cap each window at the gap to the next so overlaps count once. `least` ignores the null
        # after the last window.
        lengths = transform(
            ends, lambda end, i: least(get(ends, i + 1) - end, lit(width))
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    n_covered = let(_find_duplicate_positions(windows), count_covered_words)
    return when(_count_duplicates(windows) > 0, n_covered).otherwise(0)


def _find_duplicate_positions(hashes: Column) -> Column:
    """Return the ascending positions of all non-unique values. Sorting keeps this O(n log n)."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (get(sorted_entries, i - 1).hash == entry.hash) | (
                get(sorted_entries, i + 1).hash == entry.hash
            )

        return sort_array(F.filter(sorted_entries, is_duplicate).place)

    entries = transform(
        hashes, lambda value, i: struct(value.alias("hash"), i.alias("place"))
    )
    return let(sort_array(entries), find_adjacent_duplicates)
