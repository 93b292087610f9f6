"""Remove long word sequences that occur more than once in a corpus, using suffix automata.

The reference set is the corpus's distinct candidate spans, partitioned into bounded shards so that
equal windows share a shard (see `stretches`). A task builds each shard's suffix automaton. The
documents' stretches are streamed through their shard's automaton to compute matching statistics,
and maximal matches that meet the minimum length are removed.

For a small reference set, the automata are broadcast to every executor. That does not scale with
the corpus, so above a size threshold each automaton is sent only to the tasks processing its shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rxmart.llm.batches import iter_blocks, map_texts, run_starts
from rxmart.llm.columns import digest, unique_column_name, whole_text, with_fields
from rxmart.llm.shuffles import lookup, total, workspace
from rxmart.llm.stretches import (
    split_into_stretches,
    find_anchors,
    split_oversized_families,
)
from rxmart.llm.suffix_automaton import RepeatAutomaton
from rxmart.llm.words import TokenizedTexts, merge_spans
from rxmart.operators.lookups import get_shuffle_partitions
from rxmart.storage.scratch import ScratchFolder, materialize

_MATCHES_SCHEMA = "key binary, first_word long, end_word long"
_RESULT_SCHEMA = """text string, n_words long, n_removed long,
    removed array<struct<first_word long, end_word long, start long, end long>>"""


@dataclass(frozen=True)
class ShardSizes:
    """Size limits that bound memory usage without affecting the result.

    An automaton takes about 500 bytes per word to build and at most 56 once built. `shard_words`
    is the target shard size and `family_words` the maximum size of a family within it. Automata
    are broadcast if the whole reference set has at most `broadcast_words`. Otherwise each task
    matches about `slice_words` against its own copy of one automaton.
    """

    shard_words: int = 100_000
    family_words: int = 250_000
    broadcast_words: int = 2_000_000
    slice_words: int = 200_000


def remove_repeats(
    docs: DataFrame, min_words: int = 35, sizes: ShardSizes = ShardSizes()
) -> DataFrame:
    """Remove every word covered by a window of `min_words` that also occurs elsewhere in `docs`.

    All occurrences are removed, including the first and those within a single document. Duplicates
    are detected on the original input. Words are split on ASCII whitespace and compared
    case-sensitively by 64-bit hash.

    Replaces `text` with the remaining text, preserving its whitespace. Adds `n_words`, `n_removed`
    and `removed`, which lists each maximal span as word and code point offsets into the original.
    Null text becomes empty, and duplicate rows count as repeats of each other. Long texts are not
    truncated, null IDs pass through, empty input gives empty output, and the new columns overwrite
    existing columns of the same name.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    key = digest(whole_text())
    texts = docs.select(key.alias("key"), whole_text().alias("text"))
    with workspace(docs.sparkSession, "repeats") as scratch:
        anchors = scratch.save(find_anchors(texts, min_words))
        stretches = split_into_stretches(texts, anchors, min_words, scratch)
        stretches = split_oversized_families(
            stretches, min_words, sizes.family_words, scratch
        )
        spans = (
            _match_stretches(stretches, min_words, sizes, scratch)
            .groupBy("key")
            .agg(collect_list(array("first_word", "end_word")).alias("spans"))
        )
        key_counts = anchors.groupBy("key").agg(F.count("*").alias("n_rows"))
        repeats = materialize(key_counts.join(spans, "key", "left"), "repeated-spans")

    repeats_col = unique_column_name(docs, "repeats")
    joined = lookup(docs, key, repeats, repeats_col, spread=col("doc_id"))
    result = map_texts(
        _remove_spans, _RESULT_SCHEMA, whole_text(), col(repeats_col).spans
    )
    return with_fields(joined, result).drop(repeats_col)


def _match_stretches(
    stretches: DataFrame, min_words: int, sizes: ShardSizes, scratch: ScratchFolder
) -> DataFrame:
    """Return the maximal repeated spans of at least `min_words`, as word ranges per text `key`."""
    n_shards = total(stretches, "n_words") // sizes.shard_words + 1
    stretches = stretches.withColumn("shard", pmod(xxhash64("family"), n_shards))
    reference = scratch.save(
        stretches.groupBy("shard", "text", "n_words").agg(
            F.sum("copies").alias("copies"), F.count("*").alias("n_rows")
        )
    )
    # The data is small but expensive to process, so Spark must not coalesce these partitions.
    n_partitions = get_shuffle_partitions(stretches)
    automata = (
        reference.repartition(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(_build_shard, "shard long, automaton binary")
    )
    streams = stretches.select("shard", "key", "first_word", "overhang", "text")
    if total(reference, "n_words") <= sizes.broadcast_words:
        broadcast_automata = stretches.sparkSession.sparkContext.broadcast(
            dict(automata.collect())
        )
        matcher = partial(_match_with_broadcast, broadcast_automata, min_words)
        return streams.sortWithinPartitions("shard").mapInArrow(
            matcher, _MATCHES_SCHEMA
        )

    n_slices = ceil(F.sum(col("n_words") * col("n_rows")) / sizes.slice_words)
    shard_stats = scratch.save(
        reference.groupBy("shard").agg(
            F.sum("n_rows").alias("n_rows"), n_slices.alias("slices")
        )
    )
    sliced_streams = lookup(
        streams, col("shard"), shard_stats, "load", spread=col("key")
    )
    sliced_streams = sliced_streams.withColumn(
        "slice", pmod(xxhash64("key", "first_word"), "load.slices")
    )
    replicated_automata = automata.join(shard_stats, "shard").select(
        col("shard").alias("for_shard"),
        explode(sequence(lit(0), col("slices") - 1)).alias("for_slice"),
        "automaton",
    )
    return (
        sliced_streams.drop("load")
        .groupBy("shard", "slice")
        .cogroup(replicated_automata.groupBy("for_shard", "for_slice"))
        .applyInArrow(partial(_match_slice, min_words), _MATCHES_SCHEMA)
    )


def _build_shard(shard: pa.Table) -> pa.Table:
    words = TokenizedTexts(shard["text"])
    automaton = RepeatAutomaton.build(
        words.hashes(), words.counts, shard["copies"].to_numpy()
    )
    return pa.table({"shard": shard["shard"][:1], "automaton": [automaton.to_bytes()]})


def _match_with_broadcast(
    automata: Broadcast, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in iter_blocks(batch)):
        shards = block["shard"].to_numpy()
        starts = run_starts(shards)
        for start, count in zip(starts, np.diff(starts, append=len(block))):
            streams = pa.table(block.slice(start, count))
            yield from _match_with_automaton(
                streams, automata.value[shards[start]], min_words
            ).to_batches()


def _match_slice(min_words: int, streams: pa.Table, copy: pa.Table) -> pa.Table:
    return _match_with_automaton(streams, copy["automaton"][0].as_py(), min_words)


def _match_with_automaton(
    streams: pa.Table, automaton: bytes, min_words: int
) -> pa.Table:
    words = TokenizedTexts(streams["text"])
    text_ids = words.owners()
    prefix_lengths = np.arange(len(text_ids)) - words.bounds[text_ids] + 1
    # Stretches are matched as one concatenated text, so clip each match to its stretch's start.
    statistics = RepeatAutomaton.from_bytes(automaton).matching_statistics(
        words.hashes()
    )
    match_lengths = np.minimum(statistics, prefix_lengths)
    last_words = np.flatnonzero(
        (match_lengths >= min_words) & (np.diff(match_lengths, append=0) < 1)
    )
    matches = streams.drop_columns("text").take(text_ids[last_words])
    ends = matches["first_word"].to_numpy() + prefix_lengths[last_words]
    spans = {
        "first_word": ends - match_lengths[last_words],
        "end_word": ends + matches["overhang"].to_numpy(),
    }
    return pa.table({"key": matches["key"], **spans})


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list[tuple]:
    words, results = TokenizedTexts(texts), []
    for row, (text, row_spans) in enumerate(zip(texts.to_pylist(), spans.to_pylist())):
        word_spans = merge_spans(map(tuple, row_spans or ()))
        char_spans = words.char_spans(row, word_spans)
        boundaries = [0, *(offset for span in char_spans for offset in span), len(text)]
        remaining_text = "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        removed = [
            (*word_span, *char_span)
            for word_span, char_span in zip(word_spans, char_spans)
        ]
        results.append(
            (
                remaining_text,
                words.counts[row],
                sum(b - a for a, b in word_spans),
                removed,
            )
        )
    return results
