"""Extract candidate duplicate spans (*stretches*), grouped so that equal windows are co-located.

A window's *anchor* is the shorter n-gram within it that has the minimum hash (winnowing:
Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal anchors, so a window with a unique
anchor cannot repeat, and most of a corpus is pruned by counting about one anchor per ten words.
Each remaining window gets a grouping key, `family`, determined only by its words:

- for a rare anchor, the lowest ID of a text segment containing it, so that a long duplicated
  passage is not fragmented;
- for a frequent anchor, the anchor itself;
- if that family has too much distinct text, as when boilerplate appears in many contexts, the
  window's own hash.

This bounds the distinct text in every family, regardless of how often a passage occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    count,
    floor,
    posexplode,
    struct,
    when,
    xxhash64,
)

from rxmart.llm.batches import BLOCK_BYTES, iter_blocks, nest, run_starts
from rxmart.llm.shuffles import lookup
from rxmart.llm.words import (
    TokenizedTexts,
    doubling_steps,
    window_hashes,
    window_starts,
)
from rxmart.storage.scratch import ScratchFolder

_RARE_ANCHOR_THRESHOLD = 32
_SEGMENT_ANCHORS = 128
_STRETCH_WINDOWS = 2048

_ANCHORS_SCHEMA = "key binary, anchor array<long>, times array<long>"
_STRETCHES_SCHEMA = """key binary, copies long, first_word long, n_words long, overhang long,
    family long, text string"""


def find_anchors(texts: DataFrame, width: int) -> DataFrame:
    """Return the anchors of each `key` and `text`, run-length encoded with counts in `times`."""
    return texts.mapInArrow(partial(_list_anchors, width), _ANCHORS_SCHEMA)


def split_into_stretches(
    texts: DataFrame, anchors: DataFrame, width: int, scratch: ScratchFolder
) -> DataFrame:
    """Split each distinct text into stretches of consecutive windows that share a `family`.

    Each row has the source text's `key` and number of `copies`, and the stretch's offset
    (`first_word`), length (`n_words`) and content (`text`).
    """
    # Hash collisions are harmless here because a text ignores anchors it does not contain.
    key_hash = xxhash64("key")
    occurrences = anchors.withColumn("holder", key_hash)
    occurrences = occurrences.select(
        "holder", posexplode(arrays_zip("anchor", "times"))
    )
    occurrences = occurrences.select("holder", "pos", "col.anchor", "col.times")
    frequency = F.sum("times")
    segment = col("holder").bitwiseXOR(floor(col("pos") / _SEGMENT_ANCHORS))
    family = when(frequency > _RARE_ANCHOR_THRESHOLD, col("anchor")).otherwise(
        F.min(segment)
    )
    repeated_anchors = scratch.save(
        occurrences.groupBy("anchor")
        .agg(
            count("*").alias("n_rows"), frequency.alias("times"), family.alias("family")
        )
        .where(col("times") > 1)
    )
    routes = (
        lookup(
            occurrences,
            col("anchor"),
            repeated_anchors,
            "found",
            spread=col("holder"),
            how="inner",
        )
        .groupBy("holder")
        .agg(collect_set(struct("anchor", "found.family")).alias("routes"))
    )
    copy_counts = anchors.groupBy("key").agg(count("*").alias("copies"))
    candidate_keys = (
        copy_counts.withColumn("holder", key_hash).join(routes, "holder").drop("holder")
    )
    candidates = texts.dropDuplicates(["key"]).join(candidate_keys, "key")
    return scratch.save(
        candidates.mapInArrow(partial(_split_blocks, width), _STRETCHES_SCHEMA)
    )


def split_oversized_families(
    stretches: DataFrame, width: int, max_words: int, scratch: ScratchFolder
) -> DataFrame:
    """Split families with more than `max_words` of distinct text into one family per window.

    When a stretch represents a chain of equal windows, it covers `overhang` words beyond its text.
    """
    distinct = stretches.groupBy("family", xxhash64("text"), "n_words").count()
    family_stats = scratch.save(
        distinct.groupBy("family").agg(
            F.sum("count").alias("n_rows"),
            (F.sum("n_words") > max_words).alias("crowded"),
        )
    )
    if family_stats.where("crowded").isEmpty():
        return stretches
    flagged = lookup(stretches, col("family"), family_stats, "found", spread=col("key"))
    within_limit = flagged.where("not found.crowded").drop("found")
    oversized = flagged.where("found.crowded").drop("found")
    return scratch.save(
        within_limit.unionByName(
            oversized.mapInArrow(partial(_explode_windows, width), _STRETCHES_SCHEMA)
        )
    )


def _compute_window_anchors(
    hashes: np.ndarray, text_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's start, its anchor, and the position of the anchor's first occurrence."""
    anchor_width = (width + 1) // 2
    anchors = window_hashes(hashes, anchor_width).view(np.int64)
    positions = np.arange(len(anchors), dtype=np.int32)
    for step in doubling_steps(width - anchor_width + 1):
        right_is_smaller = anchors[step:] < anchors[:-step]
        positions = np.where(right_is_smaller, positions[step:], positions[:-step])
        anchors = np.minimum(anchors[step:], anchors[:-step])
    starts = window_starts(text_ids, width)
    return starts, anchors[starts], positions[starts]


def _list_anchors(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in iter_blocks(batch)):
        words = TokenizedTexts(block["text"])
        text_ids = words.owners()
        starts, anchors, positions = _compute_window_anchors(
            words.hashes(), text_ids, width
        )
        occurrences = run_starts(positions)
        rows = text_ids[starts[occurrences]]
        anchors = anchors[occurrences]
        runs = run_starts(rows, anchors)
        columns = {
            "anchor": anchors[runs],
            "times": np.diff(runs, append=len(occurrences)),
        }
        yield pa.record_batch(
            {"key": block["key"], **nest(rows[runs], len(block), columns)}
        )


def _split_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in iter_blocks(batch)):
        words = TokenizedTexts(block["text"])
        rows, starts, ends, families = _compute_stretch_ranges(
            words, block["routes"], width
        )
        yield pa.record_batch(
            {
                "key": block["key"].take(rows),
                "copies": block["copies"].take(rows),
                "first_word": starts - words.bounds[rows],
                "n_words": ends - starts,
                "overhang": np.zeros(len(rows), np.int64),
                "family": families,
                "text": _join_words(words, starts, ends),
            }
        )


def _explode_windows(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one stretch per window, merging equal windows that overlap or abut (periodic text)."""
    for block in (
        block for batch in batches for block in iter_blocks(batch, BLOCK_BYTES // width)
    ):
        words = TokenizedTexts(block["text"])
        text_ids = words.owners()
        hashes = window_hashes(words.hashes(), width).view(np.int64)
        starts = window_starts(text_ids, width)
        starts = starts[np.argsort(hashes[starts], kind="stable")]
        gaps = np.cumsum(np.diff(starts, prepend=0) > width)
        run_offsets = run_starts(hashes[starts], text_ids[starts], gaps)
        counts = np.diff(run_offsets, append=len(starts))
        first_words = starts[run_offsets]
        rows = text_ids[starts[run_offsets]]
        yield pa.record_batch(
            {
                "key": block["key"].take(rows),
                "copies": block["copies"].to_numpy()[rows] * counts,
                "first_word": block["first_word"].to_numpy()[rows]
                + first_words
                - words.bounds[rows],
                "n_words": np.full(len(rows), width),
                "overhang": starts[run_offsets + counts - 1] - first_words,
                "family": hashes[first_words],
                "text": _join_words(words, first_words, first_words + width),
            }
        )


def _join_words(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    ranges = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
    return pa.array(
        [b" ".join(words.data[a:b].split()) for a, b in ranges], pa.string()
    )


def _compute_stretch_ranges(
    words: TokenizedTexts, routes: pa.Array, width: int
) -> tuple[np.ndarray, ...]:
    """Return the text ID, start and end word offsets, and family of each stretch in a block."""
    text_ids = words.owners()
    starts, anchors, _ = _compute_window_anchors(words.hashes(), text_ids, width)
    route_table = (
        pa.Table.from_struct_array(pc.list_flatten(routes))
        .to_pandas()
        .drop_duplicates()
    )
    route_index = pd.Index(route_table.anchor).get_indexer(anchors)
    starts = starts[route_index >= 0]
    families = route_table.family.to_numpy()[route_index[route_index >= 0]]

    window_index = np.arange(len(starts))
    runs = run_starts(starts - window_index, text_ids[starts], families)
    index_in_run = window_index - np.repeat(runs, np.diff(runs, append=len(starts)))
    stretch_offsets = np.flatnonzero(index_in_run % _STRETCH_WINDOWS == 0)
    first_words = starts[stretch_offsets]
    n_windows = np.diff(stretch_offsets, append=len(starts))
    return (
        text_ids[first_words],
        first_words,
        first_words + n_windows + width - 1,
        families[stretch_offsets],
    )
