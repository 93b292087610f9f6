"""Build each text's set of word shingles, globally ordered by ascending document frequency.

Shingles that occur in exactly the same texts are equivalent in a join, so they are collapsed into
one weighted *run*. Shingles unique to one text are only counted. Two near-duplicates of any length
therefore reduce to a few runs.

Computing runs requires the posting list of every shingle. One row per (shingle, text) pair would
be several times the corpus size, so postings are shuffled as arrays, in three stages:

1. Each block of texts emits each distinct shingle once to its hash bucket, with a compact ID for
   the block's texts that contain it. A shingle shared by all texts costs one entry per block.
2. Each bucket aggregates the blocks' postings and emits results only for shared shingles.
3. Each block maps those results back to runs for its own texts.

A block emits rows only for buckets it has data for, so the row count scales with its shingles
rather than with the number of buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from rxmart.llm.batches import iter_blocks, map_groups, nest, run_starts, unnest
from rxmart.llm.words import TokenizedTexts, mix64, window_hashes, window_starts
from rxmart.operators.lookups import get_shuffle_partitions

# Bytes of input text per bucket (about a million shingles), which bounds task memory.
_BUCKET_BYTES = 8 << 20
_FEWEST_BUCKETS = 64

# A block's text index is attached to only one of the `n_sent` rows it emits.
_BLOCK_SCHEMA = "block long, n_sent int, texts array<struct<key binary, size long, holders array<int>>>"
_POSTINGS_SCHEMA = f"""bucket int, {_BLOCK_SCHEMA},
    shingle array<long>, first array<int>, company array<int>, n_holders array<int>"""
_BUCKET_RESULTS_SCHEMA = f"""{_BLOCK_SCHEMA}, holders array<int>,
    frequency array<long>, run array<long>, home array<long>, weight array<long>"""
_SETS_SCHEMA = """key binary, size long,
    frequency array<long>, run array<long>, weight array<long>, home array<long>"""
_RUN_COLUMNS = ["holders", "frequency", "run", "home"]


def build_ordered_sets(
    texts: DataFrame, text_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Build the shingle set of each distinct `key` and `text`.

    `text_bytes` is the total size of the distinct texts.

    Returns `key`, `size`, and the arrays `frequency`, `run` and `weight`, sorted by frequency and
    run. The arrays are empty if the text shares too few shingles to reach `threshold` with any
    other text.

    `home` holds a blocking key for each run in the set's prefix, which must contain the first
    overlap with any similar set (prefix filtering). A run's blocking key is the same in every set
    and is derived from one of the texts containing it, so a cluster of near-duplicates has few
    distinct blocking keys.
    """
    buckets = max(
        text_bytes // _BUCKET_BYTES + 1, get_shuffle_partitions(texts), _FEWEST_BUCKETS
    )
    # Sorting makes duplicates adjacent and keeps blocks deterministic across task retries.
    texts = texts.sortWithinPartitions("key")
    postings = texts.mapInArrow(
        partial(_build_postings, width, buckets), _POSTINGS_SCHEMA
    )
    bucket_results = map_groups(
        postings.groupBy("bucket"), _aggregate_bucket, _BUCKET_RESULTS_SCHEMA
    )
    sets = map_groups(
        bucket_results.groupBy("block"), _assemble_block_sets, _SETS_SCHEMA, threshold
    )
    return sets.dropDuplicates(["key"])


def _postings(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, text ID) pairs in sorted order."""
    words = TokenizedTexts(texts, fold_case=True)
    # Pad non-empty texts shorter than `width` so that they produce a single shingle.
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), words.counts + padding)
    starts = window_starts(text_ids, width)
    shingles = window_hashes(hashes, width)[starts]
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_ids = text_ids[starts[order]]
    distinct = run_starts(shingles, text_ids)
    return shingles[distinct], text_ids[distinct]


def _build_postings(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct = batch.take(run_starts(batch["key"].to_numpy(zero_copy_only=False)))
        for block in iter_blocks(distinct):
            yield _build_block_postings(block, width, buckets)


def _build_block_postings(
    block: pa.RecordBatch, width: int, buckets: int
) -> pa.RecordBatch:
    """Build a block's postings, with one row per bucket used.

    The texts containing a shingle are identified by `first`, the lowest text ID, and, if there are
    several, by the group ID `company`. Group IDs count down from -1 so that they can share an ID
    space with the texts.
    """
    shingles, text_ids = _postings(block["text"], width)
    starts = run_starts(shingles)
    text_counts = np.diff(starts, append=len(shingles)).astype(np.int32)
    signatures = np.add.reduceat(mix64(text_ids), starts)[text_counts > 1]
    group_ids = np.zeros(len(starts), np.int32)
    group_ids[text_counts > 1] = -1 - np.unique(signatures, return_inverse=True)[1]

    block_id = xxhash.xxh3_64_intdigest(b"".join(block["key"].to_pylist())) >> 1
    text_index = _build_text_index(
        block["key"], text_ids, np.repeat(group_ids, text_counts)
    )
    bucket = (shingles[starts] % np.uint64(buckets)).astype(np.int64)
    # Keep each text's postings adjacent so that their IDs compress well.
    order = np.argsort(bucket * len(block) + text_ids[starts])
    postings = {
        "shingle": shingles[starts].view(np.int64),
        "first": text_ids[starts],
        "company": group_ids,
        "n_holders": text_counts,
    }
    used_buckets = np.union1d(bucket, [block_id % buckets])
    row = np.searchsorted(used_buckets, bucket[order])
    index_row = np.searchsorted(used_buckets, block_id % buckets)
    return pa.record_batch(
        {
            "bucket": used_buckets.astype(np.int32),
            "block": np.full(len(used_buckets), block_id),
            "n_sent": np.full(len(used_buckets), len(used_buckets), np.int32),
            **nest(
                np.full(len(block), index_row), len(used_buckets), {"texts": text_index}
            ),
            **nest(
                row,
                len(used_buckets),
                {key: values[order] for key, values in postings.items()},
            ),
        }
    )


def _build_text_index(
    keys: pa.Array, text_ids: np.ndarray, company: np.ndarray
) -> pa.Array:
    """Return each text's key, set size, and the text and group IDs its shingles are posted under."""
    posting_ids = np.where(company < 0, company, text_ids)
    pairs = np.unique(text_ids.astype(np.int64) << 32 | posting_ids.view(np.uint32))
    ids_by_text = nest(pairs >> 32, len(keys), {"holders": pairs.astype(np.int32)})
    sizes = np.bincount(text_ids, minlength=len(keys))
    return pa.record_batch(
        {"key": keys, "size": sizes, **ids_by_text}
    ).to_struct_array()


def _aggregate_bucket(bucket: pa.Table) -> pa.Table:
    postings = unnest(bucket, ["shingle", "first", "company", "n_holders"])
    shared = postings[
        (postings.n_holders > 1) | postings.shingle.duplicated(keep=False)
    ]
    first_text_hash = mix64(
        bucket["block"].to_numpy()[shared.row] + shared["first"].to_numpy()
    ).view(np.int64)
    shared = shared.assign(
        holders=shared.company.where(shared.company < 0, shared["first"]),
        frequency=shared.n_holders.astype(np.int64),
        run=mix64(first_text_hash + shared.company.to_numpy()).view(np.int64),
        home=first_text_hash,
    )
    # The sum of `run` wraps on overflow, giving a hash of the whole posting list.
    for name, agg_func in (("frequency", "sum"), ("run", "sum"), ("home", "min")):
        shared[name] = shared.groupby("shingle", sort=False)[name].transform(agg_func)
    runs = shared.groupby(["row", *_RUN_COLUMNS]).size().reset_index(name="weight")
    results = nest(
        runs.row, len(bucket), {name: runs[name] for name in [*_RUN_COLUMNS, "weight"]}
    )
    return pa.table(
        {**{name: bucket[name] for name in ("block", "n_sent", "texts")}, **results}
    )


def _assemble_block_sets(threshold: Fraction, answers: pa.Table) -> pa.Table:
    # Tasks with identical texts produce the same block, so it may arrive in full more than once.
    text_indexes = answers.filter(pc.list_value_length(pc.field("texts")) > 0)["texts"]
    if len(answers) != answers["n_sent"][0].as_py() * len(text_indexes):
        raise RuntimeError("the documents changed between two attempts of a task")
    texts = pa.Table.from_struct_array(text_indexes[0].values)
    runs = unnest(answers, [*_RUN_COLUMNS, "weight"]).groupby(
        _RUN_COLUMNS
    ).weight.sum() // len(text_indexes)

    text_runs = unnest(texts, ["holders"]).merge(runs.reset_index(), on="holders")
    text_runs = text_runs.sort_values(["row", "frequency", "run"])
    weights = text_runs.groupby("row").weight
    remaining_weight = weights.transform("sum") - weights.cumsum() + text_runs.weight
    sizes = texts["size"].to_numpy()[text_runs.row]
    prefix = text_runs[
        remaining_weight * threshold.denominator >= sizes * threshold.numerator
    ]
    text_runs = text_runs[text_runs.row.isin(prefix.row)]
    return pa.table(
        {
            "key": texts["key"],
            "size": texts["size"],
            **nest(
                text_runs.row,
                len(texts),
                {n: text_runs[n] for n in ("frequency", "run", "weight")},
            ),
            **nest(prefix.row, len(texts), {"home": prefix.home}),
        }
    )
