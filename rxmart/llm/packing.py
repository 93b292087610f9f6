"""Bin-pack tokenised documents into fixed-length sequences, splitting only oversized documents.

`tokenize_and_split` tokenises documents into pieces, `pack_pieces` assigns the pieces to sequences,
and `assemble_sequences` concatenates their token ids.
"""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from rxmart.llm.batches import map_groups, map_texts, run_starts
from rxmart.llm.bin_search import best_fit_decreasing, improve_packing
from rxmart.llm.columns import unique_column_name, whole_text, with_fields
from rxmart.llm.vocabularies import (
    TOKEN_ID_DTYPE,
    TextEncoder,
    broadcast_vocabulary,
    to_tiktoken_ranks,
)
from rxmart.operators.lookups import get_shuffle_partitions
from rxmart.storage.scratch import materialize

_PIECES_SCHEMA = "array<struct<piece int, start long, length long, ids binary>>"
_PLACEMENTS_SCHEMA = "number long, sequence_id long, offset long"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: str = "byte_bpe_50k.json",
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it if it exceeds `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset), `length`, and `ids` as
    little-endian unsigned 32-bit integers. Only a document's first piece can be under `capacity`.

    A null or empty text yields one piece containing only `end_id`. Null ids and duplicate rows are
    processed like any other row, other columns are dropped, and empty input gives empty output.
    """
    definition = broadcast_vocabulary(docs.sparkSession, tokenizer)
    ranks = docs.sparkSession.sparkContext.broadcast(
        to_tiktoken_ranks(definition.value)
    )
    splitter = _DocumentSplitter(definition, ranks, capacity, end_id)
    # Use inline_outer to avoid Spark's empty-array check, which would tokenise a second time.
    return docs.select(
        "doc_id", inline_outer(map_texts(splitter.cut, _PIECES_SCHEMA, whole_text()))
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, pool_pieces: int = 8192
) -> DataFrame:
    """Add a `sequence_id` and a contiguous `offset` to rows with a `doc_id` and a `length`.

    A full piece forms its own sequence. The rest are hash-partitioned into pools of about
    `pool_pieces`; each pool is packed by best-fit decreasing and improved by swaps, using only
    lengths. A pool's last bin wastes half a sequence on average, regardless of corpus size.

    Sequence ids are not consecutive, and pools depend on the input partitioning. Pieces of equal
    length are processed in id order, nulls last, and duplicate rows are each packed. Raises
    ValueError if a length is null or outside 1 to `capacity`. Empty input gives empty output, and
    existing columns with the same names are overwritten.
    """
    row_id_col = unique_column_name(pieces, "number")
    placement_col = unique_column_name(pieces, "placed")
    # Materialize so that the generated row ids stay stable across recomputation.
    pieces = materialize(
        pieces.withColumn(row_id_col, monotonically_increasing_id()), "pieces"
    )
    length = col("length")
    is_valid = coalesce(length.between(1, capacity), lit(False))
    n_short, n_invalid = pieces.agg(
        count_if(length < capacity), count_if(~is_valid)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")

    short_pieces = pieces.filter(length < capacity)
    n_pools = n_short // pool_pieces + 1
    pool = pmod(xxhash64(row_id_col), n_pools).alias("pool")
    pooled = short_pieces.select(
        col(row_id_col).alias("number"), "doc_id", "length", pool
    )
    # Pools are small but CPU-intensive, so Spark must not coalesce these partitions.
    pools = pooled.repartition(get_shuffle_partitions(pieces), "pool").groupBy("pool")
    placements = map_groups(pools, _pack_pool, _PLACEMENTS_SCHEMA, capacity).select(
        col("number").alias(row_id_col),
        struct("sequence_id", "offset").alias(placement_col),
    )
    full_placement = struct(
        col(row_id_col).alias("sequence_id"), lit(0).cast("long").alias("offset")
    )
    full_pieces = pieces.filter(length == capacity).withColumn(
        placement_col, full_placement
    )
    packed = full_pieces.unionByName(short_pieces.join(placements, row_id_col))
    return with_fields(packed, col(placement_col)).drop(row_id_col, placement_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its `ids` and its pieces' `doc_ids` and `lengths`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


class _DocumentSplitter:
    def __init__(
        self, definition: Broadcast, ranks: Broadcast, capacity: int, end_id: int
    ):
        self._definition, self._ranks = definition, ranks
        self._capacity, self._end_id = capacity, end_id

    @cached_property
    def _encoder(self) -> TextEncoder:
        return TextEncoder(self._definition.value, self._ranks.value)

    def cut(self, texts: pa.Array) -> list[list[tuple]]:
        return [self._pieces(text) for text in texts.to_pylist()]

    def _pieces(self, text: str) -> list[tuple]:
        ids = np.append(self._encoder.encode(text), self._end_id).astype(TOKEN_ID_DTYPE)
        ends = range(len(ids), 0, -self._capacity)[::-1]
        return [
            (piece, start, end - start, ids[start:end].tobytes())
            for piece, (start, end) in enumerate(pairwise([0, *ends]))
        ]


def _pack_pool(capacity: int, pool: pa.Table) -> pa.Table:
    """Pack one pool into sequences, each identified by the row id of its first piece."""
    pool = pool.sort_by([("doc_id", "ascending"), ("number", "ascending")])
    lengths = pool["length"].to_numpy().astype(np.int64)
    bins = improve_packing(lengths, best_fit_decreasing(lengths, capacity), capacity)
    order = np.argsort(bins, kind="stable")
    row_ids = pool["number"].to_numpy()[order]
    lengths = lengths[order]
    bins = bins[order]
    offsets = np.cumsum(lengths) - lengths
    bin_starts = run_starts(bins)[bins]
    return pa.table(
        {
            "number": row_ids,
            "sequence_id": row_ids[bin_starts],
            "offset": offsets - offsets[bin_starts],
        }
    )
