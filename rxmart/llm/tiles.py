"""Partition the candidate pairs of a Jaccard similarity join into bounded tasks.

Each shape (compressed shingle set) is assigned to one block per blocking key in its prefix, and
two similar shapes always share a block. Large blocks are split into parts. A *tile* pairs parts
`low` and `high` of block `at`, so its size is bounded.

Counting edges requires `build_all_pairs_tiles`. Clustering needs far fewer tiles:
`build_sample_tiles` connects most of a near-duplicate cluster in linear time, and
`build_remaining_tiles` then covers every pair that could still merge two clusters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from rxmart.llm.shuffles import lookup
from rxmart.storage.scratch import ScratchFolder

# A shape with more runs than this counts as several shapes when sizing parts.
_RUNS_PER_SHAPE = 512
# Sample parts are this many times smaller than full ones, since a few edges per shape suffice.
_SAMPLE_PART_DIVISOR = 16
_SAMPLING_ROUNDS = 2
# Split shapes outside a block's largest cluster into at least this many parts, for parallelism.
_OUTER_PARTS = 4


def build_all_pairs_tiles(
    shapes: DataFrame, shapes_per_part: int, scratch: ScratchFolder
) -> DataFrame:
    """Build tiles that compare every pair of shapes within a block exactly once."""
    block_rows = _explode_blocking_keys(shapes)
    block_stats = scratch.save(
        block_rows.groupBy("at")
        .agg(*_block_size_aggregates())
        .filter(col("n_rows") > 1)
    )
    n_parts = ceil(col("crowd.load") / shapes_per_part)
    return _replicate_to_tiles(
        _join_block_stats(block_rows, block_stats),
        _hash_to_part(n_parts),
        _index_range(n_parts),
    )


def build_sample_tiles(
    shapes: DataFrame, shapes_per_part: int, scratch: ScratchFolder
) -> DataFrame:
    """Build tiles of one small part each. A block that fits in one part is fully compared here.

    Larger blocks are hash-partitioned twice, so that the parts of one round connect those of the
    other. The block's most representative shape is replicated to every part, because
    near-duplicates that do not match each other may all match their original.
    """
    weighted_freqs = zip_with(
        "weight", "frequency", lambda weight, freq: weight * freq.cast("double")
    )
    mean_freq = aggregate(weighted_freqs, lit(0.0), lambda acc, x: acc + x) / col(
        "size"
    )
    block_rows = _explode_blocking_keys(shapes.withColumn("typical", mean_freq))
    hub = F.max(struct("typical", "shape")).shape.alias("hub")
    block_stats = scratch.save(
        block_rows.groupBy("at")
        .agg(*_block_size_aggregates(), hub)
        .filter(col("n_rows") > 1)
    )

    n_parts = ceil(col("crowd.load") / _sample_part_size(shapes_per_part))
    part_ids = (
        when(n_parts == 1, _index_range(n_parts))
        .when(
            col("shape") == col("crowd.hub"), _index_range(n_parts * _SAMPLING_ROUNDS)
        )
        .otherwise(
            array(
                *(
                    seed * n_parts + _hash_to_part(n_parts, seed)
                    for seed in range(_SAMPLING_ROUNDS)
                )
            )
        )
    )
    assigned = _join_block_stats(block_rows, block_stats).withColumn(
        "seat", explode(part_ids)
    )
    return _replicate_to_tiles(assigned, col("seat"), array("seat"))


def build_remaining_tiles(
    shapes: DataFrame, shapes_per_part: int, scratch: ScratchFolder
) -> DataFrame | None:
    """Build tiles for the pairs left unresolved by sampling, or return None if there are none.

    `name` is each shape's current cluster. In each large block, shapes outside the largest cluster
    are compared with each other and with all of its members. Pairs within that cluster are
    skipped, as are blocks with a single cluster.
    """
    block_rows = _explode_blocking_keys(shapes)
    sample_size = _sample_part_size(shapes_per_part)
    block_stats = scratch.save(
        block_rows.groupBy("at", "name")
        .agg(*_block_size_aggregates())
        .groupBy("at")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("load").alias("load"),
            F.max(struct("load", "name")).alias("largest"),
        )
        .filter((col("load") > sample_size) & (col("load") > col("largest.load")))
    )
    if block_stats.isEmpty():
        return None

    largest = col("crowd.largest")
    outer_load = col("crowd.load") - largest.load
    part_size = least(
        greatest(ceil(outer_load / _OUTER_PARTS), lit(sample_size)),
        lit(shapes_per_part),
    )
    outer_parts = ceil(outer_load / part_size)
    inner_parts = ceil(largest.load / part_size)
    in_largest = col("name") == largest["name"]
    return _replicate_to_tiles(
        _join_block_stats(block_rows, block_stats),
        when(in_largest, outer_parts + _hash_to_part(inner_parts)).otherwise(
            _hash_to_part(outer_parts)
        ),
        _index_range(
            when(in_largest, outer_parts).otherwise(outer_parts + inner_parts)
        ),
    )


def _sample_part_size(shapes_per_part: int) -> int:
    return max(shapes_per_part // _SAMPLE_PART_DIVISOR, 1)


def _explode_blocking_keys(shapes: DataFrame) -> DataFrame:
    return shapes.withColumn("at", explode(array_distinct("home")))


def _block_size_aggregates() -> tuple[Column, Column]:
    shape_load = ceil(size("run") / _RUNS_PER_SHAPE)
    return F.count("*").alias("n_rows"), F.sum(shape_load).alias("load")


def _join_block_stats(block_rows: DataFrame, block_stats: DataFrame) -> DataFrame:
    return lookup(
        block_rows, col("at"), block_stats, "crowd", spread=col("shape"), how="inner"
    )


def _hash_to_part(n_parts: Column, seed: int = 0) -> Column:
    return pmod(xxhash64(lit(seed), "at", "shape"), n_parts)


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _replicate_to_tiles(
    block_rows: DataFrame, part: Column, other_parts: Column
) -> DataFrame:
    """Replicate each row once for every part that its own part must be compared with."""
    return (
        block_rows.withColumn("part", part)
        .withColumn("other", explode(other_parts))
        .select(
            "at",
            least("part", "other").alias("low"),
            greatest("part", "other").alias("high"),
            *("part", "name", "n_docs", "size", "frequency", "run", "weight"),
            F.filter("run", lambda _, i: get("home", i) == col("at")).alias("opening"),
        )
    )
