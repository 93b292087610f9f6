"""Partition a corpus into shards of similar byte size using only built-in Spark functions.

Identical texts form a group that always stays in one shard. Groups are ordered by digest and
range-partitioned, with boundaries chosen to minimize the size of the largest shard.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    octet_length,
    pmod,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from rxmart.llm.columns import digest, unique_column_name, whole_text
from rxmart.storage.scratch import ScratchFolder, materialize

# Salt buckets per group for row numbering, so no single task sorts an entire skewed group.
_LANES = 256
# Running totals are computed within 16 ** 3 digest-prefix partitions (pages), then combined using
# a small table of page offsets.
_PAGE_DIGITS = 3


def text_size() -> Column:
    """Return the document size in UTF-8 bytes, plus one for the trailing separator."""
    return octet_length(whole_text()).cast("long") + 1


def assign_shards(
    docs: DataFrame, shards: int = 16, resolution: int = 1024
) -> DataFrame:
    """Add each document's `size`, zero-based `shard`, and contiguous zero-based `slot` in it.

    A group larger than the capacity the other shards need gets its own shard, and the rest stay
    balanced. With fewer groups than shards, the trailing shards are empty. Null and empty texts
    form one group. Rows with the same text and id get adjacent slots in arbitrary order; otherwise
    the result is independent of input partitioning. Null ids pass through, empty input gives empty
    output, and existing columns with the same names are overwritten.

    `resolution` limits the rows collected per shard in each pass of the boundary search.
    """
    if shards < 1 or resolution < 2:
        raise ValueError("there must be a shard, and a resolution of two or more")
    key_col = unique_column_name(docs, "cell")
    start_col = unique_column_name(docs, "before")
    text_digest = digest(whole_text()).alias("text")
    salt = pmod(xxhash64("doc_id"), _LANES).alias("lane")
    salted = docs.withColumns({"size": text_size(), key_col: struct(text_digest, salt)})
    with ScratchFolder(docs.sparkSession, "cells") as scratch:
        size_aggs = F.sum("size").alias("bytes"), count("*").alias("rows")
        cells = scratch.save(salted.groupBy(col(key_col).alias("cell")).agg(*size_aggs))
        offsets = materialize(_compute_cell_offsets(cells), "shards")
    bounds = _fill_empty_shards(
        offsets,
        _find_minimax_boundaries(offsets.select("end"), shards, resolution),
        shards,
    )

    shard = F.size(
        F.filter(_long_array_literal(bounds), lambda bound: bound < col("end"))
    )
    first_rows = dict(offsets.groupBy(shard.alias("shard")).agg(F.min("row")).collect())
    first_row = _long_array_literal([first_rows.get(i, 0) for i in range(shards)])[
        shard
    ]
    start = struct(shard.alias("shard"), (col("row") - first_row).alias("slot"))
    row_index = row_number().over(Window.partitionBy(key_col).orderBy("doc_id")) - 1
    return (
        salted.join(
            offsets.select(col("cell").alias(key_col), start.alias(start_col)), key_col
        )
        .withColumns(
            {"shard": col(start_col).shard, "slot": col(start_col).slot + row_index}
        )
        .drop(key_col, start_col)
    )


def write_shards(docs: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with rows in slot order when files are read by name.

    Nulls, duplicate rows and extra columns are written unchanged. Empty shards have no directory.
    """
    sorted_docs = docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _long_array_literal(values: list[int]) -> Column:
    return lit(values).cast("array<long>")


def _compute_cell_offsets(cells: DataFrame) -> DataFrame:
    """Return each (digest, salt) cell's first `row` index and its group's `end` byte offset."""
    cells = cells.withColumn("page", substring(F.hex("cell.text"), 1, _PAGE_DIGITS))
    prior_pages = Window.orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    page_offsets = cells.groupBy("page").agg(
        *(
            coalesce(F.sum(F.sum(unit)).over(prior_pages), lit(0)).alias(
                f"earlier_{unit}"
            )
            for unit in ("bytes", "rows")
        )
    )
    page_window = Window.partitionBy("page")
    group_end = F.sum("bytes").over(page_window.orderBy("cell.text"))
    cell_end = F.sum("rows").over(page_window.orderBy("cell.text", "cell.lane"))
    return cells.join(broadcast(page_offsets), "page").select(
        "cell",
        (col("earlier_bytes") + group_end).alias("end"),
        (col("earlier_rows") + cell_end - col("rows")).alias("row"),
    )


def _find_minimax_boundaries(
    offsets: DataFrame, shards: int, resolution: int
) -> list[int]:
    """Choose shard boundaries among the group `end` offsets to minimize the largest shard.

    There are too many offsets to collect, so the search tracks ranges by their first and last
    offset and assumes a boundary can fall anywhere in between. This relaxation gives a lower bound
    on the required capacity. Ranges that contain a boundary are subdivided until every boundary is
    on a known offset, at which point the lower bound is the true optimum.
    """
    low, high = offsets.agg(F.min("end"), F.max("end")).first()
    if high is None:
        return []
    ranges = {(low, high)}
    while True:
        lows, highs = zip(*sorted(ranges))
        capacity = bisect_left(
            range(high + 1),
            high,
            key=lambda size: _find_greedy_boundaries(lows, highs, size, shards)[-1],
        )
        bounds = _find_greedy_boundaries(lows, highs, capacity, shards)
        range_indices = (bisect_left(highs, bound) for bound in bounds)
        unresolved = {(lows[i], highs[i]) for i in range_indices if lows[i] < highs[i]}
        if not unresolved:
            return bounds
        ranges = ranges - unresolved | _split_ranges(offsets, unresolved, resolution)


def _fill_empty_shards(offsets: DataFrame, bounds: list[int], shards: int) -> list[int]:
    """Bisect the largest shards to fill any that greedy packing left empty (e.g. few groups)."""
    end = col("end")
    while 0 < len(bounds) < shards:
        low = array_max(
            F.filter(_long_array_literal([0, *bounds]), lambda bound: bound < end)
        )
        high = array_min(
            F.filter(_long_array_literal(bounds), lambda bound: bound > end)
        )
        interior = offsets.filter(~end.isin(bounds)).select(
            end, low.alias("low"), high.alias("high")
        )
        midpoint = min_by(end, struct(expr("abs(2 * end - low - high)"), end))
        splits = (
            interior.groupBy("low", "high")
            .agg(midpoint)
            .orderBy(expr("low - high"), "low")
        )
        if not (
            new_bounds := [bound for _, _, bound in splits.take(shards - len(bounds))]
        ):
            break
        bounds = sorted(bounds + new_bounds)
    return bounds


def _find_greedy_boundaries(
    lows: tuple, highs: tuple, capacity: int, shards: int
) -> list[int]:
    """Return boundaries that greedily fill each shard to `capacity`, with at least one group."""
    bounds, start = [], 0
    while len(bounds) < shards and start < highs[-1]:
        next_range = bisect_right(highs, start)
        min_end = lows[next_range] if lows[next_range] > start else highs[next_range]
        last_range = bisect_right(lows, start + capacity) - 1
        start = max(
            min_end, min(highs[last_range], start + capacity) if last_range >= 0 else 0
        )
        bounds.append(start)
    return bounds


def _split_ranges(
    offsets: DataFrame, ranges: set[tuple[int, int]], n_bins: int
) -> set[tuple[int, int]]:
    end = col("end")
    range_filters = [end.between(low, high) for low, high in ranges]
    bin_start = coalesce(
        *(
            when(in_range, end - (end - low) % ((high - low) // n_bins + 1))
            for in_range, (low, high) in zip(range_filters, ranges)
        )
    )
    bins = offsets.filter(reduce(lambda a, b: a | b, range_filters)).groupBy(bin_start)
    return {(low, high) for _, low, high in bins.agg(F.min(end), F.max(end)).collect()}
