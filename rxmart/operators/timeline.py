"""Exact sessionization and rolling windows over event times, robust to heavy key skew.

Events have the columns `key`, `time` (a long, in any unit) and `item`. A window partitioned only
by key would put all of a key's events in one task. Instead, time is bucketed into cells, events
are pre-aggregated, and each window partition covers one key and one time range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lag,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
)

from rxmart.functions.numbers import floor_div, zero_if_null

CELLS_PER_BLOCK = 10_000
WINDOWS_PER_BLOCK = 10


def _with_session_start(
    spans: DataFrame, partition_by: list[Column | str], gap: int
) -> DataFrame:
    """Add `run`, the session start time. Consecutive spans at most `gap` apart share a session."""
    window = Window.partitionBy(*partition_by).orderBy("first")
    continues_session = col("first") - lag("last").over(window) <= gap
    marked = spans.withColumn(
        "run", when(continues_session, None).otherwise(col("first"))
    )
    return marked.withColumn("run", F.max("run").over(window))


def _span_aggregates() -> list[Column]:
    return [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("size").alias("size"),
    ]


def runs(
    events: DataFrame, gap: int, min_size: int, cells_per_block: int = CELLS_PER_BLOCK
) -> DataFrame:
    """Find sessions of at least `min_size` events, with consecutive events at most `gap` apart.

    Returns one row per session and `cell` (time bucket of width `gap`), with the session start as
    `run`. All events in a cell share a session, so they can be joined to it on key and `time_cell`.

    Cells are sessionized within blocks. Only partial sessions at a block boundary, at most two per
    block, are merged across blocks, so window sizes are bounded by time range, not event count.
    """
    cell = col("cell")
    cells = events.groupBy("key", time_cell(gap)).agg(
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        count("*").alias("size"),
    )
    blocks = cells.withColumn("block", floor_div(cell, cells_per_block))
    at_edge = pmod(cell, cells_per_block).isin(0, cells_per_block - 1)
    partial_sessions = (
        _with_session_start(blocks, ["key", "block"], gap)
        .groupBy("key", "block", "run")
        .agg(*_span_aggregates(), F.max(at_edge).alias("at_edge"))
        .filter(col("at_edge") | (col("size") >= min_size))
        .withColumn("alone", when(~col("at_edge"), col("first")))
    )
    session_size = F.sum("size").over(Window.partitionBy("key", "alone", "run"))
    covered_cells = sequence(floor_div(col("first"), gap), floor_div(col("last"), gap))
    return (
        _with_session_start(partial_sessions, ["key", "alone"], gap)
        .withColumn("size", session_size)
        .filter(col("size") >= min_size)
        .select("key", "run", explode(covered_cells).alias("cell"))
    )


def time_cell(width: int) -> Column:
    return floor_div(col("time"), width).alias("cell")


def max_rolling_count(events: DataFrame, width: int) -> DataFrame:
    """Return each key's `peak` event count in any window (t - width, t], and the earliest such t.

    Each time block includes the tail of the previous one, so it can be processed independently.
    Window counts are differences of two running sums, which keeps the cost linear in dense bursts.
    """
    time = col("time")
    block_width = width * WINDOWS_PER_BLOCK
    counts_by_time = events.groupBy("key", "time").count()
    blocks = sequence(
        floor_div(time, block_width), floor_div(time + width, block_width)
    )
    window = Window.partitionBy("key", "block").orderBy("time")

    def cumulative_count(offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return zero_if_null(F.sum("count").over(frame))

    rolling_counts = counts_by_time.withColumn("block", explode(blocks)).withColumn(
        "level", cumulative_count(0) - cumulative_count(-width)
    )
    return rolling_counts.groupBy("key").agg(
        F.max("level").alias("peak"),
        max_by("time", struct("level", -time)).alias("time"),
    )


def max_rolling_distinct(events: DataFrame, width: int) -> DataFrame:
    """Return each key's `peak` count of distinct non-null items in any window (t - width, t].

    Time is bucketed into cells one window wide. An event's item enters the window at some offset
    in its own cell and leaves at the same offset in the next. Within a cell, an item is therefore
    present before its last exit and from its first entry onward, so two aggregates per item are
    sufficient. A running sum over the cell's offsets then gives the distinct count at any time.
    """
    cell = time_cell(width)
    offset = pmod("time", width)
    null_offset = lit(None).cast("long")
    boundaries = array(
        struct(cell, offset.alias("enter"), null_offset.alias("leave")),
        struct(
            (cell + 1).alias("cell"), null_offset.alias("enter"), offset.alias("leave")
        ),
    )
    item_bounds = (
        events.filter(isnotnull("item"))
        .select("key", "item", inline(boundaries))
        .groupBy("key", "item", "cell")
        .agg(F.min("enter").alias("enter"), F.max("leave").alias("leave"))
    )

    def make_transition(cell_offset: Column, entering: int) -> Column:
        return struct(cell_offset.alias("offset"), lit(entering).alias("entering"))

    enter, leave = col("enter"), col("leave")
    enter_at_start = array(make_transition(lit(0).cast("long"), 1))
    transitions = when(leave >= enter, enter_at_start).otherwise(
        array(make_transition(enter, 1), make_transition(leave, 0))
    )
    transition_counts = (
        item_bounds.select("key", "cell", inline(transitions))
        .filter(isnotnull("offset"))
        .groupBy("key", "cell", "offset")
        .agg(
            F.sum("entering").alias("entered"), F.sum(1 - col("entering")).alias("left")
        )
    )
    net_change = F.sum(col("entered") - col("left")).over(
        Window.partitionBy("key", "cell").orderBy("offset")
    )
    return (
        transition_counts.withColumn("gain", net_change)
        .groupBy("key", "cell")
        .agg((F.sum("left") + F.max("gain")).alias("level"))
        .groupBy("key")
        .agg(F.max("level").alias("peak"))
    )
