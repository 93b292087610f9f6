"""Deduplicate logged conversations by prefix and render them for training.

Chat services often log a snapshot of the full history at every turn. A rolling hash identifies
each prefix of each conversation, and a conversation is dropped if it is a prefix of a longer one.

Deduplication uses only digests, and a Bloom filter built from the result drops snapshot text at
scan time. The remaining text is shuffled once, for rendering. Only conversations too long for one
task need a second shuffle, to assign their turns to parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    collect_set,
    concat,
    count,
    floor,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    replace,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from rxmart.llm.columns import digest, let, whole_text
from rxmart.llm.shuffles import apply_bloom_filter, total, workspace
from rxmart.storage.scratch import ScratchFolder, materialize

# A prefix hash has two independent 64-bit halves, each a running XOR of (position, turn) hashes.
_HASH_HALVES = ("high", "low")
_PART_KEY = ["chat", "part"]
# Tie-breaker: many logs give a prompt and its response the same turn number. Other roles sort last.
_ROLE_ORDER = ["system", "user", "assistant"]
# If the ids of the long conversations exceed this size, all conversations are treated as long.
_MAX_BROADCAST_BYTES = 32 << 20
_BROADCAST_ROW_BYTES = 64


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a rendered turn: `opening`, role, `after_role`, text and `closing`.

    `markers` are the template's special tokens. Inside a role or text they are escaped with a
    space after their first character, so that content cannot inject a fake turn.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 4096,
    part_bytes: int = 16 << 20,
) -> DataFrame:
    """Deduplicate and render conversations from rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `part`, `n_turns`, `n_copies`, the rendered `text`, and `trained_spans`:
    the code point range of each trained turn's text and closing, for use as a loss mask. Prefixes
    of longer conversations are dropped. Among exact duplicates the smallest id is kept, and
    `n_copies` counts them.

    Each conversation is one row (part 0) unless it is too large for one task, in which case it is
    split into consecutive parts. A part has `part_turns` slots, and a turn uses one slot per
    `part_bytes / part_turns` bytes of text, rounded up. Turns are never split, so the last turn
    of a part may exceed the limit.

    Null text is treated as empty. Roles are trimmed and lowercased, and blank or null roles become
    the template's `missing_role`. Rows with a null id form one conversation. Turn numbers are used
    only for ordering: nulls sort first, and ties are ordered system, user, assistant, then by role
    and digest. Duplicate rows count once, other columns are ignored, and empty input produces an
    empty result.
    """
    if part_turns < 1 or part_bytes < 1:
        raise ValueError("a part must hold at least one turn and one byte")
    role = coalesce(
        nullif(lower(trim(whole_text("role"))), lit("")), lit(template.missing_role)
    )
    # Wrap the id in a struct to make it a null-safe join key.
    turns = turns.select(
        struct("conv_id").alias("chat"),
        struct("turn", role.alias("role"), whole_text().alias("text")).alias("said"),
    )
    slots = ceil(octet_length("said.text") / (part_bytes / part_turns))
    slots = least(greatest(slots, lit(1)), lit(part_turns))
    turns = turns.withColumns({"order": _turn_sort_key(F.col("said")), "room": slots})
    with workspace(turns.sparkSession, "chat-prefixes") as scratch:
        short_df, long_df = _split_by_length(turns, part_turns)
        short_df = short_df.withColumn("part", lit(0).cast("long"))
        positions = _with_positions(long_df.drop("said").distinct(), scratch)
        part = floor(F.col("filled") / part_turns).alias("part")
        positions = materialize(
            positions.select("chat", "order", "place", part), "long-chat-turns"
        )
        prefixes = scratch.save(
            _compute_prefix_hashes(short_df.drop("said", "room"), positions)
        )
        maximal_chats = _find_maximal_chats(prefixes).join(
            positions.select(_PART_KEY).distinct(), "chat", "left"
        )
        maximal_chats = materialize(maximal_chats.fillna({"part": 0}), "maximal-chats")

    short_df, long_df = (
        apply_bloom_filter(df.drop("room"), maximal_chats, "chat")
        for df in (short_df, long_df)
    )
    long_df = long_df.dropDuplicates(["chat", "order"]).join(
        positions.drop("place"), ["chat", "order"]
    )
    return _render_chats(short_df.unionByName(long_df), maximal_chats, template)


def _turn_sort_key(message: Column) -> Column:
    rank = -array_position(lit(_ROLE_ORDER[::-1]), message.role)
    return struct(
        message.turn.alias("turn"),
        rank.alias("rank"),
        message.role.alias("role"),
        digest(message.text).alias("digest"),
    )


def _split_by_length(turns: DataFrame, part_turns: int) -> tuple[DataFrame, DataFrame]:
    """Split turns into those of conversations known to fit in one part, and the rest."""
    sizes = turns.groupBy("chat").agg(F.sum("room").alias("room"))
    long_ids = materialize(
        sizes.filter(F.col("room") > part_turns).select("chat"), "long-chats"
    )
    row_bytes = octet_length(F.col("chat").cast("string")) + _BROADCAST_ROW_BYTES
    if total(long_ids.select(row_bytes.alias("size")), "size") > _MAX_BROADCAST_BYTES:
        return turns.filter(lit(False)), turns
    long_ids = broadcast(long_ids)
    return turns.join(long_ids, "chat", "left_anti"), turns.join(
        long_ids, "chat", "left_semi"
    )


def _with_positions(turns: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Add each turn's zero-based position (`place`) and slot offset (`filled`) in its conversation.

    Range partitioning spreads a very large conversation over many sorted partitions.
    """
    partitioned_df = turns.repartitionByRange("chat", "order")
    staged_df = scratch.save(partitioned_df.withColumn("slab", spark_partition_id()))
    increments = {"place": lit(1), "filled": F.col("room")}
    chat_window = Window.partitionBy("chat").orderBy("slab")
    partition_window = Window.partitionBy("chat", "slab").orderBy("order")
    offsets = staged_df.groupBy("chat", "slab").agg(
        *(
            (F.sum(F.sum(col)).over(chat_window) - F.sum(col)).alias(name)
            for name, col in increments.items()
        )
    )
    return staged_df.join(offsets, ["chat", "slab"]).withColumns(
        {
            name: F.col(name) + F.sum(col).over(partition_window) - col
            for name, col in increments.items()
        }
    )


def _with_hashes(turns: DataFrame) -> DataFrame:
    return turns.withColumns(
        {
            h: xxhash64(lit(h), "place", "order.role", "order.digest")
            for h in _HASH_HALVES
        }
    )


def _compute_part_offsets(positions: DataFrame) -> DataFrame:
    """Return each part's `start`, the hash of earlier parts and whether more follow (`goes_on`)."""
    chat_window = Window.partitionBy("chat").orderBy("part")
    hashes = (bit_xor(h).alias(h) for h in _HASH_HALVES)
    parts = (
        _with_hashes(positions)
        .groupBy(_PART_KEY)
        .agg(F.min("place").alias("start"), *hashes)
    )
    return parts.select(
        *_PART_KEY,
        "start",
        isnotnull(lead("part").over(chat_window)).alias("goes_on"),
        *(
            bit_xor(h).over(chat_window).bitwiseXOR(F.col(h)).alias(f"carried_{h}")
            for h in _HASH_HALVES
        ),
    )


def _compute_prefix_hashes(short_df: DataFrame, positions: DataFrame) -> DataFrame:
    """Hash the `prefix` ending at each turn, and flag complete conversations as `is_whole`."""
    part_window = Window.partitionBy(_PART_KEY).orderBy("order")
    position = F.col("start") + row_number().over(part_window) - 1
    rolling_hashes = (
        bit_xor(h).over(part_window).bitwiseXOR(F.col(f"carried_{h}"))
        for h in _HASH_HALVES
    )
    # Parts are bounded in size, so the deduplication, join and window can share this one shuffle.
    turns = (
        short_df.unionByName(positions.drop("place")).repartition(*_PART_KEY).distinct()
    )
    turns = turns.join(_compute_part_offsets(positions), _PART_KEY, "left").fillna(
        {"start": 0, "goes_on": False, **{f"carried_{h}": 0 for h in _HASH_HALVES}}
    )
    return _with_hashes(turns.withColumn("place", position)).select(
        "chat",
        array(*rolling_hashes).alias("prefix"),
        (~F.col("goes_on") & isnull(lead("place").over(part_window))).alias("is_whole"),
    )


def _find_maximal_chats(prefixes: DataFrame) -> DataFrame:
    """Return the distinct conversations that are not a prefix of a longer one.

    Both sides of the join are deduplicated by hash first, so a common prefix is not a hot key.
    """
    chats = (
        prefixes.filter("is_whole")
        .groupBy("prefix")
        .agg(
            struct(F.min("chat.conv_id").alias("conv_id")).alias("chat"),
            count("*").alias("n_copies"),
        )
    )
    proper_prefixes = prefixes.filter("not is_whole").select("prefix").distinct()
    return chats.join(proper_prefixes, "prefix", "left_anti").drop("prefix")


def _render_chats(
    turns: DataFrame, maximal_chats: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Render one row per part of each conversation in `maximal_chats`.

    Digests do not compress, so they are excluded from the shuffle and recomputed afterwards.
    """
    keyed_turns = transform(
        "said",
        lambda msg: struct(_turn_sort_key(msg).alias("order"), msg.text.alias("text")),
    )
    return (
        turns.groupBy(_PART_KEY)
        .agg(collect_set("said").alias("said"))
        .join(maximal_chats, _PART_KEY)
        .withColumn(
            "turns",
            transform(
                sort_array(keyed_turns), lambda turn: _render_turn(turn, template)
            ),
        )
        .select(
            "chat.conv_id",
            "part",
            size("turns").cast("long").alias("n_turns"),
            "n_copies",
            array_join("turns.rendered", "").alias("text"),
            _loss_spans(F.col("turns")).alias("trained_spans"),
        )
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    def escape(content: Column) -> Column:
        for marker in template.markers:
            content = replace(content, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return content

    role = turn.order.role
    return let(
        concat(lit(template.opening), escape(role), lit(template.after_role)),
        lambda header: struct(
            concat(header, escape(turn.text), lit(template.closing)).alias("rendered"),
            length(header).alias("header_chars"),
            role.isin(*template.trained_roles).alias("trained"),
        ),
    )


def _loss_spans(turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        end = acc.end + length(turn.rendered)
        span = struct((acc.end + turn.header_chars).alias("start"), end.alias("end"))
        spans = when(turn.trained, array_append(acc.spans, span)).otherwise(acc.spans)
        return struct(end.alias("end"), spans.alias("spans"))

    initial = struct(lit(0), array()).cast(
        "struct<end long, spans array<struct<start long, end long>>>"
    )
    return aggregate(turns, initial, add_turn).spans
