"""Exact id sets stored as bitmaps, merged with bitwise OR and counted without being expanded.

A set is stored as rows of 64-bit words (`bits`), so Spark merges sets with code-generated hash
aggregation and no task has to hold an entire set. Raw ids are sparse and would set only one bit per
word. Each id is therefore assigned a stable bit position (`seat`), numbered from 0 within a segment
(`home`) based on the owner it first appeared with. This keeps most bitmaps dense, while sets from
different owners still merge exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    expr,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from rxmart.functions.numbers import zero_if_null
from rxmart.operators.lookups import (
    SALT_COLUMN,
    deal_salts,
    fits_broadcast,
    hot_keys,
    join_chain,
    allocate_salts,
    get_shuffle_partitions,
)

# Columns identifying which 64 bit positions a row's `bits` represent.
WORD_KEYS = ("home", "word_no")


def assign_bit_positions(id_mapping: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Return id, `home` and `seat` for new ids, continuing after the positions in `id_mapping`.

    `new_ids` must contain distinct (id, `owner`) rows. An owner with too many new ids for one task
    is salted across several segments.
    """
    id_col = new_ids.columns[0]
    hot_owners = {} if fits_broadcast(new_ids) else hot_keys(new_ids, "owner")
    salted = deal_salts(
        new_ids, "owner", allocate_salts(hot_owners, get_shuffle_partitions(new_ids))
    )
    segment = when(col(SALT_COLUMN) == 0, col("owner")).otherwise(
        xxhash64("owner", SALT_COLUMN)
    )
    next_positions = id_mapping.groupBy("home").agg((F.max("seat") + 1).alias("free"))
    position = (
        zero_if_null("free")
        + row_number().over(Window.partitionBy("home").orderBy(id_col))
        - 1
    )
    segmented = salted.select(id_col, segment.alias("home")).join(
        next_positions, "home", "left"
    )
    return segmented.select(id_col, "home", position.alias("seat"))


def encode_mapped_ids(df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replace each row's id (the first column of `id_mapping`) with a word that has one bit set."""
    return _words(join_chain([df, id_mapping], {}, "inner").drop(id_mapping.columns[0]))


def encode_raw_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Encode ids like `encode_mapped_ids`, but use each id as its own bit position.

    Bitmaps from the two encodings must not be merged.
    """
    return _words(df.withColumn("home", lit(0)).withColumnRenamed(id_col, "seat"))


def _words(positions: DataFrame) -> DataFrame:
    # The shift preserves the sign and the mask drops it, so negative positions get separate words.
    bit = expr("shiftleft(1L, CAST(seat & 63 AS int))")
    return positions.withColumns({"word_no": shiftright("seat", 6), "bits": bit}).drop(
        "seat"
    )


def union_bits() -> Column:
    return bit_or("bits").alias("bits")


def bitmap_cardinality(bits: Column | str = "bits") -> Column:
    """Return an aggregate expression that counts the set bits in already merged bitmap words."""
    return F.sum(bit_count(bits))


def merge_bitmaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union all bitmaps that share the same keys."""
    return bitmaps.groupBy(*keys, *WORD_KEYS).agg(union_bits())


def count_members(
    bitmaps: DataFrame, output_col: str, *levels: Sequence[str]
) -> DataFrame:
    """Count distinct members for each grouping set in `levels`. Keys outside a set are null."""
    keys = list(dict.fromkeys(key for level in levels for key in level))
    if len(levels) == 1:
        merged = merge_bitmaps(bitmaps, keys)
    else:
        grouped = bitmaps.groupingSets(
            [[*level, *WORD_KEYS] for level in levels], *keys, *WORD_KEYS
        )
        merged = grouped.agg(union_bits())
    return merged.groupBy(keys).agg(bitmap_cardinality().alias(output_col))


def with_first_seen(
    bitmaps: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Merge bitmaps by keys and period, adding `first_seen`: bits not set in any earlier period."""
    window = Window.partitionBy(*keys, *WORD_KEYS).orderBy(period_col)
    prior_bits = bit_or("bits").over(window.rowsBetween(Window.unboundedPreceding, -1))
    first_seen = col("bits").bitwiseAND(bitwise_not(zero_if_null(prior_bits)))
    return merge_bitmaps(bitmaps, [*keys, period_col]).withColumn(
        "first_seen", first_seen
    )
