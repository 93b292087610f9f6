"""Salted joins sized by exact key counts, and helpers to reduce shuffle size and file retention."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from rxmart.llm.columns import unique_column_name
from rxmart.operators.lookups import get_shuffle_partitions
from rxmart.storage.scratch import ScratchFolder

# Salts hash to arbitrary partitions, so each must be a small fraction of one to balance the load.
_SALTS_PER_PARTITION = 16
_MIN_ROWS_PER_SALT = 64
# Bloom filter size in 64-bit words, which limits the broadcast to a few tens of megabytes.
_FILTER_WORDS = 1 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[ScratchFolder]:
    """Yield a shared scratch folder for an operator's intermediate tables, deleted on exit.

    Saved tables survive executor loss, so their upstream shuffle files are cleaned up as soon as
    they are written instead of at the next JVM garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with ScratchFolder(spark, purpose) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def total(df: DataFrame, amount: str) -> int:
    return df.agg(F.sum(amount)).first()[0] or 0


def lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    output_col: str,
    spread: Column,
    how: str = "left",
) -> DataFrame:
    """Join the matching row of `lookup_df` onto `df` as the struct `output_col`, salting hot keys.

    The first column of `lookup_df` must be its unique join key, and `n_rows` the number of rows in
    `df` with that key. It is read several times, so it should be materialized.
    """
    join_keys = [unique_column_name(df, "key"), unique_column_name(df, "salt")]
    hot_keys = _compute_hot_key_salts(lookup_df)
    packed = lookup_df.select(
        lookup_df[0].alias(join_keys[0]),
        struct(*lookup_df.columns[1:]).alias(output_col),
    )
    salted = _assign_salts(
        df.withColumn(join_keys[0], key), hot_keys, *join_keys, spread
    )
    return salted.join(
        _replicate_per_salt(packed, hot_keys, *join_keys), join_keys, how
    ).drop(*join_keys)


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose `key` may be in `keys_df`, using a Bloom filter to avoid shuffling `df`.

    There are no false negatives. The filter has a fixed size, so the false positive rate rises
    once there are tens of millions of keys.
    """
    return split_by_bloom_filter(df, keys_df, key)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches (see `apply_bloom_filter`) and definite non-matches."""
    index_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "taken")
    word_index = pmod(xxhash64(key), _FILTER_WORDS).alias(index_col)
    mask = expr(" | ".join(f"shiftleft(1L, hash(`{key}`, {n}) & 63)" for n in range(3)))
    bloom_filter = broadcast(
        keys_df.groupBy(word_index).agg(bit_or(mask).alias(bits_col))
    )
    probed = df.select("*", word_index).join(bloom_filter, index_col, "left")
    might_contain = col(bits_col).bitwiseAND(mask) == mask
    candidates = probed.filter(might_contain)
    unmatched = probed.filter(isnull(bits_col) | ~might_contain)
    return candidates.drop(index_col, bits_col), unmatched.drop(index_col, bits_col)


def _compute_hot_key_salts(counts: DataFrame) -> DataFrame:
    """Return the keys that exceed half an average partition, with the number of salts for each.

    `counts` must have a unique key as its first column and that key's row count in `n_rows`. The
    result has fewer than twice as many rows as there are shuffle partitions, so it is safe to
    broadcast.
    """
    rows_per_partition = total(counts, "n_rows") / get_shuffle_partitions(counts)
    n_salts = ceil(
        col("n_rows")
        / max(rows_per_partition / _SALTS_PER_PARTITION, _MIN_ROWS_PER_SALT)
    )
    hot_keys = counts.filter((col("n_rows") > rows_per_partition / 2) & (n_salts > 1))
    return broadcast(hot_keys.select(counts[0], n_salts.alias("salts")))


def _assign_salts(
    df: DataFrame, hot_keys: DataFrame, key: str, salt_col: str, spread: Column
) -> DataFrame:
    """Salt each row by hashing `spread` and the partition ID, which helps distribute duplicates."""
    salt = pmod(xxhash64(spread, spark_partition_id()), coalesce(salt_col, lit(1)))
    return df.join(hot_keys.toDF(key, salt_col), key, "left").withColumn(salt_col, salt)


def _replicate_per_salt(
    df: DataFrame, hot_keys: DataFrame, key: str, salt_col: str
) -> DataFrame:
    """Replicate each row once per salt of its key."""
    all_salts = explode(sequence(lit(0), coalesce(salt_col, lit(1)) - 1))
    return df.join(hot_keys.toDF(key, salt_col), key, "left").withColumn(
        salt_col, all_salts
    )
