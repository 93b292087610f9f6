"""Many-to-one joins that handle key skew and stay cheap when one side is small."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import chain, pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    create_map,
    desc,
    element_at,
    explode,
    grouping,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rxmart.functions.numbers import floor_div, in_any_range
from rxmart.operators.merge import filter_new_rows

# Maps each hot key to its fraction of the rows.
KeyFrequencies = Mapping[object, float]

SALT_COLUMN = "_salt"

# Ten million 64-bit keys make a broadcast hash table of a few hundred megabytes.
MAX_BROADCAST_KEYS = 10_000_000

# Hot keys are detected from a 1% sample, with a minimum count to rule out sampling noise.
# Keys beyond the 1,000 most frequent are left to adaptive query execution (AQE).
_SAMPLE_FRACTION = 0.01
_MIN_HITS = 50
MAX_HOT_KEYS = 1000

# Salts hash to arbitrary partitions, so balancing the load takes many salts per partition.
_SALTS_PER_PARTITION = 16
_MAX_RANGES = 32


def estimate_size_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's auto-broadcast threshold."""
    conf = table._jdf.sparkSession().sessionState().conf()
    return estimate_size_bytes(table) <= conf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(
    rows: DataFrame, key: str, partitions: int | None = None
) -> KeyFrequencies:
    """Find key values, including null, estimated to fill at least half a shuffle partition each."""
    sample_rollup = rows.select(key).sample(_SAMPLE_FRACTION, seed=0).rollup(key)
    counts = sample_rollup.agg(
        count("*").alias("hits"), grouping(key).alias("is_total")
    )
    top_counts = counts.orderBy(desc("is_total"), desc("hits")).take(1 + MAX_HOT_KEYS)
    if not top_counts:
        return {}
    sample_size = top_counts[0].hits
    threshold = max(
        sample_size / (partitions or get_shuffle_partitions(rows)) / 2, _MIN_HITS
    )
    return {
        row[key]: row.hits / sample_size
        for row in top_counts[1:]
        if row.hits >= threshold
    }


def allocate_salts(frequencies: KeyFrequencies, partitions: int) -> dict[object, int]:
    """Allocate salts by key frequency, so the total scales with partitions, not with key count."""
    return {
        key: ceil(share * partitions * _SALTS_PER_PARTITION)
        for key, share in frequencies.items()
    }


def salted_join(
    rows: DataFrame, table: DataFrame, frequencies: KeyFrequencies, how: str = "left"
) -> DataFrame:
    """Join `rows` to the lookup `table`. The first column of each side must be its id.

    Rows with a hot key are spread across partitions, and only their lookup rows are replicated.
    The choice of hot keys affects partitioning only, never the result.
    """
    key = table.columns[0]
    columns = [*rows.columns, *table.columns[1:]]
    join_keys = [key]
    if frequencies:
        salts = allocate_salts(frequencies, get_shuffle_partitions(rows))
        rows = deal_salts(rows, key, salts)
        table = copy_per_salt(table, key, salts)
        join_keys.append(SALT_COLUMN)
    return rows.join(table, join_keys, how).select(columns)


def skew_join(rows: DataFrame, *tables: DataFrame, how: str = "inner") -> DataFrame:
    """Like `salted_join`, but detects hot keys, needs no row id and accepts keys of any type.

    The first column of each table is its join key.
    """
    joined = rows
    for table in tables:
        join_keys = table.columns[:1]
        if not (fits_broadcast(rows) or fits_broadcast(table)):
            key_hash = xxhash64(*join_keys).alias("_key")
            salts = allocate_salts(
                hot_keys(rows.select(key_hash), "_key"), get_shuffle_partitions(rows)
            )
            rows_with_id = joined.select(xxhash64("*").alias("_id"), key_hash, "*")
            joined = deal_salts(rows_with_id, "_key", salts)
            table = copy_per_salt(table.select(key_hash, "*"), "_key", salts)
            join_keys = [*join_keys, SALT_COLUMN]
        joined = joined.join(table, join_keys, how).drop("_id", "_key", SALT_COLUMN)
    return joined


def deal_salts(rows: DataFrame, key: str, salts: Mapping[object, int]) -> DataFrame:
    """Assign each row one of its key's salts. Keys missing from `salts` get salt 0."""
    # Salt by id rather than at random, so a retried task sends each row to the same partition.
    return rows.withColumn(
        SALT_COLUMN, pmod(F.hash(rows.columns[0]), _salt_count(col(key), dict(salts)))
    )


def copy_per_salt(table: DataFrame, key: str, salts: Mapping[object, int]) -> DataFrame:
    """Replicate each row once per salt of its key."""
    max_salt = _salt_count(col(key), dict(salts)) - 1
    return table.withColumn(SALT_COLUMN, explode(sequence(lit(0), max_salt)))


def _salt_count(key: Column, counts: dict[object, int]) -> Column:
    num_salts = when(isnull(key), counts.pop(None, 1))
    if counts:
        # Spark map lookups are linear scans, so only look up keys known to be in the map.
        count_map = create_map(*map(lit, chain.from_iterable(counts.items())))
        num_salts = num_salts.when(key.isin(*counts), element_at(count_map, key))
    return num_salts.otherwise(1)


def join_chain(
    tables: Sequence[DataFrame],
    hot_key_cache: dict[str, KeyFrequencies],
    how: str = "left",
) -> DataFrame:
    """Join tables along a foreign key chain, salting the hot keys of every shuffle join.

    AQE alone would miss many hot keys: it measures compressed bytes, and narrow rows that share
    a key compress to almost nothing. A key is hot if it is frequent in the referencing table, or
    if a hot row of that table references it. Sampling is skipped when the first table, or all
    the remaining tables, are small enough to broadcast. `hot_key_cache` is updated with the hot
    values of each key column, for reuse by other chains over the same tables.
    """
    num_shuffle_joins = len(tables) - 1
    while num_shuffle_joins and fits_broadcast(tables[num_shuffle_joins]):
        num_shuffle_joins -= 1
    if num_shuffle_joins and fits_broadcast(tables[0]):
        num_shuffle_joins = 0

    joined, frequencies = tables[0], {}
    for step, (child, parent) in enumerate(pairwise(tables)):
        key = parent.columns[0]
        if step < num_shuffle_joins and key not in hot_key_cache:
            hot_key_cache[key] = (
                propagate_hot_keys(child, frequencies, key)
                if step
                else hot_keys(child, key)
            )
        frequencies = hot_key_cache[key] if step < num_shuffle_joins else {}
        joined = salted_join(joined, parent, frequencies, how)
    return joined


def propagate_hot_keys(
    table: DataFrame, frequencies: KeyFrequencies, key: str
) -> KeyFrequencies:
    """Estimate the hot values of `key` after joining to `table` on ids with these `frequencies`."""
    propagated = Counter(hot_keys(table, key))
    if hot_ids := [value for value in frequencies if value is not None]:
        for row_id, value in (
            table.filter(table[0].isin(hot_ids)).select(table[0], key).collect()
        ):
            propagated[value] += frequencies[row_id]
    # Rows left unmatched by the previous join have a null key. Null matches nothing, so it can
    # take the full salt allocation at no cost.
    return {**propagated, None: 1}


def upsert_rows(
    table: DataFrame, batch: DataFrame, key: str, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Upsert whole rows, without shuffling the table unless the batch exceeds `max_keys` rows.

    Without a broadcast hint, Spark would start shuffling the table before it knew the batch size.
    """
    batch_keys = batch.select(key)
    if (
        not (fits_broadcast(table) or fits_broadcast(batch_keys))
        and batch_keys.count() <= max_keys
    ):
        batch_keys = broadcast(batch_keys)
    return (
        filter_new_rows(batch_keys, table, [key])
        .unionByName(batch)
        .select(table.columns)
    )


def narrow_to_batch(
    table: DataFrame, batch: DataFrame, key: str, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Drop rows of `table` that cannot match the batch, ahead of a join on `key`.

    Batch statistics are computed eagerly. Its key ranges are always pushed down to the scan, so
    an old outlier key does not force a read of everything in between. If there are at most
    `max_keys` keys, they are also broadcast as an exact filter; otherwise the join does the rest.
    """
    min_key, max_key, key_count = batch.agg(F.min(key), F.max(key), count(key)).first()
    if key_count == 0:
        return table.filter(lit(False))
    ranges = [(min_key, max_key)]
    if not fits_broadcast(table):
        bucket_width = (max_key - min_key) // _MAX_RANGES + 1
        bucket = floor_div(col(key), bucket_width)
        bucket_bounds = (
            batch.filter(isnotnull(key)).groupBy(bucket).agg(F.min(key), F.max(key))
        )
        ranges = _merge_nearby_ranges(
            sorted(row[1:] for row in bucket_bounds.collect()), bucket_width // 4
        )
    in_range = table.filter(in_any_range(col(key), ranges))
    if key_count > max_keys:
        return in_range
    return in_range.join(broadcast(batch.select(key)), key, "left_semi").select(
        table.columns
    )


def _merge_nearby_ranges(
    ranges: list[tuple[int, int]], max_gap: int
) -> list[tuple[int, int]]:
    """Merge sorted ranges at most `max_gap` apart, since each range adds a per-row predicate."""
    merged = ranges[:1]
    for low, high in ranges[1:]:
        if low - merged[-1][1] <= max_gap:
            low = merged.pop()[0]
        merged.append((low, high))
    return merged
