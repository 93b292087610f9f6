"""Operators for merging a batch of rows into a keyed table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from rxmart.functions.numbers import total


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python worker `createDataFrame` needs."""
    row_array = array(*(struct(*map(lit, row)).cast(f"struct<{ddl}>") for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(row_array.cast(f"array<struct<{ddl}>>"))
    )


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key. If there are none, return the distinct keys."""
    measures = [total(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*measures) if measures else df.distinct()


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert rows with new keys and update existing ones. Nulls in the batch overwrite values.

    No rows are deleted. Columns missing from the batch keep their values and are null in new rows.
    """
    keys = list(keys)
    unknown_columns = [name for name in batch.columns if name not in target.columns]
    if unknown_columns:
        raise ValueError(
            f"the batch has columns that the table lacks: {unknown_columns}"
        )
    if set(batch.columns) == set(target.columns):
        return (
            filter_new_rows(batch, target, keys)
            .unionByName(batch)
            .select(target.columns)
        )

    # Keep the batch on the right of both joins, so broadcasting a small one avoids a target shuffle.
    changes = batch.select(*keys, struct(*batch.columns).alias("_new"))
    updated = target.join(changes, keys, "left").withColumns(
        {
            name: when(isnull("_new"), col(name)).otherwise(col("_new")[name])
            for name in batch.columns
            if name not in keys
        }
    )
    inserted = filter_new_rows(target.join(batch, keys, "left_semi"), batch, keys)
    return union_by_name([updated.select(target.columns), inserted])


def filter_new_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return batch rows whose key is not in the target, or the whole batch if `keys` is empty."""
    if not keys:
        return batch
    return batch.join(target.select(*keys), list(keys), "left_anti")


def add_counts(target: DataFrame, deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add signed deltas to a table of counts, dropping keys whose counts are all zero."""
    summed = sum_by_key(target.unionByName(deltas), keys)
    abs_counts = [F.abs(name) for name in target.columns if name not in keys]
    return summed.filter(greatest(lit(0), *abs_counts) > 0)


def replace_groups(
    target: DataFrame, groups: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Replace the target's rows for the given groups. Groups with no replacements are deleted."""
    return target.join(groups, groups.columns, "left_anti").unionByName(replacements)
