"""Write a table's rows to a new folder and collect write statistics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from rxmart.operators.constraints import (
    conform_to_schema,
    enforce_primary_key,
    aggregate_by_primary_key,
)
from rxmart.operators.lookups import get_shuffle_partitions
from rxmart.storage.arrangement import TopNCutoff, RankedLayout
from rxmart.storage.figures import Metrics
from rxmart.storage.layout import ByIdRange, Table

PARTITION_COLUMN = "part"

# Rows aggregated on write produce one file per month and hash slice. The slice count scales with
# the shuffle partition count, so even a single-month load is spread across many tasks.
_MIN_SLICES = 4
_PARTITIONS_PER_SLICE = 8


class WriteResult(NamedTuple):
    """Observed metrics, each partition's min and max day, and top-N cutoffs for ranked tables."""

    figures: Metrics | None
    days: dict[str, list[str]]
    heads: list[TopNCutoff]


def write_files(
    df: DataFrame,
    table: Table,
    path: str,
    check_key: bool,
    aggregates: Sequence[Column] | None = None,
) -> WriteResult:
    """With `check_key`, a repeated or null key among the rows fails the write.

    With `merging`, rows that share a key become one by those aggregates, and a null key fails.
    """
    df, layout = conform_to_schema(df, table.schema), table.arrangement
    # Aggregated data is already distributed by key, so it is validated inline. Data with one row per
    # id would need a full shuffle for that, so its id column is read back and validated instead.
    is_id_partitioned = isinstance(table.partitioning, ByIdRange)
    partition_columns = (
        {PARTITION_COLUMN: table.partitioning.label()} if table.partitioning else {}
    )
    if aggregates is not None:
        df = _merge_by_month(df, table, aggregates).withColumns(partition_columns)
    else:
        if check_key and not is_id_partitioned:
            df = enforce_primary_key(df, table.keys, table.name)
        df = layout.distribute(
            df.withColumns(partition_columns), list(partition_columns)
        )
    write_fn = partial(
        layout.save, path=path, part=list(partition_columns), keys=table.keys
    )
    metrics = table.rules.observe(df, write_fn) if table.rules else write_fn(df)

    def read_back() -> DataFrame:
        return df.sparkSession.read.schema(table.ddl).parquet(path)

    needs_id_scan = is_id_partitioned and (check_key or table.notes_days)
    date_ranges = (
        _collect_partition_date_ranges(read_back(), table, check_key)
        if needs_id_scan
        else {}
    )
    cutoffs = layout.heads(read_back()) if isinstance(layout, RankedLayout) else []
    return WriteResult(metrics, date_ranges, cutoffs)


def _merge_by_month(
    df: DataFrame, table: Table, aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate by primary key and distribute rows to output files in a single shuffle."""
    num_slices = max(_MIN_SLICES, get_shuffle_partitions(df) // _PARTITIONS_PER_SLICE)
    shuffle_keys = {
        "_month": table.partitioning.month(),
        "_slice": pmod(xxhash64(*table.keys), num_slices),
    }
    shuffled_df = df.repartition(*shuffle_keys.values()).withColumns(shuffle_keys)
    return aggregate_by_primary_key(
        shuffled_df, [*shuffle_keys, *table.keys], aggregates, table.name
    ).drop(*shuffle_keys)


def _collect_partition_date_ranges(
    written_df: DataFrame, table: Table, check_key: bool
) -> dict[str, list[str]]:
    """Return each partition's min and max day, optionally validating the key in the same pass."""
    day = col("day") if table.notes_days else lit(None).cast("date").alias("day")
    written_df = written_df.select(*table.keys, day)
    if check_key:
        written_df = enforce_primary_key(written_df, table.keys, table.name)
    ranges_df = written_df.groupBy(table.partitioning.label()).agg(
        F.min("day"), F.max("day")
    )
    return {
        str(label): [str(min_day), str(max_day)]
        for label, min_day, max_day in ranges_df.collect()
        if min_day
    }
