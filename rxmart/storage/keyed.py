"""Upserts and appends by key. Only the partitions affected by a batch are rewritten."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rxmart.operators.constraints import enforce_primary_key
from rxmart.operators.merge import sum_by_key, filter_new_rows, upsert
from rxmart.operators.ranking import min_row_per_group
from rxmart.storage.layout import Table
from rxmart.storage.scratch import ScratchFolder, materialize
from rxmart.storage.store import Store, TableVersion


def upsert_into(
    store: Store,
    table: Table,
    batch: DataFrame,
    marks: Mapping[str, object] | None = None,
) -> None:
    """Upsert the batch by primary key, preserving columns that are missing from it.

    A batch with a duplicate or null key is rejected. The operation is idempotent.
    """
    if not table.keys:
        raise ValueError(f"{table.name} has no key to upsert by")
    version = store.open(table)
    if not version.partitions():
        version.stage(batch, (), marks, check_key=True).publish()
        return
    with ScratchFolder(store.spark, "upsert") as scratch:
        _merge(
            version,
            scratch.save(enforce_primary_key(batch, table.keys, table.name)),
            marks,
        )


def _merge(
    version: TableVersion,
    updates_df: DataFrame,
    marks: Mapping[str, object] | None = None,
) -> None:
    affected_partitions = version.partitions_of(updates_df)
    merged_df = upsert(
        version.read(affected_partitions), updates_df, version.table.keys
    )
    version.stage(merged_df, affected_partitions, marks).publish()


def append_new_keys(
    store: Store, table: Table, incoming_df: DataFrame, first_by: Sequence[str] = ()
) -> None:
    """Append rows whose key is not yet in the table, without modifying existing files.

    Incoming rows are deduplicated by key, keeping the row with the lowest `first_by` values. If
    the table has no key, every row is appended.
    """
    version = store.open(table)
    if table.keys:
        existing_df = version.read(version.partitions_of(incoming_df))
        if set(incoming_df.columns) == set(table.keys):
            incoming_df = incoming_df.distinct()
        else:
            incoming_df = min_row_per_group(
                incoming_df, table.keys, first_by or incoming_df.columns
            )
        incoming_df = filter_new_rows(existing_df, incoming_df, table.keys)
    version.stage_append(incoming_df).publish()


def merge_partials(store: Store, table: Table, partials_df: DataFrame) -> DataFrame:
    """Sum per-batch partial aggregates by key, then upsert and return the totals.

    Summing first gives complete totals for keys that span batches. Totals overwrite the stored
    values instead of incrementing them, so reruns are idempotent. They are materialized in a
    folder unique to this run, so leftovers from earlier runs are never counted. If the table has
    only key columns, rows are deduplicated across batches.
    """
    totals_df = materialize(
        sum_by_key(partials_df.select(table.columns), table.keys), "totals"
    )
    _merge(store.open(table), totals_df)
    return totals_df
