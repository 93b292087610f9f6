"""Apply a batch of corrections to the stored counts exactly once, without rebuilding any month."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql.functions import col, raise_error, when

from rxmart.jobs.fingerprints import BUILT_FROM
from rxmart.jobs.run_log import recorded_run
from rxmart.operators.merge import add_counts
from rxmart.plans.adjustments import ADDITIVE_TABLES, Adjustments, get_measure_columns
from rxmart.sources import Source
from rxmart.sources.corrections import Corrections
from rxmart.storage import Store, Table
from rxmart.storage.scratch import ScratchFolder
from rxmart.storage.store import StagedVersion, TableVersion
from rxmart.storage.together import publish_in_order

# Metadata key listing the batches applied to a table since its last full rebuild.
ADDED_BATCHES = "added_batches"


def adjust_counts(
    source: Source,
    store: Store,
    corrections: Corrections,
    batch: str,
    target_tables: Collection[Table] = ADDITIVE_TABLES,
) -> list[Table]:
    """Apply deltas to additive tables built from `source` so they match the corrected source.

    The `batch` name is committed with each table, and tables that already have it are skipped, so
    an interrupted run is safe to retry. For a subsequent batch, pass `source.upserting(**earlier)`.
    A negative resulting count means the table was not built from `source`, and fails that table's
    write. Returns the tables updated by this run.

    Other tables remain stale until `apply_corrections` rebuilds their months. An adjusted fact no
    longer matches the source checksums, so the next incremental refresh falls back to a full one.
    """
    measure_columns = {table: get_measure_columns(table) for table in target_tables}
    versions = [store.published(table) for table in target_tables]
    pending = [
        version
        for version in versions
        if batch not in version.marks.get(ADDED_BATCHES, ())
    ]
    if pending:
        with (
            recorded_run(store, f"added batch {batch} to {len(pending)} tables"),
            ScratchFolder(store.spark, "adjustments") as scratch,
        ):
            stage = partial(
                _stage_adjustments,
                Adjustments(source, corrections, scratch),
                batch,
                scratch,
            )
            publish_in_order(
                store.spark,
                [
                    partial(stage, version, measure_columns[version.table])
                    for version in pending
                ],
            )
    return [version.table for version in pending]


def _stage_adjustments(
    adjustments: Adjustments,
    batch: str,
    scratch: ScratchFolder,
    version: TableVersion,
    counts: list[str],
) -> StagedVersion:
    table = version.table
    metadata = {
        ADDED_BATCHES: [*version.marks.get(ADDED_BATCHES, ()), batch],
        BUILT_FROM: None,
    }
    deltas = scratch.save(adjustments.of(table))
    if deltas.isEmpty():
        return version.stage(None, (), metadata)
    affected_partitions = version.partitions_of(deltas)
    negative_count_error = raise_error(
        f"{table.name} holds less than the corrections take from it"
    )
    validated_counts = {
        name: when(col(name) < 0, negative_count_error).otherwise(col(name))
        for name in counts
    }
    adjusted_df = add_counts(
        version.read(affected_partitions), deltas, table.keys
    ).withColumns(validated_counts)
    return version.stage(adjusted_df, affected_partitions, metadata)
