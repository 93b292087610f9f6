"""Apply a batch of corrections to the mart, rebuilding only the affected months."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from rxmart import tables
from rxmart.jobs.refresh import load_in_stages
from rxmart.jobs.run_log import recorded_run
from rxmart.plans import LiveMart, deltas
from rxmart.sources import Source
from rxmart.sources.corrections import Corrections
from rxmart.storage import Store, Table
from rxmart.storage.scratch import ScratchFolder


def trace_corrections(
    source: Source, corrections: Corrections, scratch: ScratchFolder
) -> DataFrame:
    """Count the affected `documents` per `month` and corrected `input`.

    Corrections that change no value used by the fact tables are ignored. A correction that moves a
    prescription line or specialty entry affects both its old and new parent records.
    """
    changed_keys = deltas.corrected_keys(source, corrections)
    return deltas.trace(source.upserting(**corrections), changed_keys, scratch)


def apply_corrections(
    source: Source,
    store: Store,
    corrections: Corrections,
    today: date | None = None,
    target_tables: Collection[Table] = tables.REFRESHED_TABLES,
) -> dict[Table, set[str]]:
    """Update a mart built from `source` to match a full refresh of the corrected source.

    For a subsequent batch, pass `source.upserting(**earlier)`. Months are rebuilt rather than
    adjusted, so the job is idempotent and safe to retry. Returns the rebuilt months per fact table.
    """
    with recorded_run(store, f"applied corrections to {len(target_tables)} tables"):
        with ScratchFolder(store.spark, "corrections") as scratch:
            impact_df = trace_corrections(source, corrections, scratch)
            affected_months = deltas.months_per_fact(
                impact_df, [table for table in target_tables if table.partitioning]
            )
        load_in_stages(
            LiveMart(source.upserting(**corrections), today),
            store,
            target_tables,
            affected_months,
        )
    return affected_months
