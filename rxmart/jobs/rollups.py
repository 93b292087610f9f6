"""Incrementally maintain all-time rollups of fact tables, reading only the months that changed.

Each rollup checkpoints the fact directories it has aggregated. Published files are immutable, so
an overwritten month's previous version is still readable: its old rows are subtracted and its new
rows added. Totals and checkpoint are published atomically, so repeated or interrupted runs never
double-count.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rxmart import tables
from rxmart.mart import SUMMARISED_FOLDERS, find_stale_months
from rxmart.operators.day_sets import as_day_sets
from rxmart.operators.merge import add_counts, sum_by_key
from rxmart.storage import Store, Table
from rxmart.storage.figures import ROWS
from rxmart.storage.store import StagedVersion, TableVersion
from rxmart.storage.together import publish_in_order

log = logging.getLogger(__name__)

# Metadata keys: the rollup version the checkpoint applies to, and the fact row count it covers.
_SUMMED_AT = "summed_at"
_SUMMED_ROWS = "summed_rows"


def roll_up(
    store: Store, target_tables: Collection[Table] = tables.ROLLUPS
) -> list[Table]:
    """Sync rollups with their facts, whichever job wrote them, and return the updated rollups.

    A rollup is fully recomputed if that reads fewer fact rows, if another job has written to the
    rollup, or if a retention policy has deleted any of the replaced files.
    """
    versions = [
        (store.open(table), store.published(tables.ROLLUPS[table]))
        for table in target_tables
    ]
    stale_pairs = [
        (sums, fact)
        for sums, fact in versions
        if find_stale_months(sums, fact) or not _has_current_checkpoint(sums)
    ]
    publish_in_order(
        store.spark, [partial(_stage_rollup, sums, fact) for sums, fact in stale_pairs]
    )
    return [sums.table for sums, _ in stale_pairs]


def _has_current_checkpoint(sums: TableVersion) -> bool:
    return sums.marks.get(_SUMMED_AT) == sums.number


def _stage_rollup(sums: TableVersion, fact: TableVersion) -> StagedVersion:
    table = sums.table
    deltas = _compute_deltas(sums, fact)
    if deltas is None:
        totals = sum_by_key(_compute_contributions(table, fact.read()), table.keys)
    else:
        totals = add_counts(sums.read(), deltas, table.keys)
    checkpoint = {
        SUMMARISED_FOLDERS: fact.folders(),
        _SUMMED_AT: sums.number + 1,
        _SUMMED_ROWS: fact.figures and fact.figures[ROWS],
    }
    return sums.stage(totals, marks=checkpoint)


def _compute_deltas(sums: TableVersion, fact: TableVersion) -> DataFrame | None:
    """Return signed deltas to apply to the rollup, or None if it should be fully recomputed."""
    stale_months = find_stale_months(sums, fact)
    previous_count = sums.marks.get(_SUMMED_ROWS)
    unchanged_months = set(fact.partitions()) - set(stale_months)
    if not (
        _has_current_checkpoint(sums)
        and unchanged_months
        and previous_count
        and fact.figures
    ):
        return None

    previous_dirs = sums.marks[SUMMARISED_FOLDERS]
    try:
        old_df = fact.read_as_of(
            {month: previous_dirs.get(month, []) for month in stale_months}
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log.warning(
            "replaced folders of %s are gone, so it is summed whole", fact.table.name
        )
        return None
    new_df = fact.read(stale_months)
    removed_count = old_df.count()
    added_count = new_df.count()
    if previous_count - removed_count + added_count != fact.figures[ROWS]:
        log.warning(
            "replaced rows of %s are missing, so it is summed whole", fact.table.name
        )
        return None
    if removed_count + added_count >= fact.figures[ROWS]:
        return None
    return _compute_contributions(sums.table, new_df).unionByName(
        _compute_contributions(sums.table, old_df, sign=-1)
    )


def _compute_contributions(rollup: Table, df: DataFrame, sign: int = 1) -> DataFrame:
    """Project fact rows onto the rollup's columns, multiplying each measure by `sign`."""
    if rollup == tables.ISSUING_DAYS:
        df = as_day_sets(df)
    signed_measures = {
        name: sign * col(name) for name in rollup.columns if name not in rollup.keys
    }
    return df.select(rollup.columns).withColumns(signed_measures)
