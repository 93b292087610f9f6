"""Keep the monthly patient bitmaps in sync with the two daily fact tables they summarise."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from rxmart import tables
from rxmart.functions.dates import month_of
from rxmart.mart import SUMMARISED_FOLDERS, find_stale_months
from rxmart.operators.bitmaps import assign_bit_positions, encode_mapped_ids, union_bits
from rxmart.operators.lookups import narrow_to_batch
from rxmart.operators.merge import union_by_name, filter_new_rows
from rxmart.scope import Periods
from rxmart.storage import Store, Table
from rxmart.storage.scratch import ScratchFolder
from rxmart.storage.store import StagedVersion, TableVersion
from rxmart.storage.together import publish_in_order


class _PatientSetUpdate(NamedTuple):
    sets: TableVersion
    fact: TableVersion
    months: list[str]

    @property
    def owner(self) -> str:
        return self.sets.table.keys[0]

    def seen(self) -> DataFrame:
        df = self.fact.read(self.months)
        return df.select(self.owner, "patient_id", month_of("day"), "state")


def update_patient_sets(
    store: Store, facts: Collection[Table] = tables.PATIENT_SETS
) -> None:
    """Rebuild the patient sets for fact months that any job has written since the last update.

    Only those months are read from the facts. Existing patients' bit positions are looked up with
    a scan, and positions for new patients are appended. Positions are published first and never
    change, so an interrupted run leaves every set valid.
    """
    updates = []
    for fact in map(store.published, facts):
        sets_version = store.open(tables.PATIENT_SETS[fact.table])
        if (
            stale_months := find_stale_months(sets_version, fact)
        ) or not sets_version.exists:
            updates.append(_PatientSetUpdate(sets_version, fact, stale_months))
    if not updates:
        return

    positions_version = store.open(tables.PATIENT_BIT_POSITIONS)
    with ScratchFolder(store.spark, "patient-sets") as scratch:
        # Cluster patients by their lowest doctor id, since a unit's patients are those of its doctors.
        owner = coalesce(*(F.min(update.owner) for update in updates)).alias("owner")
        patient_activity = union_by_name(update.seen() for update in updates)
        new_patients, existing_positions = (
            scratch.save(patient_activity.groupBy("patient_id").agg(owner)),
            positions_version.read(),
        )
        if positions_version.partitions():
            existing_positions = scratch.save(
                narrow_to_batch(existing_positions, new_patients, "patient_id")
            )
            new_patients = scratch.save(
                filter_new_rows(existing_positions, new_patients, ["patient_id"])
            )
        new_positions = scratch.save(
            assign_bit_positions(positions_version.read(), new_patients)
        )
        writes = [
            partial(
                _stage_patient_sets,
                update,
                existing_positions.unionByName(new_positions),
            )
            for update in updates
        ]
        publish_in_order(
            store.spark,
            [partial(positions_version.stage_append, new_positions), *writes],
        )


def _stage_patient_sets(update: _PatientSetUpdate, seats: DataFrame) -> StagedVersion:
    version = update.sets
    periods = Periods.of_months(update.months)
    bitmap_words = encode_mapped_ids(update.seen(), seats)
    metadata = {SUMMARISED_FOLDERS: update.fact.folders()}
    return version.stage(
        bitmap_words,
        version.partitions_during(periods.spans),
        metadata,
        merging=[union_bits()],
    )
