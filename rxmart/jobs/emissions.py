"""Load the per-document fact table by document id range instead of rebuilding it in one pass."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rxmart.functions.numbers import count_bounds_at_most, in_any_range
from rxmart.jobs.id_ranges import extend_range_boundaries, get_max_id
from rxmart.jobs.retries import RETRY_DELAY_SECONDS, publish_with_retries
from rxmart.operators.lookups import fits_broadcast
from rxmart.operators.merge import union_by_name
from rxmart.plans import LiveMart
from rxmart.sources import Source
from rxmart.sources.ranges import (
    IDS_PER_BATCH,
    FULL_ID_RANGE,
    IdRange,
    get_batches_per_group,
    batches_to_id_ranges,
)
from rxmart.storage import Store
from rxmart.storage.keyed import upsert_into
from rxmart.storage.scratch import ScratchFolder
from rxmart.storage.store import StagedVersion
from rxmart.tables import EMISSIONS

LOOKBACK_BATCHES = 2

_RESUME_AT_KEY = "full_load_resumes_at"

# A load with a single batch group filters visits by broadcasting their ids, up to about 1 MB.
_MAX_BROADCAST_VISITS = 100_000


def load_all(
    source: Source,
    store: Store,
    batch_ids: int = IDS_PER_BATCH,
    batches_per_leg: int | None = None,
    retry_seconds: float = RETRY_DELAY_SECONDS,
) -> None:
    """Fully reload the fact table, publishing one batch group at a time in ascending id order.

    Each group overwrites its entire id range. The first and last also cover ids outside the
    source's bounds, so no stale rows remain. A group gets three attempts and is published with
    the next group's start id as a checkpoint, so an interrupted load resumes without gaps or
    duplicates. Groups align with partition boundaries, so no partition is written twice.
    """
    store.create(EMISSIONS)
    id_bounds = source.id_bounds("issued_documents")
    if id_bounds is None:
        store.open(EMISSIONS).stage(None).publish()
        return
    start_id = store.open(EMISSIONS).marks.get(_RESUME_AT_KEY)
    start_id = FULL_ID_RANGE.low if start_id is None else min(start_id, id_bounds.high)
    boundaries = extend_range_boundaries(
        source, store, EMISSIONS, id_bounds, batch_ids=batch_ids
    )
    remaining_range = IdRange(max(start_id, id_bounds.low), id_bounds.high)
    groups = remaining_range.legs(
        batch_ids, batches_per_leg, boundaries, EMISSIONS.partitioning.width
    )
    with _open_batch_readers(
        source, [[group] for group in groups], batch_ids
    ) as readers:
        for group, read in zip(groups, readers):
            is_last = group.high == id_bounds.high
            overwrite_range = IdRange(
                start_id, FULL_ID_RANGE.high if is_last else group.high
            )
            start_id = None if is_last else group.high + 1
            write = partial(
                _stage_emissions,
                store,
                read,
                [overwrite_range],
                {_RESUME_AT_KEY: start_id},
            )
            publish_with_retries(write, f"{group} of {EMISSIONS.name}", retry_seconds)


def reload_batches(
    source: Source,
    store: Store,
    batch_numbers: Collection[int],
    batch_ids: int = IDS_PER_BATCH,
    batches_per_leg: int | None = None,
    retry_seconds: float = RETRY_DELAY_SECONDS,
) -> None:
    """Overwrite the given batches' id ranges one group at a time, with three attempts per group."""
    batches = sorted(batch_numbers)
    group_size = batches_per_leg or get_batches_per_group(len(batches))
    groups = [
        batches_to_id_ranges(batches[i : i + group_size], batch_ids)
        for i in range(0, len(batches), group_size)
    ]
    with _open_batch_readers(source, groups, batch_ids) as readers:
        for ranges, read in zip(groups, readers):
            write = partial(_stage_emissions, store, read, ranges, {})
            publish_with_retries(write, f"{ranges} of {EMISSIONS.name}", retry_seconds)


def load_recent(
    source: Source,
    store: Store,
    batch_ids: int = IDS_PER_BATCH,
    lookback: int = LOOKBACK_BATCHES,
) -> None:
    """Upsert documents from `get_incremental_start` onwards, without reading older ids.

    The lookback window picks up documents that were signed or cancelled after they were first
    loaded. Batch groups run in ascending order, so an interrupted load leaves no gaps below the
    maximum stored id.
    """
    store.create(EMISSIONS)
    id_bounds = source.id_bounds("issued_documents")
    if id_bounds is None:
        return
    recent_range = IdRange(
        get_incremental_start(store, batch_ids, lookback), id_bounds.high
    )
    boundaries = extend_range_boundaries(
        source, store, EMISSIONS, recent_range, batch_ids=batch_ids
    )
    groups = [[group] for group in recent_range.legs(batch_ids, cuts=boundaries)]
    with _open_batch_readers(source, groups, batch_ids) as readers:
        for read in readers:
            upsert_into(store, EMISSIONS, read())


def get_incremental_start(
    store: Store, batch_ids: int = IDS_PER_BATCH, lookback: int = LOOKBACK_BATCHES
) -> int:
    """Return the start id of the batch `lookback` batches before the latest stored batch."""
    max_id = get_max_id(store.open(EMISSIONS))
    return 1 if max_id is None else max(1, (max_id // batch_ids - lookback) * batch_ids)


def _stage_emissions(
    store: Store,
    read: Callable[[], DataFrame],
    replaced: list[IdRange],
    marks: dict[str, object],
) -> StagedVersion:
    version = store.open(EMISSIONS)
    affected_partitions = [
        label for id_range in replaced for label in version.partitions(*id_range)
    ]
    retained_df = version.read(affected_partitions).filter(
        ~in_any_range(col("document_id"), replaced)
    )
    df = retained_df.unionByName(read())
    return version.stage(df, affected_partitions, marks, check_key=True)


@contextmanager
def _open_batch_readers(
    source: Source, legs: list[list[IdRange]], batch_ids: int
) -> Iterator[list[Callable[[], DataFrame]]]:
    """Yield callables that build each batch group's fact rows. Groups must be in ascending order."""
    with ExitStack() as stack:
        reader = _BatchGroupReader(source, legs, batch_ids, stack)
        yield [partial(reader.rows, group_index) for group_index in range(len(legs))]


@dataclass
class _BatchGroupReader:
    """Read each batch group with the visits it references, regardless of their visit ids.

    A single join assigns visits to all groups. Filtering per group would either shuffle all
    visits repeatedly or collect every visit id on the driver.
    """

    source: Source
    legs: list[list[IdRange]]
    batch_ids: int
    folders: ExitStack

    def rows(self, group_index: int) -> DataFrame:
        source = self.source
        group = self.legs[group_index]
        documents = union_by_name(
            source.id_range("issued_documents", id_range, self.batch_ids)
            for id_range in group
        )
        if self._dealt_visits is None:
            return LiveMart(source.around(documents, _MAX_BROADCAST_VISITS)).table(
                EMISSIONS
            )
        visits = self._dealt_visits.filter(col("leg") == group_index).drop("leg")
        filtered_source = source.replacing(issued_documents=documents, visits=visits)
        return LiveMart(filtered_source).table(EMISSIONS)

    @cached_property
    def _dealt_visits(self) -> DataFrame | None:
        """Visits partitioned by batch group, written on first access and retried with that group."""
        if len(self.legs) == 1 or fits_broadcast(visits := self.source.table("visits")):
            return None
        id_col = col("document_id")
        ranges = [id_range for group in self.legs for id_range in group]
        group_index = count_bounds_at_most(
            id_col, [group[0].low for group in self.legs[1:]]
        ).alias("leg")
        documents = self.source.table("issued_documents").filter(
            in_any_range(id_col, ranges)
        )
        visit_groups = documents.select("visit_id", group_index).distinct()
        assigned_visits = visits.select("visit_id", "link_id").join(
            visit_groups, "visit_id"
        )
        scratch = self.folders.enter_context(ScratchFolder(self.source.spark, "legs"))
        return scratch.save(assigned_visits, folders_by="leg")
