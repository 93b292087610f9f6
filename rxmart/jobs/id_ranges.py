"""Choose id range boundaries that keep the partition count low and batch groups balanced.

Dense ids fill fixed-width ranges evenly and need no planning. Hashed, random or timestamp-based
ids would produce billions of single-row ranges, so they are split at quantiles instead. Batch
size then refers to the number of existing ids rather than the width of the range.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from rxmart.sources import Source
from rxmart.sources.ranges import IDS_PER_BATCH, FULL_ID_RANGE, IdRange
from rxmart.storage import Store, Table
from rxmart.storage.store import TableVersion

# Up to this many partitions add negligible overhead, however small they are.
MAX_FIXED_WIDTH_PARTITIONS = 64


def plan_range_boundaries(
    source: Source,
    table: Table,
    source_table: str = "issued_documents",
    batch_ids: int = IDS_PER_BATCH,
) -> list[int]:
    """Return range boundaries for a full overwrite, or [] if fixed-width ranges are sufficient."""
    id_bounds = source.id_bounds(source_table)
    if id_bounds is None or not _is_sparse(
        source, source_table, id_bounds, table, batch_ids
    ):
        return []
    return _extend_first_range(
        FULL_ID_RANGE.low, source.range_starts(source_table, id_bounds, batch_ids)
    )


def extend_range_boundaries(
    source: Source,
    store: Store,
    table: Table,
    id_range: IdRange,
    source_table: str = "issued_documents",
    batch_ids: int = IDS_PER_BATCH,
    equal_depth: bool = False,
) -> list[int]:
    """Publish boundaries for `id_range` above the maximum stored id, and return all boundaries.

    Existing rows stay in their partitions, so nothing is rewritten and an interrupted load can
    resume. With `equal_depth`, dense ids are also split at quantiles.
    """
    version = store.open(table)
    existing_boundaries = list(version.table.cuts)
    if not (
        existing_boundaries
        or equal_depth
        or _is_sparse(source, source_table, id_range, table, batch_ids)
    ):
        return []
    max_id = get_max_id(version)
    if max_id is None:
        boundaries = _extend_first_range(
            FULL_ID_RANGE.low, source.range_starts(source_table, id_range, batch_ids)
        )
    else:
        new_range = IdRange(max(id_range.low, max_id + 1), id_range.high)
        boundaries = [
            boundary for boundary in existing_boundaries if boundary <= max_id
        ]
        boundaries += _extend_first_range(
            max_id + 1, source.range_starts(source_table, new_range, batch_ids)
        )
    if boundaries != existing_boundaries:
        version.recut(boundaries).stage(None, ()).publish()
    return boundaries


def get_max_id(version: TableVersion) -> int | None:
    """Return the maximum id of an id-partitioned table, reading only its last partition."""
    if not version.partitions():
        return None
    last_partition_df = version.read([max(version.partitions(), key=int)])
    return last_partition_df.agg(F.max(version.table.partitioning.column)).first()[0]


def _is_sparse(
    source: Source, source_table: str, id_range: IdRange, table: Table, batch_ids: int
) -> bool:
    """Return whether fixed-width ranges could create many partitions averaging under one batch."""
    num_partitions = id_range.batches(table.partitioning.width)
    return (
        num_partitions > MAX_FIXED_WIDTH_PARTITIONS
        and source.id_count(source_table, id_range) < num_partitions * batch_ids
    )


def _extend_first_range(lower_bound: int, range_starts: list[int]) -> list[int]:
    """Extend the first range down to `lower_bound` to cover late-arriving ids."""
    return range_starts and [lower_bound, *range_starts[1:]]
