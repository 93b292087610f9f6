"""Id ranges for reading large tables in batches and checkpointing long-running loads."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, SparkSession

from rxmart.functions.numbers import floor_div

IDS_PER_BATCH = 2_000_000

# By default a batch group has this many batches per core, which keeps the cluster busy between
# commits. Groups are enlarged if their count would exceed `MAX_BATCH_GROUPS`, as with sparse ids.
BATCHES_PER_CORE = 4
MAX_BATCH_GROUPS = 64

# Maximum number of equi-depth ranges per plan. Past this limit, each range exceeds one batch.
MAX_RANGES = 16_384


def get_batches_per_group(num_batches: int) -> int:
    """Return the number of batches per group for a load, given the active session's parallelism."""
    cores = SparkSession.active().sparkContext.defaultParallelism
    return max(BATCHES_PER_CORE * cores, -(-num_batches // MAX_BATCH_GROUPS))


def batch_number(id_column: Column, batch_size: int) -> Column:
    """Compute `batch_no` for each id. Batch 1 covers ids 1 through `batch_size`."""
    return (
        floor_div(id_column, batch_size) + (id_column % batch_size != 0).cast("long")
    ).alias("batch_no")


class IdRange(NamedTuple):
    """An inclusive range of ids from `low` to `high`."""

    low: int
    high: int

    def batches(self, batch_size: int) -> int:
        """Return the number of batches needed to cover the range."""
        if batch_size < 1:
            raise ValueError(f"a batch must hold at least one id, not {batch_size}")
        return max(0, (self.high - self.low) // batch_size + 1)

    def legs(
        self,
        batch_size: int,
        batches_per_group: int | None = None,
        cuts: Sequence[int] = (),
        align: int = 1,
    ) -> list[IdRange]:
        """Split the range into groups of whole batches, each loaded by one Spark job.

        Each split point in `cuts` starts a new batch. Below the first one, batches span
        `batch_size` ids, and each group is extended so the next starts at a multiple of `align`.
        """
        uniform_range = IdRange(self.low, min(self.high, cuts[0] - 1)) if cuts else self
        num_batches = uniform_range.batches(batch_size)
        stride = batch_size * (batches_per_group or get_batches_per_group(num_batches))
        group_starts, low = [], uniform_range.low
        while low <= uniform_range.high:
            group_starts.append(low)
            low = -(-(low + stride) // align) * align
        if (first_start := max(self.low, uniform_range.high + 1)) <= self.high:
            batch_starts = [
                first_start,
                *(start for start in cuts if first_start < start <= self.high),
            ]
            group_starts += batch_starts[
                :: batches_per_group or get_batches_per_group(len(batch_starts))
            ]
        return [
            IdRange(low, end - 1)
            for low, end in pairwise([*group_starts, self.high + 1])
        ]


FULL_ID_RANGE = IdRange(-(2**63), 2**63 - 1)


def batches_to_id_ranges(
    batch_numbers: Iterable[int], batch_size: int
) -> list[IdRange]:
    """Convert batch numbers to id ranges, merging adjacent batches."""
    ranges: list[IdRange] = []
    for batch_no in sorted(batch_numbers):
        low = max((batch_no - 1) * batch_size + 1, FULL_ID_RANGE.low)
        if ranges and ranges[-1].high + 1 == low:
            low = ranges.pop().low
        ranges.append(IdRange(low, min(batch_no * batch_size, FULL_ID_RANGE.high)))
    return ranges
