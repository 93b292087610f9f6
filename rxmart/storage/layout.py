"""Table definitions: schema, primary key and partitioning scheme."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import col, substring, trunc, when
from pyspark.sql.types import StructType

from rxmart.functions.numbers import count_bounds_at_most, floor_div
from rxmart.storage.arrangement import WriteLayout, SortedLayout
from rxmart.storage.figures import QualityRules


@dataclass(frozen=True)
class ByCalendar:
    """Partitions by the month or year of a date column or a yyyy-MM column."""

    column: str
    unit: Literal["month", "year"]

    @property
    def _length(self) -> int:
        return len("yyyy-MM" if self.unit == "month" else "yyyy")

    def label(self) -> Column:
        return substring(col(self.column).cast("string"), 1, self._length)

    def month(self) -> Column:
        """Return a monthly grouping key that is cheaper to compute than the partition label."""
        return col("month") if self.column == "month" else trunc(self.column, "month")

    def overlaps(self, label: str, low: date | None, high: date | None) -> bool:
        return (low is None or label >= low.isoformat()[: self._length]) and (
            high is None or label <= high.isoformat()[: self._length]
        )


@dataclass(frozen=True)
class ByIdRange:
    """Partitions by ranges of `width` consecutive ids. As ids grow, old partitions stop changing.

    A stored table may define ascending range boundaries in `cuts`. From the first boundary
    onward, these replace the fixed width and each one starts a new partition.
    """

    column: str
    width: int
    cuts: tuple[int, ...] = field(default=(), compare=False)

    def label(self) -> Column:
        id_column = col(self.column)
        if not self.cuts:
            return floor_div(id_column, self.width)
        range_label = (
            count_bounds_at_most(id_column, self.cuts).cast("long")
            + self._last_fixed_label
        )
        return when(
            id_column < self.cuts[0], floor_div(id_column, self.width)
        ).otherwise(range_label)

    def overlaps(self, label: str, low: int | None, high: int | None) -> bool:
        return (low is None or int(label) >= self._label_of(low)) and (
            high is None or int(label) <= self._label_of(high)
        )

    def _label_of(self, value: int) -> int:
        offset = bisect_right(self.cuts, value)
        return self._last_fixed_label + offset if offset else value // self.width

    @property
    def _last_fixed_label(self) -> int:
        return max(self.cuts[0] // self.width, 0)


@dataclass(frozen=True)
class Table:
    """A table definition, including its write layout (`arrangement`) and data quality `rules`.

    An id-partitioned table with a `day` column records each partition's min and max day, so date
    range queries can prune partitions. `rules=None` disables all metrics, including the row count.
    """

    name: str
    ddl: str
    keys: tuple[str, ...] = ()
    partitioning: ByCalendar | ByIdRange | None = None
    arrangement: WriteLayout = SortedLayout()
    rules: QualityRules | None = field(default_factory=QualityRules, compare=False)

    def __post_init__(self):
        if (
            self.keys
            and self.partitioning
            and self.partitioning.column not in self.keys
        ):
            raise ValueError(
                f"{self.name}: partition by a key column, so that rows never move"
            )

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def notes_days(self) -> bool:
        return isinstance(self.partitioning, ByIdRange) and "day" in self.columns

    @property
    def cuts(self) -> tuple[int, ...]:
        return (
            self.partitioning.cuts if isinstance(self.partitioning, ByIdRange) else ()
        )

    def cut_at(self, boundaries: Sequence[int]) -> Table:
        if tuple(boundaries) == self.cuts:
            return self
        return replace(
            self, partitioning=replace(self.partitioning, cuts=tuple(boundaries))
        )
