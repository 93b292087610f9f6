"""Read interface to the data mart, used by views and derived tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart import tables
from rxmart.scope import FULL_SCOPE, Periods, Scope
from rxmart.storage import ByCalendar, Store, Table
from rxmart.storage.figures import Metrics
from rxmart.storage.store import TableVersion

# Metadata key under which sets and rollups record the fact table folders they cover, by month.
SUMMARISED_FOLDERS = "summarised_folders"

# Summary tables that can be used in place of their fact table only while they are up to date.
_FACT_BY_SUMMARY = {
    **{sets: fact for fact, sets in tables.PATIENT_SETS.items()},
    **{
        rollup: fact
        for rollup, fact in tables.ROLLUPS.items()
        if rollup in tables.AUXILIARY_TABLES
    },
}


def find_stale_months(summary: TableVersion, fact: TableVersion) -> list[str]:
    """Return the months whose fact data was modified after the summary was built."""
    recorded = summary.marks.get(SUMMARISED_FOLDERS, {})
    current = fact.folders()
    return sorted(
        month
        for month in {*recorded, *current}
        if recorded.get(month) != current.get(month)
    )


class TopRows(NamedTuple):
    """The top `rows` of a ranking (at most 1,000) and whether they are the complete ranking."""

    rows: DataFrame
    is_whole: bool


class Mart(ABC):
    """The mart's tables, whether published in a store or derived from the source on demand."""

    spark: SparkSession

    @abstractmethod
    def table(self, table: Table) -> DataFrame:
        """Return the full table, with one row per key."""

    @abstractmethod
    def rows(self, table: Table, *columns: str, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Select `columns`, applying the `scope` filters that the table's grain supports.

        Fact rows may have a finer grain than the table's key, so callers must sum counts and use
        distinct counts for ids. This lets implementations skip unnecessary joins and aggregations.
        """

    @abstractmethod
    def holds(self, table: Table) -> bool:
        """Return whether the table is materialized, so that reading it requires only a scan."""

    def answers_from(self, snapshot: Table, scope: Scope) -> bool:
        """Return whether an all-time snapshot can be used in place of its daily fact table."""
        return scope.all_time and self.holds(snapshot)

    def latest_day(self, fact: Table) -> Column:
        """Return the latest day in a daily fact table as a scalar subquery."""
        return self.rows(fact, "day").agg(F.max("day")).scalar()

    def leaders(
        self, ranking: Table, level: str | None, min_rows: int
    ) -> Iterator[TopRows]:
        """Yield any known top-N subsets of a stored ranking by increasing N, for one level or all."""
        return iter(())

    def figures(self, table: Table) -> Metrics | None:
        """Return the metrics collected when the table was written, if available."""
        return None


class PublishedMart(Mart):
    """A mart backed by a store's published tables. It never reads the operational source."""

    def __init__(self, store: Store):
        self.spark = store.spark
        self.store = store

    def table(self, table: Table) -> DataFrame:
        return self.store.read(table)

    def rows(self, table: Table, *columns: str, scope: Scope = FULL_SCOPE) -> DataFrame:
        scope = scope.at_grain(table.columns)
        version = self.store.published(table)
        pruned_df = version.read(version.partitions_during([(scope.start, scope.end)]))
        return scope.apply(pruned_df).select(*columns)

    def during(self, table: Table, periods: Periods) -> DataFrame:
        """Read the rows in the given periods, using partition pruning."""
        version = self.store.published(table)
        return periods.apply(version.read(version.partitions_during(periods.spans)))

    def holds(self, table: Table) -> bool:
        version = self.store.open(table)
        if version.exists and table in _FACT_BY_SUMMARY:
            return not find_stale_months(
                version, self.store.open(_FACT_BY_SUMMARY[table])
            )
        return version.exists

    def leaders(
        self, ranking: Table, level: str | None, min_rows: int
    ) -> Iterator[TopRows]:
        version = self.store.published(ranking)
        order = ranking.arrangement
        for head in version.heads:
            if head.level == level and (head.rows >= min_rows or head.is_whole):
                yield TopRows(version.read().filter(order.within(head)), head.is_whole)

    def figures(self, table: Table) -> Metrics | None:
        return self.store.published(table).figures

    def latest_day(self, fact: Table) -> Column:
        if not isinstance(fact.partitioning, ByCalendar):
            return super().latest_day(fact)
        version = self.store.published(fact)
        return version.read(version.partitions()[-1:]).agg(F.max("day")).scalar()
