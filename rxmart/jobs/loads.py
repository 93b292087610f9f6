"""Load individual mart tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame

from rxmart import tables
from rxmart.functions.numbers import total
from rxmart.jobs.id_ranges import plan_range_boundaries
from rxmart.operators.merge import filter_new_rows, upsert
from rxmart.plans import LiveMart, workforce
from rxmart.scope import Periods
from rxmart.storage import ByCalendar, ByIdRange, Store, Table
from rxmart.storage.store import StagedVersion, MissingTableError, TableVersion
from rxmart.storage.together import publish_in_order

# The yyyy-MM labels of the months to rebuild in each partitioned fact table.
Months = Mapping[Table, Collection[str]]

# These tables retain rows deleted from the source, because older facts still reference them.
_UPSERT_TABLES = (*tables.DIMENSIONS, tables.DOCTOR_CENSUS)

# Aggregation barely reduces the row count of these tables, so aggregating before the write's own
# shuffle would just shuffle the data twice.
_AGGREGATED_ON_WRITE = (
    tables.DOCTOR_TYPE_DAILY,
    tables.DOCTOR_PATIENT_DAILY,
    tables.UNIT_PATIENT_DAILY,
    tables.MEDICATION_MONTHLY,
)


def load_tables(
    live: LiveMart,
    store: Store,
    target_tables: Iterable[Table],
    months: Months | None = None,
    marks: Mapping[str, object] | None = None,
) -> None:
    """Build tables from the source and publish them, stopping at the first failure.

    Facts and snapshots are overwritten, so keys deleted from the source are removed. Dimensions,
    the census and the sign-ups are upserted. Curated lookups are insert-only. A table with a
    duplicate or null key is rejected.

    Partitioned facts are published with `marks` as metadata. If `months` is given, only those
    months are overwritten.
    """
    writes = [
        partial(_stage_table, live, store, table, months, marks)
        for table in target_tables
    ]
    publish_in_order(store.spark, writes)


def _stage_table(
    live: LiveMart,
    store: Store,
    table: Table,
    months: Months | None,
    marks: Mapping[str, object] | None,
) -> StagedVersion:
    version = store.open(table)
    if not table.partitioning:
        return version.stage(_build_next_version_rows(live, version), check_key=True)
    if months is None:
        if isinstance(table.partitioning, ByIdRange):
            version.recut(plan_range_boundaries(live.source, table))
        df, agg_exprs = _build_fact_rows(live, table)
        return version.stage(df, marks=marks, check_key=True, merging=agg_exprs)
    if not version.exists:
        raise MissingTableError(
            f"{table.name} needs a full load before months can be replaced"
        )
    if not months[table]:
        return version.stage(None, (), marks)

    periods = Periods.of_months(months[table])
    df, agg_exprs = _build_fact_rows(live, table)
    updates_df = periods.apply(df)
    outside_periods = ~periods.condition(table.columns)
    affected_partitions = version.partitions_during(periods.spans)
    if (
        isinstance(table.partitioning, ByCalendar)
        and table.partitioning.unit == "month"
    ):
        # These partitions are fully overwritten, and a union would add a shuffle to the key check.
        df = updates_df
    elif isinstance(table.partitioning, ByCalendar):
        df = (
            version.read(affected_partitions)
            .filter(outside_periods)
            .unionByName(updates_df)
        )
    else:
        # An id-based load may have stored a document under a different month.
        affected_partitions += version.partitions_of(updates_df)
        df = upsert(
            version.read(affected_partitions).filter(outside_periods),
            updates_df,
            table.keys,
        )
    return version.stage(
        df, affected_partitions, marks, check_key=True, merging=agg_exprs
    )


def _build_fact_rows(
    live: LiveMart, fact: Table
) -> tuple[DataFrame, list[Column] | None]:
    """Return the rows to write, plus aggregate expressions if not yet at the fact table's grain."""
    if fact not in _AGGREGATED_ON_WRITE or live.holds(fact):
        return live.table(fact), None
    agg_exprs = [total(name) for name in fact.columns if name not in fact.keys]
    return live.rows(fact, *fact.columns), agg_exprs


def _build_next_version_rows(live: LiveMart, version: TableVersion) -> DataFrame:
    table = version.table
    if not version.partitions():
        return live.table(table)
    if table in _UPSERT_TABLES:
        return upsert(version.read(), live.table(table), table.keys)
    if table in tables.LOOKUPS:
        existing_df = version.read()
        return existing_df.unionByName(
            filter_new_rows(existing_df, live.table(table), table.keys)
        )
    if table == tables.SIGNUPS_DAILY:
        daily_signups = upsert(
            version.read().drop("issuers"), workforce.count_signups(live), table.keys
        )
        return workforce.with_issuers(daily_signups, live)
    return live.table(table)
