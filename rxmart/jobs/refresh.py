"""Nightly job that builds the entire mart from the operational tables."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rxmart import tables
from rxmart.functions.dates import month_label, month_of
from rxmart.functions.numbers import in_any_range
from rxmart.jobs import fingerprints
from rxmart.jobs.loads import Months, load_tables
from rxmart.jobs.patient_sets import update_patient_sets
from rxmart.jobs.rollups import roll_up
from rxmart.jobs.run_log import recorded_run
from rxmart.mart import Mart
from rxmart.operators.merge import union_by_name, sum_by_key
from rxmart.plans import LiveMart
from rxmart.plans.dimensions import CALENDAR_START
from rxmart.plans.documents import DOCUMENTS, get_required_columns
from rxmart.pools import run_concurrently
from rxmart.scope import Periods
from rxmart.sources import Source
from rxmart.storage import Store, Table
from rxmart.storage.scratch import ScratchFolder

log = logging.getLogger(__name__)

# Pass as `since` to rebuild only the months that changed.
CHANGES_ONLY = date.max

_DOCUMENT_FACTS = (
    tables.DOCUMENTS_DAILY,
    tables.PLATFORM_DAILY,
    tables.VERSION_DAILY,
    tables.DOCTOR_DAILY,
    tables.DOCTOR_TYPE_DAILY,
    tables.DOCTOR_PATIENT_DAILY,
    tables.UNIT_PATIENT_DAILY,
    tables.MEDICATION_MONTHLY,
    tables.EMISSIONS,
    tables.MONTHLY_PEAKS,
)

# Snapshots that count patients from a fact's monthly patient sets when both are built together.
_PATIENT_SET_SNAPSHOTS = {
    tables.DOCTOR_PATIENT_DAILY: tables.SNAP_DOCTOR_PATIENTS,
    tables.UNIT_PATIENT_DAILY: tables.SNAP_INSTITUTIONS,
}

# Tables that are a fact's rollup, or are derived from it, when both are built together.
_ROLLUP_SNAPSHOTS = {
    tables.SNAP_DOCTOR_TYPE: tables.SNAP_DOCTOR_TYPE,
    tables.SNAP_SPECIALTY: tables.SNAP_SPECIALTY,
    tables.SNAP_MEDICATION_TOP: tables.MEDICATION_TOTALS,
    tables.SIGNUPS_DAILY: tables.ISSUING_DAYS,
    tables.ISSUERS_MONTHLY: tables.ISSUING_DAYS,
    tables.ACTIVITY_SPANS: tables.ISSUING_DAYS,
}

# The fact that each downstream table reads instead of the documents when both are built together.
_UPSTREAM_TABLES = {
    tables.SPECIALTY_DAILY: tables.DOCTOR_DAILY,
    tables.PEAK_DAYS: tables.MONTHLY_PEAKS,
    tables.SNAP_SPECIALTY_WORKFORCE: tables.SPECIALTY_DAILY,
    **{snapshot: fact for fact, snapshot in _PATIENT_SET_SNAPSHOTS.items()},
    **{table: tables.ROLLUPS[rollup] for table, rollup in _ROLLUP_SNAPSHOTS.items()},
}

# Each table depends only on the source, earlier stages, and their patient sets and rollups.
STAGES = (
    (
        *tables.DIMENSIONS,
        *tables.LOOKUPS,
        *_DOCUMENT_FACTS,
        tables.DOCTOR_UNITS,
        tables.DOCTOR_CENSUS,
        tables.NUMBER_POOL,
    ),
    (tables.SPECIALTY_DAILY, tables.PEAK_DAYS),
    (
        tables.SIGNUPS_DAILY,
        tables.ISSUERS_MONTHLY,
        tables.ACTIVITY_SPANS,
        tables.SNAP_DOCTOR_TYPE,
        tables.SNAP_MEDICATION_TOP,
        tables.SNAP_DOCTOR_PATIENTS,
        tables.SNAP_INSTITUTIONS,
        tables.SNAP_SPECIALTY,
        tables.SNAP_SPECIALTY_WORKFORCE,
    ),
)

# Aggregate expressions for `compute_monthly_control_totals`, keyed by fact table.
CONTROL_TOTALS = {
    tables.DOCUMENTS_DAILY: {"documents": "sum(documents)", "signed": "sum(signed)"},
    tables.PLATFORM_DAILY: {"platform_documents": "sum(documents)"},
    tables.VERSION_DAILY: {"version_documents": "sum(documents)"},
    tables.DOCTOR_DAILY: {"doctor_documents": "sum(documents)"},
    tables.EMISSIONS: {"emissions": "count(*)"},
    tables.SPECIALTY_DAILY: {"specialty_documents": "sum(documents)"},
    tables.DOCTOR_PATIENT_DAILY: {"doctor_patient_rows": "count(*)"},
    tables.MEDICATION_MONTHLY: {"items": "sum(items)"},
}


def refresh(
    source: Source,
    store: Store,
    today: date | None = None,
    only: Collection[Table] = tables.REFRESHED_TABLES,
    since: date | None = None,
    kind: str = "manual",
    requested_by: str | None = None,
    calendar_start: date = CALENDAR_START,
) -> int:
    """Run `build`, record it in the run log, and return the run id."""
    unknown_tables = [
        table.name for table in only if table not in tables.REFRESHED_TABLES
    ]
    if unknown_tables:
        raise ValueError(f"a refresh does not build {unknown_tables}")
    with recorded_run(
        store, f"published {len(only)} tables", kind, requested_by
    ) as load_id:
        build(
            LiveMart(source, today, calendar_start=calendar_start), store, only, since
        )
    return load_id


def build(
    live: LiveMart, store: Store, only: Collection[Table], since: date | None = None
) -> None:
    """Build and publish the given tables. Later stages read what earlier stages have published.

    The run stops at the first table that fails, and every table keeps its last good version.

    With `since`, document facts are rebuilt from the start of that month onwards, and for any
    earlier month affected by a change to a document, visit, link, unit, specialty entry or
    prescription line. The result matches a full build. `CHANGES_ONLY` rebuilds only changed months.
    """
    facts = [table for table in only if table.partitioning]
    if not facts:
        load_in_stages(live, store, only)
        return
    source_state = fingerprints.record_source(live.source, store)
    months = since and fingerprints.changed_months(
        live.source, store, facts, source_state
    )
    if months:
        available_months = fingerprints.months_with_documents(store, source_state)
        recent_months = {
            month for month in available_months if month >= month_label(since)
        }
        months = {
            fact: changed_months | recent_months
            for fact, changed_months in months.items()
        }
    load_in_stages(live, store, only, months, {fingerprints.BUILT_FROM: source_state})


def load_in_stages(
    live: LiveMart,
    store: Store,
    only: Collection[Table],
    months: Months | None = None,
    metadata: Mapping[str, object] | None = None,
) -> None:
    """Run `load_tables` in dependency order, sharing intermediate results between tables.

    Joining documents to visits, links and units is by far the most expensive step, so it is
    materialised once if several tables need it. Patient sets are updated concurrently with the
    second stage, and rollups at its end. The third stage reads those instead of scanning the facts.
    """
    stage1, stage2, stage3 = (
        [table for table in stage if table in only] for stage in STAGES
    )
    facts = [table for table in stage1 if table in _DOCUMENT_FACTS]
    document_consumers = facts + [
        table for table in stage2 + stage3 if _UPSTREAM_TABLES[table] not in only
    ]
    patient_facts = [
        fact
        for fact, snapshot in _PATIENT_SET_SNAPSHOTS.items()
        if {fact, snapshot} <= {*only}
    ]
    required_rollups = {_ROLLUP_SNAPSHOTS.get(table) for table in only}
    rollups = [
        rollup
        for rollup, fact in tables.ROLLUPS.items()
        if rollup in required_rollups and fact in only
    ]

    def load_stage(
        target_tables: list[Table],
        inputs: LiveMart,
        published_tables: Iterable[Table] = (),
    ) -> None:
        if target_tables:
            inputs = inputs.holding(
                {table: store.read(table) for table in published_tables}
            )
            load_tables(inputs, store, target_tables, months, metadata)

    def load_derived_tables(inputs: LiveMart) -> None:
        published_tables = stage1
        if months is not None and {tables.DOCTOR_DAILY, tables.SPECIALTY_DAILY} <= {
            *only
        }:
            doctor_daily = store.published(tables.DOCTOR_DAILY).read(
                months[tables.SPECIALTY_DAILY]
            )
            inputs = inputs.holding({tables.DOCTOR_DAILY: doctor_daily})
            published_tables = [
                table for table in stage1 if table != tables.DOCTOR_DAILY
            ]
        load_stage(stage2, inputs, published_tables)
        roll_up(store, rollups)

    with ScratchFolder(live.spark, "refresh") as scratch:
        inputs = live
        if months is not None:
            rebuild_months = {
                month for table in stage1 for month in months.get(table, ())
            }
            month_filter = in_any_range(
                col("issued_at").cast("date"), Periods.of_months(rebuild_months).spans
            )
            inputs = live.over(live.source.of_documents(month_filter))
        if len(document_consumers) > 1:
            shared_documents = inputs.rows(
                DOCUMENTS, *get_required_columns(document_consumers)
            )
            inputs = inputs.holding({DOCUMENTS: scratch.save(shared_documents)})
        load_stage(stage1, inputs)

        # Snapshots cover the full history, so they cannot use the month-filtered documents.
        unfiltered_inputs = inputs if months is None else live
        steps = {
            "derived_tables": partial(load_derived_tables, unfiltered_inputs),
            "patient_sets": partial(update_patient_sets, store, patient_facts),
        }
        run_concurrently(live.spark, steps)
        patient_sets = [tables.PATIENT_SETS[fact] for fact in patient_facts]
        remaining_tables = [table for table in stage3 if table not in rollups]
        load_stage(
            remaining_tables,
            unfiltered_inputs,
            stage1 + stage2 + patient_sets + rollups,
        )
    log.info(
        "published %s", ", ".join(table.name for table in stage1 + stage2 + stage3)
    )


def compute_monthly_control_totals(mart: Mart) -> DataFrame:
    """Return monthly totals from eight fact tables side by side, to detect missing rows."""
    fact_totals = [
        mart.table(table)
        .groupBy(month_of("day") if "day" in table.columns else "month")
        .agg(*[F.expr(expr).alias(name) for name, expr in metrics.items()])
        for table, metrics in CONTROL_TOTALS.items()
    ]
    return sum_by_key(union_by_name(fact_totals), ["month"])
