"""Detect historical data lost or corrupted by faulty loads, and backfill only the affected data.

A load can succeed and still lose rows: a batch overwrites another's counts, a reload covers too
short a period, or a resumed read skips ids. Only reconciliation with the source detects this.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from rxmart import quality, tables
from rxmart.functions.dates import month_of
from rxmart.functions.numbers import checksum
from rxmart.jobs import emissions
from rxmart.jobs.loads import load_tables
from rxmart.jobs.retries import RETRY_DELAY_SECONDS
from rxmart.mart import PublishedMart
from rxmart.operators.merge import union_by_name
from rxmart.plans import LiveMart
from rxmart.plans.documents import DOCUMENTS, get_required_columns
from rxmart.scope import FULL_SCOPE, Periods, Scope
from rxmart.sources import Source
from rxmart.sources.ranges import IDS_PER_BATCH
from rxmart.storage import Store, Table
from rxmart.storage.scratch import ScratchFolder

CHECKED_FACTS = (tables.DOCUMENTS_DAILY, tables.DOCTOR_PATIENT_DAILY, tables.EMISSIONS)
BEFORE, AFTER = "before", "after"

_SPARSE_BATCHES = 256

MONTH_CHECKS = Table(
    "month_checks",
    "check_no bigint, phase string, fact string, month string, source_total bigint, "
    "stored_total bigint, intact boolean",
    ("check_no", "phase", "fact", "month"),
)


def reconcile_and_backfill(
    source: Source,
    store: Store,
    scope: Scope = FULL_SCOPE,
    today: date | None = None,
    batch_ids: int = IDS_PER_BATCH,
    batches_per_leg: int | None = None,
    retry_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Reconcile `CHECKED_FACTS` with the source by month, backfill mismatches, and check again.

    A month is intact if both its total and its row checksum match. Daily facts are reloaded by
    month and the per-document fact by id batch. Each repair is published as soon as it completes,
    so a rerun after an interruption handles only the remaining mismatches, and a consistent mart
    needs no repairs.

    `scope` limits the run to the whole months it covers, and its start becomes the calendar's first
    day. Both checks are appended to `MONTH_CHECKS`. Returns each month present in the source, with
    its `source_total`, its initial `stored_total`, whether those differed, and its `final_total`.
    """
    month_scope = scope.period_only().whole_months()
    live, mart = LiveMart(source), PublishedMart(store)
    for table in (*CHECKED_FACTS, MONTH_CHECKS):
        store.create(table)
    if scope.start:
        calendar_mart = LiveMart(source, today, calendar_start=scope.start)
        store.replace(tables.DIM_DATE, calendar_mart.table(tables.DIM_DATE))
    if store.open(tables.EMISSIONS).table.cuts and (
        id_bounds := source.id_bounds("issued_documents")
    ):
        # The ids are sparse, so default-sized batches would contain only one document each.
        batch_ids = max(batch_ids, (id_bounds.high - id_bounds.low) // _SPARSE_BATCHES)
    check_no = store.open(MONTH_CHECKS).marks.get("check_no", 0) + 1

    with ScratchFolder(store.spark, "backfill") as scratch:
        documents = live.rows(
            DOCUMENTS, *get_required_columns(CHECKED_FACTS), scope=month_scope
        )
        live = live.holding({DOCUMENTS: scratch.save(documents)})
        source_checksums = scratch.save(
            _compute_monthly_checksums(
                {fact: live.table(fact) for fact in CHECKED_FACTS}
            )
        )
        mismatches = (
            _reconcile_months(mart, source_checksums, month_scope, check_no, BEFORE)
            .filter("not intact")
            .collect()
        )
        for fact in CHECKED_FACTS:
            months = [row.month for row in mismatches if row.fact == fact.name]
            if months and fact == tables.EMISSIONS:
                # A differing row flags its month in both source and mart, so skip the other months.
                spans = Periods.of_months(filter(None, months)).spans
                drift_scope = (
                    month_scope if None in months else Scope(spans[0][0], spans[-1][1])
                )
                drift = quality.emission_drift(live, mart, batch_ids, drift_scope)
                drifted_batches = drift.filter(
                    "missing + outdated + leftover > 0"
                ).select("batch_no")
                batch_numbers = [batch_no for (batch_no,) in drifted_batches.collect()]
                emissions.reload_batches(
                    source,
                    store,
                    batch_numbers,
                    batch_ids,
                    batches_per_leg,
                    retry_seconds,
                )
            elif months:
                load_tables(live, store, [fact], {fact: months})
        after_checks = _reconcile_months(
            mart, source_checksums, month_scope, check_no, AFTER
        )

    final_totals = after_checks.select(
        "fact", "month", col("stored_total").alias("final_total")
    )
    return (
        _read_check_results(store, check_no, BEFORE)
        .filter(col("source_total") > 0)
        .select("fact", "month", "source_total", "stored_total")
        .withColumn("repaired", col("source_total") != col("stored_total"))
        .join(final_totals, ["fact", "month"])
    )


def _compute_monthly_checksums(facts: dict[Table, DataFrame]) -> DataFrame:
    """Compute a checksum and total (sum of `documents`, else row count) per fact and month."""
    return union_by_name(
        df.groupBy(lit(fact.name).alias("fact"), month_of("day")).agg(
            F.sum("documents" if "documents" in fact.columns else lit(1)).alias(
                "total"
            ),
            checksum(fact.columns),
        )
        for fact, df in facts.items()
    )


def _reconcile_months(
    mart: PublishedMart,
    source_checksums: DataFrame,
    scope: Scope,
    check_no: int,
    phase: str,
) -> DataFrame:
    stored_checksums = _compute_monthly_checksums(
        {fact: mart.rows(fact, *fact.columns, scope=scope) for fact in CHECKED_FACTS}
    )
    comparison = (
        source_checksums.toDF("fact", "month", "source_total", "due")
        .join(
            stored_checksums.toDF("fact", "month", "stored_total", "held"),
            ["fact", "month"],
            "full",
        )
        .fillna(0, ["source_total", "stored_total"])
        .withColumns(
            {
                "check_no": lit(check_no),
                "phase": lit(phase),
                "intact": expr("source_total = stored_total AND due <=> held"),
            }
        )
    )
    mart.store.open(MONTH_CHECKS).stage_append(
        comparison, {"check_no": check_no}
    ).publish()
    return _read_check_results(mart.store, check_no, phase)


def _read_check_results(store: Store, check_no: int, phase: str) -> DataFrame:
    checks = store.read(MONTH_CHECKS)
    return checks.filter((col("check_no") == check_no) & (col("phase") == phase))
