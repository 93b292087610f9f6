"""Compute incremental updates to additive tables from a batch of corrections.

Every measure in these tables is a sum over documents. A table's delta is therefore found by
building it from only the affected documents, before and after the corrections, and subtracting.
The cost scales with the number of affected documents, not with the size of their months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from rxmart import tables
from rxmart.functions.dates import month_of
from rxmart.operators.lookups import narrow_to_batch
from rxmart.operators.merge import add_counts, union_by_name
from rxmart.plans import deltas
from rxmart.plans.documents import DOCUMENTS
from rxmart.plans.live import LiveMart
from rxmart.sources import Source
from rxmart.sources.corrections import Corrections
from rxmart.storage import Table
from rxmart.storage.scratch import ScratchFolder

# Distinct counts, peaks and top-k lists lose the underlying detail, so deltas cannot update them.
ADDITIVE_TABLES = (
    tables.DOCUMENTS_DAILY,
    tables.PLATFORM_DAILY,
    tables.VERSION_DAILY,
    tables.DOCTOR_DAILY,
    tables.DOCTOR_TYPE_DAILY,
    tables.SPECIALTY_DAILY,
    tables.MEDICATION_MONTHLY,
    tables.SNAP_DOCTOR_TYPE,
    tables.SNAP_SPECIALTY,
)


def get_measure_columns(table: Table) -> list[str]:
    if table not in ADDITIVE_TABLES:
        raise ValueError(
            f"{table.name} is no sum over documents, so it must be rebuilt"
        )
    return [name for name in table.columns if name not in table.keys]


class Adjustments:
    """Table deltas sharing one checkpointed join of the affected documents per before/after state."""

    def __init__(
        self, source: Source, corrections: Corrections, scratch: ScratchFolder
    ):
        corrections = {name: scratch.save(batch) for name, batch in corrections.items()}
        corrected = source.upserting(**corrections)
        changed_keys = deltas.corrected_keys(source, corrections)
        affected_dfs = [
            deltas.reached_documents(corrected, scratch.save(changed_keys), scratch)
        ]
        if "issued_documents" in corrections:
            affected_dfs.append(corrections["issued_documents"])
        self.document_ids = scratch.save(
            union_by_name(affected_dfs).select("document_id").distinct()
        )
        self._before, self._after = (
            self._mart_of(version, scratch) for version in (source, corrected)
        )

    def of(self, table: Table) -> DataFrame:
        """Return the table's changed keys with the signed delta of each measure."""
        negated = {name: -col(name) for name in get_measure_columns(table)}
        before, after = (
            mart.rows(table, *table.columns) for mart in (self._before, self._after)
        )
        return add_counts(after, before.withColumns(negated), table.keys)

    def impact(self, fact: Table) -> DataFrame:
        """Return `changed_keys`, `added` and `removed` per `month` for the fact's first measure."""
        delta = col(get_measure_columns(fact)[0])
        month = month_of("day") if "day" in fact.columns else col("month")
        return (
            self.of(fact)
            .filter(delta != 0)
            .groupBy(lit(fact.name).alias("fact"), month)
            .agg(
                count("*").alias("changed_keys"),
                F.sum(greatest(delta, lit(0))).alias("added"),
                F.sum(greatest(-delta, lit(0))).alias("removed"),
            )
        )

    def _mart_of(self, source: Source, scratch: ScratchFolder) -> LiveMart:
        documents = scratch.save(
            source.rows_replaced_by("issued_documents", self.document_ids)
        )
        lines = narrow_to_batch(
            source.table("prescription_lines"), documents, "document_id"
        )
        mart = LiveMart(source.around(documents).replacing(prescription_lines=lines))
        return mart.holding({DOCUMENTS: scratch.save(mart.table(DOCUMENTS))})
