"""Document change feed: full-row versions that may be duplicated, late or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rxmart.operators.lookups import upsert_rows
from rxmart.operators.ranking import max_row_per_group
from rxmart.sources.source import Source


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest version of each document. Only `change_id` gives a reliable order."""
    return max_row_per_group(changes.drop("changed_at"), ["document_id"], ["change_id"])


def with_changes_applied(source: Source) -> Source:
    """Return the source with the latest document changes upserted and `report_text` dropped."""
    documents = source.table("issued_documents").drop("report_text")
    latest_changes = get_latest_changes(source.table("document_changes")).drop(
        "change_id"
    )
    return source.replacing(
        issued_documents=upsert_rows(documents, latest_changes, "document_id")
    )
