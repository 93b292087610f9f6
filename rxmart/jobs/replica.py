"""Keep the document replicas in sync with the change feed.

The full replica contains clinical text and belongs in a separate store from the mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rxmart.jobs.id_ranges import plan_range_boundaries
from rxmart.sources import Source
from rxmart.sources.changes import get_latest_changes
from rxmart.sources.schemas import DOCUMENT_FIELDS, SCHEMAS
from rxmart.storage import Store, Table
from rxmart.storage.keyed import append_new_keys, upsert_into
from rxmart.tables import BY_DOCUMENT_ID

CURRENT_DOCUMENTS = Table(
    "current_documents", SCHEMAS["issued_documents"], ("document_id",), BY_DOCUMENT_ID
)

# `change_id` identifies the change a row came from; it is null for rows from the initial export.
FIRST_SEEN_DOCUMENTS = Table(
    "first_seen_documents",
    f"{DOCUMENT_FIELDS}, change_id bigint",
    ("document_id",),
    BY_DOCUMENT_ID,
)


def apply_changes(store: Store, changes: DataFrame) -> None:
    """Upsert each document's latest version, preserving the report text, which the feed omits."""
    upsert_into(store, CURRENT_DOCUMENTS, get_latest_changes(changes).drop("change_id"))


def record_first_versions(store: Store, changes: DataFrame) -> None:
    """Append the earliest version of each document that has not been seen before."""
    append_new_keys(store, FIRST_SEEN_DOCUMENTS, changes, first_by=["change_id"])


def bootstrap_from_export(source: Source, store: Store, table: Table) -> None:
    """Initialise either replica table from the source documents, unless it already exists."""
    if not (version := store.open(table)).exists:
        version.recut(plan_range_boundaries(source, table)).stage(
            source.table("issued_documents")
        ).publish()
