"""Extract a large source table by id range to keep downstream jobs from querying the source."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from rxmart.jobs.id_ranges import extend_range_boundaries
from rxmart.jobs.retries import RETRY_DELAY_SECONDS, publish_with_retries
from rxmart.operators.ranking import with_row_number
from rxmart.sources import Source
from rxmart.sources.ranges import IDS_PER_BATCH, IdRange, batch_number
from rxmart.sources.schemas import DOCUMENT_FIELDS
from rxmart.storage import Store, Table
from rxmart.storage.store import StagedVersion, TableVersion
from rxmart.tables import BY_DOCUMENT_ID

# The schema excludes the clinical report text, so it is never read.
LANDED_DOCUMENTS = Table(
    "landed_documents", DOCUMENT_FIELDS, ("document_id",), BY_DOCUMENT_ID
)

_COPIED_THROUGH_KEY = "copied_through"


def extract(
    source: Source,
    store: Store,
    name: str = "issued_documents",
    landing: Table = LANDED_DOCUMENTS,
    batch_ids: int = IDS_PER_BATCH,
    batches_per_leg: int | None = None,
    retry_seconds: float = RETRY_DELAY_SECONDS,
    equal_depth: bool = False,
) -> None:
    """Append the landing table's columns for all ids not yet extracted, starting from id 1.

    Each group of consecutive batches is read in parallel and published with its last id as a
    checkpoint. A failed attempt publishes nothing, so retries and resumed runs add no duplicates.
    With sparse ids or `equal_depth`, each batch and each partition holds `batch_ids` rows.
    """
    store.create(landing)
    id_bounds = source.id_bounds(name)
    if id_bounds is None:
        return
    start_id = store.open(landing).marks.get(_COPIED_THROUGH_KEY, 0) + 1
    remaining_range = IdRange(max(start_id, id_bounds.low), id_bounds.high)
    boundaries = extend_range_boundaries(
        source, store, landing, remaining_range, name, batch_ids, equal_depth
    )

    def stage_group(group: IdRange) -> StagedVersion:
        df = source.id_range(name, group, batch_ids).select(landing.columns)
        return store.open(landing).stage_append(df, {_COPIED_THROUGH_KEY: group.high})

    for group in IdRange(start_id, id_bounds.high).legs(
        batch_ids, batches_per_leg, boundaries
    ):
        publish_with_retries(
            partial(stage_group, group), f"{group} of {name}", retry_seconds
        )


def build_document_manifest(
    documents: DataFrame, batch_ids: int = IDS_PER_BATCH
) -> DataFrame:
    """Return the id bounds, document count and time span of each non-empty batch."""
    batch_no = col("batch_no")
    range_start = (batch_no - 1) * batch_ids + 1
    max_id = documents.agg(F.max("document_id")).scalar()
    return (
        documents.groupBy(batch_number(col("document_id"), batch_ids))
        .agg(
            count("*").alias("documents"),
            F.min("issued_at").alias("first_issued_at"),
            F.max("issued_at").alias("last_issued_at"),
        )
        .select(
            batch_no,
            range_start.alias("range_start"),
            (range_start + least(lit(batch_ids - 1), max_id - range_start)).alias(
                "range_end"
            ),
            "documents",
            "first_issued_at",
            "last_issued_at",
        )
    )


def build_partition_manifest(version: TableVersion) -> DataFrame:
    """Return the id bounds, document count and time span of each partition, numbered from 1."""
    by_partition = version.read().groupBy(
        version.table.partitioning.label().alias("folder")
    )
    partition_stats = by_partition.agg(
        F.min("document_id").alias("first_id"),
        F.max("document_id").alias("last_id"),
        count("*").alias("documents"),
        F.min("issued_at").alias("first_issued_at"),
        F.max("issued_at").alias("last_issued_at"),
    )
    return with_row_number(partition_stats, ["folder"], name="range_no").drop("folder")
