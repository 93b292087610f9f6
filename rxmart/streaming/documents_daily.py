"""Incremental updates to the daily document fact table from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from rxmart.functions.text import is_yes
from rxmart.operators.merge import upsert
from rxmart.scope import Periods
from rxmart.sources import Source
from rxmart.storage import Store
from rxmart.streaming.runner import (
    MicroBatch,
    build_stream_marker,
    is_published_by_stream,
    start_stream,
)
from rxmart.streaming.versions import DocumentVersions
from rxmart.tables import DOCUMENTS_DAILY

DOCUMENT_VERSIONS = DocumentVersions(
    "daily_documents",
    "day date, state string, type_code int, signed string, cancelled string",
)


def follow_documents_daily(
    changes: DataFrame, source: Source, store: Store, every: str | None = None
) -> StreamingQuery:
    """Bootstrap from the source documents, then overwrite the days affected by each batch.

    The old and new day of each changed document are recomputed from the latest stored versions, so
    the result is independent of the fact table's previous contents. If another job writes to the
    table, the stream rebuilds it from the source and the changes processed so far.
    """

    def rebuild_if_needed() -> None:
        snapshot = store.open(DOCUMENTS_DAILY)
        if not is_published_by_stream(snapshot):
            counts_df = _counts(DOCUMENT_VERSIONS.start_from(source, store))
            marks = {
                **store.open(DOCUMENT_VERSIONS.revised).marks,
                **build_stream_marker(snapshot),
            }
            snapshot.stage(counts_df, marks=marks).publish()

    def process_batch(batch: MicroBatch) -> None:
        rebuild_if_needed()
        deltas_df = DOCUMENT_VERSIONS.moves(source, batch)
        affected_days = Periods.of_days(
            day for (day,) in deltas_df.select("day").distinct().collect()
        )
        updates_df = deltas_df.filter(col("sign") == 1).drop("sign")
        counts_df = _counts(
            upsert(
                DOCUMENT_VERSIONS.latest_during(store, affected_days),
                updates_df,
                ["document_id"],
            )
        )
        batch.replace_days(DOCUMENTS_DAILY, affected_days, counts_df)
        DOCUMENT_VERSIONS.record(batch, deltas_df)

    rebuild_if_needed()
    return start_stream(changes, store, DOCUMENTS_DAILY.name, process_batch, every)


def _counts(versions_df: DataFrame) -> DataFrame:
    flag_counts = [
        count_if(is_yes(flag)).alias(flag) for flag in ("signed", "cancelled")
    ]
    return versions_df.groupBy(*DOCUMENTS_DAILY.keys).agg(
        count("*").alias("documents"), *flag_counts
    )
