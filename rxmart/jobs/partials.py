"""Update the daily fact table from per-batch partial counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rxmart.functions.numbers import floor_div
from rxmart.operators.merge import sum_by_key
from rxmart.plans import LiveMart
from rxmart.plans.facts import every_document
from rxmart.scope import FULL_SCOPE
from rxmart.sources import Source
from rxmart.sources.ranges import IDS_PER_BATCH
from rxmart.storage import Store
from rxmart.storage.keyed import merge_partials
from rxmart.tables import DOCUMENTS_DAILY


def compute_partial_counts(source: Source, batch_ids: int = IDS_PER_BATCH) -> DataFrame:
    """Compute the daily fact table's counts for each batch of document ids."""
    documents = every_document(
        LiveMart(source), ["document_id", *DOCUMENTS_DAILY.columns], FULL_SCOPE
    )
    batched_df = documents.withColumn("batch", floor_div(col("document_id"), batch_ids))
    return sum_by_key(batched_df.drop("document_id"), ["batch", *DOCUMENTS_DAILY.keys])


def merge_daily_counts(store: Store, partial_counts: DataFrame) -> DataFrame:
    """Sum and upsert the partial counts, and return the fact table with a `stale` flag.

    An upsert never deletes rows, so keys missing from the partial counts keep their old values
    and are flagged as stale.
    """
    keys = list(DOCUMENTS_DAILY.keys)
    totals = merge_partials(store, DOCUMENTS_DAILY, partial_counts)
    updated_keys = totals.select(*keys, lit(False).alias("stale"))
    return (
        store.read(DOCUMENTS_DAILY)
        .join(updated_keys, keys, "left")
        .fillna(True, ["stale"])
    )
