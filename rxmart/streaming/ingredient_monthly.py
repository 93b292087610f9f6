"""Monthly prescribed items per active ingredient, from the stream of prescription lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rxmart.operators.lookups import narrow_to_batch
from rxmart.operators.merge import add_counts, sum_by_key
from rxmart.plans import LiveMart
from rxmart.plans.medications import with_category, with_ingredient
from rxmart.sources import Source
from rxmart.storage import ByCalendar, Store, Table
from rxmart.streaming.runner import MicroBatch, start_stream
from rxmart.tables import MEDICATION_MONTHLY

INGREDIENT_MONTHLY = Table(
    "ingredient_monthly",
    "month string, ingredient string, category string, items bigint",
    ("month", "ingredient"),
    ByCalendar("month", "month"),
)


def follow_ingredient_monthly(
    lines: DataFrame, source: Source, store: Store, every: str | None = None
) -> StreamingQuery:
    """Add each batch's prescription lines to the totals for their documents' issue months.

    Documents and lookup tables are reloaded for every batch. A line is skipped if its document
    has not arrived by then.
    """
    store.create(INGREDIENT_MONTHLY)
    keys = INGREDIENT_MONTHLY.keys

    def process_batch(batch: MicroBatch) -> None:
        documents_df = narrow_to_batch(
            source.table("issued_documents"), batch.rows, "document_id"
        )
        mart = LiveMart(
            source.replacing(
                prescription_lines=batch.rows, issued_documents=documents_df
            )
        )
        items_df = with_ingredient(
            mart.rows(MEDICATION_MONTHLY, "month", "medication", "items"), mart
        )
        deltas_df = batch.scratch.save(
            sum_by_key(items_df.select(*keys, "items"), keys)
        )
        batch.rewrite(
            INGREDIENT_MONTHLY,
            deltas_df,
            lambda existing_df: with_category(
                add_counts(existing_df.drop("category"), deltas_df, keys), mart
            ),
        )

    return start_stream(lines, store, INGREDIENT_MONTHLY.name, process_batch, every)
