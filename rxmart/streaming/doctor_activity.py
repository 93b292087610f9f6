"""Streaming audit metrics per doctor, computed from newly issued documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from rxmart.functions.numbers import total
from rxmart.operators.lookups import narrow_to_batch
from rxmart.operators.merge import union_by_name, filter_new_rows
from rxmart.plans import LiveMart
from rxmart.plans.facts import doctor_documents
from rxmart.scope import FULL_SCOPE
from rxmart.sources import Source
from rxmart.storage import Store, Table
from rxmart.streaming.runner import MicroBatch, start_stream
from rxmart.tables import BY_DOCTOR_ID

DOCTOR_ACTIVITY = Table(
    "doctor_activity",
    "doctor_id bigint, documents bigint, patients bigint, first_day date, last_day date",
    ("doctor_id",),
    BY_DOCTOR_ID,
)
PATIENTS_SEEN = Table(
    "doctor_patients_seen",
    "doctor_id bigint, patient_id bigint",
    ("doctor_id", "patient_id"),
    BY_DOCTOR_ID,
)


def follow_doctor_activity(
    documents: DataFrame, source: Source, store: Store, every: str | None = None
) -> StreamingQuery:
    """Update each doctor's document count, distinct patients and first and last day per batch.

    Distinct patient counts are exact. State is stored as one row per doctor-patient pair rather
    than an array per doctor, and each batch reads only its own doctors' pairs to find new ones.
    """
    store.create(DOCTOR_ACTIVITY)
    store.create(PATIENTS_SEEN)

    def process_batch(batch: MicroBatch) -> None:
        mart = LiveMart(source.around(batch.rows))
        activity_df = batch.scratch.save(
            doctor_documents(mart, ["patient_id", "day"], FULL_SCOPE)
            .groupBy(*PATIENTS_SEEN.keys)
            .agg(
                count("*").alias("documents"),
                F.min("day").alias("first_day"),
                F.max("day").alias("last_day"),
            )
        )
        pairs_df = activity_df.select(*PATIENTS_SEEN.keys).filter(
            isnotnull("patient_id")
        )
        snapshot = store.open(PATIENTS_SEEN)
        seen_pairs_df = narrow_to_batch(
            snapshot.read(snapshot.partitions_of(pairs_df)), pairs_df, "doctor_id"
        )
        new_pairs_df = filter_new_rows(seen_pairs_df, pairs_df, PATIENTS_SEEN.keys)
        new_patients_df = new_pairs_df.withColumn("patients", lit(1))
        batch.rewrite(
            DOCTOR_ACTIVITY,
            activity_df,
            lambda df: _merge_activity(df, activity_df, new_patients_df),
        )
        # Append the pairs last so that a retried batch still identifies the same pairs as new.
        batch.append(PATIENTS_SEEN, new_pairs_df)

    stream_df = documents.select("document_id", "visit_id", "issued_at")
    return start_stream(stream_df, store, DOCTOR_ACTIVITY.name, process_batch, every)


def _merge_activity(*dfs: DataFrame) -> DataFrame:
    return (
        union_by_name(dfs)
        .groupBy("doctor_id")
        .agg(
            total("documents"),
            total("patients"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
