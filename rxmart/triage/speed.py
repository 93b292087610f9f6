"""Detect documents issued faster than a consultation would allow.

A person's registrations are combined, since one person cannot work in two places at once.
Cancelled documents are excluded, since correcting a mistake is quick and harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull

from rxmart.functions.dates import MICROS_PER_SECOND, from_micros, to_micros
from rxmart.functions.numbers import zero_if_null
from rxmart.functions.text import is_yes
from rxmart.operators.timeline import (
    time_cell,
    max_rolling_count,
    max_rolling_distinct,
    runs,
)
from rxmart.plans import LiveMart
from rxmart.plans.documents import documents
from rxmart.scope import FULL_SCOPE
from rxmart.storage.scratch import ScratchFolder, materialize


def timeline(live: LiveMart) -> DataFrame:
    """Return one event per document: its issuer (`key`), `time` and patient (`item`).

    Each analysis reads the events twice, so it materializes them until its result is written.
    """
    rows = documents(live, ["person_id", "patient_id", "cancelled"], FULL_SCOPE)
    return rows.filter(~is_yes("cancelled") & isnotnull("person_id")).select(
        col("person_id").alias("key"),
        to_micros(col("issued_at")).alias("time"),
        col("patient_id").alias("item"),
    )


def issuing_bursts(
    live: LiveMart, gap_seconds: int = 5, min_documents: int = 10
) -> DataFrame:
    """Sessionize each person's documents into bursts, with document and distinct patient counts."""
    gap_micros = gap_seconds * MICROS_PER_SECOND
    with ScratchFolder(live.spark, "timeline") as scratch:
        events = scratch.save(timeline(live))
        bursts = (
            events.select("*", time_cell(gap_micros))
            .join(
                scratch.save(runs(events, gap_micros, min_documents)), ["key", "cell"]
            )
            .groupBy(col("key").alias("person_id"), "run")
            .agg(
                from_micros(F.min("time")).alias("started_at"),
                from_micros(F.max("time")).alias("ended_at"),
                count("*").alias("documents"),
                count_distinct("item").alias("patients"),
            )
        )
        return materialize(bursts.drop("run"), "bursts")


def compute_peak_issuing_rate(
    live: LiveMart, document_window_seconds: int = 60, patient_window_seconds: int = 300
) -> DataFrame:
    """Compute each person's peak document and distinct patient counts over rolling windows."""
    with ScratchFolder(live.spark, "timeline") as scratch:
        events = scratch.save(timeline(live))
        document_peaks = max_rolling_count(
            events, document_window_seconds * MICROS_PER_SECOND
        )
        patient_peaks = max_rolling_distinct(
            events, patient_window_seconds * MICROS_PER_SECOND
        )
        peaks = document_peaks.join(
            patient_peaks.toDF("key", "patients"), "key", "left"
        ).select(
            col("key").alias("person_id"),
            col("peak").alias("peak_documents"),
            from_micros("time").alias("peak_at"),
            zero_if_null("patients").alias("peak_patients"),
        )
        return materialize(peaks, "peak-rates")
