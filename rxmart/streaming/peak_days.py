"""Maintain each doctor's peak day of signed documents from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from rxmart.functions.text import is_yes
from rxmart.operators.lookups import narrow_to_batch
from rxmart.operators.merge import replace_groups, union_by_name, sum_by_key
from rxmart.plans.facts import get_peak_day
from rxmart.sources import Source
from rxmart.storage import Store, Table
from rxmart.streaming.runner import MicroBatch, start_stream
from rxmart.streaming.versions import DocumentVersions
from rxmart.tables import BY_DOCTOR_ID, BY_MONTH

VERSIONS = DocumentVersions(
    "signed_documents", "doctor_id bigint, day date, signed string"
)

_DDL = "doctor_id bigint, day date, documents bigint"
SIGNED_DAILY = Table("doctor_signed_days", _DDL, ("doctor_id", "day"), BY_MONTH)
CURRENT_PEAK_DAYS = Table("current_peak_days", _DDL, ("doctor_id",), BY_DOCTOR_ID)


def follow_peak_days(
    changes: DataFrame, source: Source, store: Store, every: str | None = None
) -> StreamingQuery:
    """Bootstrap from the source if needed, then update peak days for the doctors in each batch.

    A change can lower, move or remove a peak, so daily counts per doctor are also stored,
    partitioned by month. Each batch overwrites only the affected partitions.
    """
    if not (store.open(SIGNED_DAILY).exists and store.open(CURRENT_PEAK_DAYS).exists):
        snapshot = VERSIONS.start_from(source, store).withColumn("sign", lit(1))
        store.replace(SIGNED_DAILY, sum_by_key(_counts(snapshot), SIGNED_DAILY.keys))
        store.replace(
            CURRENT_PEAK_DAYS, get_peak_day(store.read(SIGNED_DAILY), ["doctor_id"])
        )

    def process_batch(batch: MicroBatch) -> None:
        changelog = VERSIONS.moves(source, batch)
        deltas = sum_by_key(_counts(changelog), SIGNED_DAILY.keys).filter(
            col("documents") != 0
        )
        deltas = batch.scratch.save(deltas)
        batch.add_counts(SIGNED_DAILY, deltas)
        batch.rewrite(
            CURRENT_PEAK_DAYS,
            deltas,
            lambda peaks: _recompute_peaks(peaks, deltas, store),
        )
        VERSIONS.record(batch, changelog)

    return start_stream(changes, store, CURRENT_PEAK_DAYS.name, process_batch, every)


def _recompute_peaks(peaks: DataFrame, deltas: DataFrame, store: Store) -> DataFrame:
    """Update peaks from the changed days, reading a doctor's history only if the peak decreased."""
    keys = list(SIGNED_DAILY.keys)
    daily = store.open(SIGNED_DAILY)
    doctors = deltas.select("doctor_id")
    unchanged = peaks.join(doctors, "doctor_id", "left_semi").join(
        deltas, keys, "left_anti"
    )
    updated = daily.read(daily.partitions_of(deltas)).join(deltas, keys, "left_semi")
    decreased = peaks.join(deltas.filter(col("documents") < 0), keys, "left_semi")
    history = narrow_to_batch(daily.read(), decreased, "doctor_id")
    candidates = union_by_name(
        [unchanged, updated, history.join(doctors, "doctor_id", "left_semi")]
    )
    return replace_groups(peaks, doctors, get_peak_day(candidates, ["doctor_id"]))


def _counts(versions: DataFrame) -> DataFrame:
    signed = versions.filter(is_yes("signed") & isnotnull("doctor_id"))
    return signed.select(
        "doctor_id", "day", col("sign").cast("long").alias("documents")
    )
