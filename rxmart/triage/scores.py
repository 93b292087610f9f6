"""Compute one anomaly score per doctor so that auditors do not have to compare four rankings."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log1p,
    percentile,
    sqrt,
    struct,
    when,
)

from rxmart import tables
from rxmart.functions.dates import MICROS_PER_SECOND, to_micros
from rxmart.functions.text import is_yes
from rxmart.operators.timeline import max_rolling_count
from rxmart.plans import LiveMart
from rxmart.plans.facts import doctor_documents
from rxmart.scope import FULL_SCOPE, Scope
from rxmart.storage.scratch import ScratchFolder, materialize

SIGNALS = ("documents", "patients", "peak_day_documents", "peak_minute_documents")

# Z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816

# Floor the spread so a doubling is at most two standard deviations, even for near-constant signals.
_MIN_SPREAD = math.log(2) / 2


class SignalBaseline(NamedTuple):
    """The centre and spread of a signal on the log(1 + value) scale."""

    centre: float
    spread: float


def compute_audit_signals(live: LiveMart, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Compute the four audit signals for each registered doctor who issued documents.

    The signals are total documents, distinct patients, peak signed documents per day, and peak
    non-cancelled documents in a rolling one-minute window.
    """
    columns = ("day", "issued_at", "patient_id", "signed", "cancelled")
    with ScratchFolder(live.spark, "signals") as scratch:
        documents = scratch.save(doctor_documents(live, columns, scope))
        document_counts = (
            documents.groupBy("doctor_id", "day")
            .agg(count("*").alias("all"), count_if(is_yes("signed")).alias("signed"))
            .groupBy("doctor_id")
            .agg(
                F.sum("all").alias("documents"),
                F.max("signed").alias("peak_day_documents"),
            )
        )
        patient_counts = documents.groupBy("doctor_id").agg(
            count_distinct("patient_id").alias("patients")
        )
        events = documents.filter(~is_yes("cancelled")).select(
            col("doctor_id").alias("key"), to_micros(col("issued_at")).alias("time")
        )
        peak_rates = max_rolling_count(events, 60 * MICROS_PER_SECOND).select(
            col("key").alias("doctor_id"), col("peak").alias("peak_minute_documents")
        )
        signals = (
            document_counts.join(patient_counts, "doctor_id")
            .join(peak_rates, "doctor_id", "left")
            .join(live.rows(tables.DIM_DOCTOR, "doctor_id"), "doctor_id", "left_semi")
        )
        return materialize(signals.select("doctor_id", *SIGNALS).fillna(0), "signals")


def fit_baseline(signals: DataFrame) -> dict[str, SignalBaseline]:
    """Fit each signal's baseline from its median and 90th percentile across all doctors.

    Unlike the mean and variance, these statistics are robust to the outliers being detected.
    Signals are low-cardinality counts, so exact percentiles are cheap.
    """
    percentiles = signals.agg(
        *[percentile(name, [0.5, 0.9]) for name in SIGNALS]
    ).first()
    baseline = {}
    for name, values in zip(SIGNALS, percentiles):
        median, p90 = map(math.log1p, values or (0, 0))
        baseline[name] = SignalBaseline(
            median, max((p90 - median) / _P90_Z_SCORE, _MIN_SPREAD)
        )
    return baseline


def score_against_baseline(
    signals: DataFrame, baseline: Mapping[str, SignalBaseline]
) -> DataFrame:
    """Add `score`, the L2 norm of the z-scores, and `leading_signal`, its largest contributor.

    Negative z-scores are clipped to 0, so a doctor at or below the median on every signal scores
    0, and increasing a signal never lowers the score.
    """
    z_scores = {
        name: greatest((log1p(name) - stats.centre) / stats.spread, lit(0.0))
        for name, stats in baseline.items()
    }
    score = F.round(sqrt(sum(z * z for z in z_scores.values())), 4)
    leading_signal = greatest(
        *[
            struct(z.alias("by"), lit(name).alias("name"))
            for name, z in z_scores.items()
        ]
    )
    return signals.withColumn("score", score).withColumn(
        "leading_signal", when(col("score") > 0, leading_signal["name"])
    )


def compute_anomaly_scores(live: LiveMart, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Score every issuing doctor against a baseline fitted on all of them."""
    signals = compute_audit_signals(live, scope)
    return score_against_baseline(signals, fit_baseline(signals))
