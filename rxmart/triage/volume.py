"""Compare each doctor's daily document volume with that of all doctors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    isnotnull,
    percentile_approx,
    when,
)

from rxmart import tables
from rxmart.functions.text import is_yes
from rxmart.markers import ALL_STATES
from rxmart.mart import Mart
from rxmart.operators.merge import sum_by_key
from rxmart.operators.totals import with_totals
from rxmart.scope import FULL_SCOPE, Scope

# Severity thresholds, as multiples of the daily average.
SEVERITY_MULTIPLIERS = (2, 3, 5)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def flag_high_volume_days(mart: Mart, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Return doctor-days whose volume reaches a threshold multiple of that day's issuer average."""
    keys = ["day", "doctor_id"]
    volumes = sum_by_key(
        mart.rows(tables.DOCTOR_DAILY, *keys, "documents", scope=scope), keys
    )
    daily_totals = volumes.groupBy("day").agg(
        F.sum("documents").alias("day_total"), count("*").alias("issuers")
    )
    # Multiply by the issuer count instead of dividing by it to keep the comparison exact.
    scaled = col("documents") * col("issuers")
    day_total = col("day_total")
    severities = [
        when(scaled >= day_total * multiplier, multiplier)
        for multiplier in SEVERITY_MULTIPLIERS
    ]
    # Safe to broadcast: one row per calendar day, regardless of document volume.
    scored = volumes.join(broadcast(daily_totals), "day").select(
        *keys,
        "documents",
        (day_total / col("issuers")).alias("expected"),
        (scaled / day_total).alias("ratio"),
        greatest(*severities).alias("severity"),
    )
    return scored.filter(isnotnull("severity"))


def compute_daily_volume_quantiles(
    mart: Mart, scope: Scope = FULL_SCOPE, accuracy: int = 10_000
) -> DataFrame:
    """Compute quantiles of signed documents per doctor-day, per state and across all states.

    These show how high a peak day must be to be an outlier. The quantiles come from a mergeable
    sketch with a rank error of at most 1 / `accuracy`; the count and the maximum are exact.
    """
    rows = mart.rows(
        tables.EMISSIONS, "doctor_id", "day", "state", "signed", scope=scope
    )
    volumes = with_totals(
        rows.filter(is_yes("signed")),
        ["doctor_id", "day"],
        {"state": ALL_STATES},
        count("*").alias("documents"),
    )
    estimates = percentile_approx("documents", list(QUANTILES.values()), accuracy)
    return volumes.groupBy("state").agg(
        count("*").alias("doctor_days"),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        F.max("documents").alias("max_documents"),
    )
