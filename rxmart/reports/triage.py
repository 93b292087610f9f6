"""Standard audit triage reports over the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart.reports.presets import create_live_mart, open_store
from rxmart.triage import identity, networks, reach, scores, speed, volume


def issuing_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find bursts of ten or more documents issued by one person at most five seconds apart."""
    return speed.issuing_bursts(create_live_mart(spark, source_dir))


def peak_issuing_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each person's peak documents per minute and distinct patients per five minutes."""
    return speed.compute_peak_issuing_rate(create_live_mart(spark, source_dir))


def daily_volume_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag doctor-days with at least two, three or five times that day's average volume."""
    return volume.flag_high_volume_days(create_live_mart(spark, source_dir))


def approx_daily_volume_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily volume per doctor in each state."""
    return volume.compute_daily_volume_quantiles(create_live_mart(spark, source_dir))


def care_networks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each doctor's connected component in the graph of active doctor-institution links."""
    return networks.find_care_networks(create_live_mart(spark, source_dir))


def doctor_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute an anomaly score per doctor from volume, patients, peak day and issuing speed."""
    return scores.compute_anomaly_scores(create_live_mart(spark, source_dir))


def approx_patients_by_institution(
    spark: SparkSession, source_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Store monthly patient sketches, then estimate yearly and all-time counts from them alone."""
    store = open_store(spark, mart_dir)
    reach.load_patient_sketches(create_live_mart(spark, source_dir), store)
    return reach.estimate_patients_by_year(store)


def audit_patient_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct people per state by deduplicating patient ids on tax id."""
    return identity.summarize_patient_identity(create_live_mart(spark, source_dir))
