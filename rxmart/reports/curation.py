"""Standard reports for curating the medication lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxmart.curation import checks, suggestions
from rxmart.reports.presets import create_live_mart


def medication_category_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return prescribed item counts and synonym coverage per therapeutic category."""
    return checks.category_coverage(create_live_mart(spark, source_dir))


def medications_against_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the curated ingredient of each medication text that matches a registered product."""
    return checks.validate_against_registry(create_live_mart(spark, source_dir))


def synonym_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find chains and cycles in the synonym table and count the items each entry affects."""
    return checks.resolve_synonym_chains(create_live_mart(spark, source_dir))


def synonym_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find unmapped texts within edit distance 2 of a known name after stripping the dose."""
    return suggestions.find_synonym_candidates(create_live_mart(spark, source_dir))


def learn_ingredient_from_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the active ingredient for every unmapped medication text."""
    return suggestions.suggest_ingredients(create_live_mart(spark, source_dir))
