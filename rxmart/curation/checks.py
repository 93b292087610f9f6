"""Coverage and consistency checks for the curated medication lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    contains,
    count,
    count_distinct,
    isnull,
    when,
)

from rxmart import tables
from rxmart.curation.texts import get_prescribed_texts
from rxmart.functions.numbers import zero_if_null, total
from rxmart.functions.text import medication_text
from rxmart.markers import NOT_INFORMED
from rxmart.operators.graph import resolve_chains
from rxmart.operators.shares import share_of_total
from rxmart.plans import LiveMart
from rxmart.plans.medications import with_category, with_ingredient
from rxmart.sources.registry import parse_registry_records
from rxmart.storage.scratch import ScratchFolder


def category_coverage(live: LiveMart) -> DataFrame:
    """Count total and synonym-mapped prescribed items per therapeutic category."""
    texts = with_category(with_ingredient(get_prescribed_texts(live), live), live)
    per_category = texts.groupBy("category").agg(
        total("items"),
        zero_if_null(F.sum(when(col("mapped"), col("items")))).alias("mapped_items"),
        count("*").alias("texts"),
        count_distinct("ingredient").alias("ingredients"),
    )
    return share_of_total(per_category, "items")


def validate_against_registry(live: LiveMart) -> DataFrame:
    """Validate the curated ingredient of each prescribed text that matches a registered product.

    A text is `confirmed` if any registry record for the product lists its curated ingredient.
    Records are checked and aggregated before joining to the prescribed texts, so a product with
    many registrations does not fan out the join.
    """
    records = parse_registry_records(live.source.table("drug_registry_records")).select(
        medication_text("product_name").alias("medication"),
        medication_text("ingredient").alias("declared"),
    )
    products = (
        with_ingredient(records, live)
        .groupBy("medication", "ingredient")
        .agg(
            count("*").alias("registry_records"),
            bool_or(contains("declared", "ingredient")).alias("confirmed"),
        )
    )
    return (
        get_prescribed_texts(live)
        .join(products, "medication")
        .filter(col("medication") != NOT_INFORMED)
        .select("medication", "items", "registry_records", "ingredient", "confirmed")
    )


def resolve_synonym_chains(live: LiveMart) -> DataFrame:
    """Resolve each synonym transitively to its final ingredient and count the affected items.

    Rankings apply the synonym table only once, so a multi-hop or cyclic entry splits an
    ingredient's items across several names.
    """
    synonyms = live.rows(tables.SYNONYMS, "code", "label")
    scratch = ScratchFolder.lasting(live.spark, "chains")
    resolved_chains = resolve_chains(synonyms, scratch).withColumnRenamed(
        "node", "code"
    )
    item_counts = get_prescribed_texts(live).withColumnRenamed("medication", "code")
    return (
        synonyms.join(resolved_chains, "code")
        .join(item_counts, "code", "left")
        .select(
            "code",
            "label",
            col("end").alias("final_ingredient"),
            col("hops").cast("int"),
            isnull("end").alias("reaches_cycle"),
            zero_if_null("items").alias("items"),
        )
    )
