"""Free-text medication entries from prescriptions and the curated names they map to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rxmart import tables
from rxmart.functions.text import medication_text
from rxmart.markers import NOT_INFORMED
from rxmart.operators.merge import filter_new_rows
from rxmart.plans import LiveMart


def get_prescribed_texts(live: LiveMart) -> DataFrame:
    """Count `items` per normalised `medication` text, including lines with no document."""
    raw_counts = live.source.table("prescription_lines").groupBy("medication").count()
    normalised_text = medication_text("medication").alias("medication")
    return raw_counts.groupBy(normalised_text).agg(F.sum("count").alias("items"))


def get_known_names(live: LiveMart) -> DataFrame:
    """Return a `name` to `ingredient` lookup of synonyms and the listed ingredients themselves."""
    synonyms = live.rows(tables.SYNONYMS, "code", "label").toDF("name", "ingredient")
    ingredients = (
        live.source.code_list("category")
        .select("code", "code")
        .toDF("name", "ingredient")
    )
    return synonyms.unionByName(filter_new_rows(synonyms, ingredients, ["name"]))


def get_unmapped_texts(live: LiveMart) -> DataFrame:
    """Return the non-blank prescribed texts that do not match a known name."""
    non_blank_texts = get_prescribed_texts(live).filter(
        col("medication") != NOT_INFORMED
    )
    known_names = get_known_names(live).withColumnRenamed("name", "medication")
    return filter_new_rows(known_names, non_blank_texts, ["medication"])
