"""Map prescribed medication text to its active ingredient and therapeutic category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, lit

from rxmart import tables
from rxmart.mart import Mart
from rxmart.plans.inputs import PlanInputs


def build_lookup_batch(entries: DataFrame, batch_no: int) -> DataFrame:
    """Build lookup table rows from curated `code` and `label` pairs, dropping null labels."""
    labelled_entries = entries.filter(isnotnull("label"))
    return labelled_entries.select("code", "label", lit(batch_no).alias("batch_no"))


def synonyms(inputs: PlanInputs) -> DataFrame:
    return build_lookup_batch(inputs.source.code_list("synonym"), 1)


def categories(inputs: PlanInputs) -> DataFrame:
    return build_lookup_batch(inputs.source.code_list("category"), 1)


def with_ingredient(df: DataFrame, mart: Mart) -> DataFrame:
    """Add the `ingredient` of each `medication` and a `mapped` flag for synonym matches.

    Unmatched medications fall back to their own text. The lookup is not recursive: the table
    contains chains and cycles, and following them would override the curated mappings.
    """
    synonym_lookup = mart.rows(tables.SYNONYMS, "code", "label").toDF(
        "medication", "ingredient"
    )
    return df.join(synonym_lookup, "medication", "left").withColumns(
        {
            "mapped": isnotnull("ingredient"),
            "ingredient": coalesce("ingredient", "medication"),
        }
    )


def with_category(df: DataFrame, mart: Mart) -> DataFrame:
    """Add the `category` of each `ingredient`, defaulting to an empty string."""
    category_lookup = mart.rows(tables.CATEGORIES, "code", "label").toDF(
        "ingredient", "category"
    )
    return df.join(category_lookup, "ingredient", "left").fillna("", ["category"])
