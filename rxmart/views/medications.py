"""Prescription rankings by free-text medication name or by active ingredient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from rxmart import tables
from rxmart.functions.numbers import total
from rxmart.markers import ALL_STATES, ALL_TYPES
from rxmart.mart import Mart
from rxmart.operators.merge import sum_by_key
from rxmart.operators.ranking import top_k, top_k_per_group
from rxmart.operators.totals import Level, select_level
from rxmart.plans.medications import with_category, with_ingredient
from rxmart.scope import FULL_SCOPE, Scope

DISPLAY_LIMIT = 15

_LEVEL_COLUMNS = ("state", "type_code")


def _sum_items_by_medication(mart: Mart, scope: Scope) -> DataFrame:
    monthly_df = mart.rows(
        tables.MEDICATION_MONTHLY, "medication", "items", scope=scope
    )
    return sum_by_key(monthly_df, ["medication"])


def top_medications(
    mart: Mart, scope: Scope = FULL_SCOPE, limit: int = DISPLAY_LIMIT
) -> DataFrame:
    """Return the most prescribed medications and their categories for the period's whole months."""
    top_df = top_k(
        _sum_items_by_medication(mart, scope), [desc("items"), "medication"], limit
    )
    enriched_df = with_category(with_ingredient(top_df, mart), mart)
    return enriched_df.select("position", "medication", "category", "items")


def top_ingredients(
    mart: Mart, scope: Scope = FULL_SCOPE, limit: int = DISPLAY_LIMIT
) -> DataFrame:
    """Return the most prescribed ingredients, merging brands and misspellings before ranking."""
    medications_df = with_ingredient(_sum_items_by_medication(mart, scope), mart)
    by_ingredient_df = medications_df.groupBy("ingredient").agg(total("items"))
    top_df = top_k(by_ingredient_df, [desc("items"), "ingredient"], limit)
    return with_category(top_df, mart).select(
        "position", "ingredient", "category", "items"
    )


def _read_stored_ranking(
    mart: Mart, state: str | Level | None, type_code: int | Level | None
) -> DataFrame:
    state_ranking_df = select_level(
        mart.table(tables.SNAP_MEDICATION_TOP), "state", state, ALL_STATES
    )
    return with_ingredient(
        select_level(state_ranking_df, "type_code", type_code, ALL_TYPES), mart
    )


def top_medications_all_time(
    mart: Mart,
    state: str | Level | None = None,
    type_code: int | Level | None = None,
    limit: int = DISPLAY_LIMIT,
) -> DataFrame:
    """Return the top rows of the all-time snapshot. An omitted filter selects the total level."""
    top_df = _read_stored_ranking(mart, state, type_code).filter(
        col("position") <= limit
    )
    enriched_df = with_category(top_df, mart)
    return enriched_df.select(
        *_LEVEL_COLUMNS, "position", "medication", "category", "items"
    )


def top_ingredients_all_time(
    mart: Mart,
    state: str | Level | None = None,
    type_code: int | Level | None = None,
    limit: int = DISPLAY_LIMIT,
) -> DataFrame:
    """Return the top ingredients by re-aggregating the all-time ranking snapshot.

    This is fast but undercounts, because the snapshot holds only the top medication names. Use
    `top_ingredients` without a period for exact counts.
    """
    medications_df = _read_stored_ranking(mart, state, type_code)
    by_ingredient_df = medications_df.groupBy(*_LEVEL_COLUMNS, "ingredient").agg(
        total("items")
    )
    top_df = top_k_per_group(
        by_ingredient_df, _LEVEL_COLUMNS, [desc("items"), "ingredient"], limit
    )
    enriched_df = with_category(top_df, mart)
    return enriched_df.select(
        *_LEVEL_COLUMNS, "position", "ingredient", "category", "items"
    )
