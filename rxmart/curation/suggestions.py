"""Suggest entries for the synonym table using fuzzy matching.

Many texts differ only in dose, so each distinct segment is matched once and the result is joined
back to the texts. Skewed segments are salted for that join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    posexplode,
    split,
    transform,
    trim,
)

from rxmart.curation.texts import get_known_names, get_unmapped_texts
from rxmart.functions.text import without_dose
from rxmart.operators.lookups import skew_join
from rxmart.operators.ranking import min_row_per_group
from rxmart.operators.similarity import TrigramIndex, edit_distance_join
from rxmart.plans import LiveMart
from rxmart.storage.scratch import materialize

MAX_EDIT_DISTANCE = 2
MIN_SIMILARITY = 0.5


def find_synonym_candidates(
    live: LiveMart, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Match unmapped texts, ignoring dose, to the nearest known name within `max_edits` edits."""
    known_names = get_known_names(live)
    unmapped = materialize(get_unmapped_texts(live), "texts")
    texts = unmapped.withColumn("text", without_dose("medication"))
    candidates = edit_distance_join(texts, known_names, max_edits)
    best_matches = min_row_per_group(candidates, ["text"], ["distance", "name"]).join(
        known_names, "name"
    )
    best_matches = materialize(
        best_matches.select("text", "name", "ingredient", "distance"), "nearest-names"
    )
    return skew_join(texts, best_matches).select(
        "medication",
        col("name").alias("matched_name"),
        "ingredient",
        "distance",
        "items",
    )


def _explode_segments(df: DataFrame, text_col: str) -> DataFrame:
    """Split text on commas, dashes and doses into one row per `segment`, indexed by `place`."""
    parts = transform(split(text_col, r" - |, | [0-9]\S*"), lambda part: trim(part))
    return df.select("*", posexplode(array_remove(parts, "")).alias("place", "segment"))


@dataclass(frozen=True)
class IngredientModel:
    """Predicts a text's ingredient from the nearest known name by trigram similarity.

    Handles transposed letters, missing words and alternative salts, which exceed a small edit
    distance, and learns from the curated names which segments distinguish one drug from another.
    """

    index: TrigramIndex
    ingredients: DataFrame

    @classmethod
    def fit(
        cls, examples: DataFrame, min_similarity: float = MIN_SIMILARITY
    ) -> IngredientModel:
        """Fit the model on (`name`, `ingredient`) pairs.

        Each example's drug name is the segment associated with the fewest ingredients, since
        generic notes occur with many. Ties go to the earliest segment. If examples with the same
        drug name conflict, one whose full name equals it takes precedence, then the majority vote.
        """
        segments = _explode_segments(examples.select("name", "ingredient"), "name")
        ingredient_counts = segments.groupBy("segment").agg(
            count_distinct("ingredient").alias("spread")
        )
        is_full_name = col("segment") == col("name")
        drug_name_segments = min_row_per_group(
            segments.join(ingredient_counts, "segment"),
            ["name", "ingredient"],
            ["spread", "place"],
        )
        votes = drug_name_segments.groupBy("segment", "ingredient").agg(
            count_if(is_full_name).alias("own"), count("*").alias("votes")
        )
        order_by = [-col("own"), -col("votes"), "ingredient"]
        top_ingredients = min_row_per_group(votes, ["segment"], order_by).select(
            "segment", "ingredient"
        )
        ingredients = materialize(
            top_ingredients.toDF("name", "ingredient"), "ingredients"
        )
        return cls(TrigramIndex.fit(ingredients, min_similarity), ingredients)

    def predict(self, texts: DataFrame) -> DataFrame:
        """Add the predicted `ingredient` and its `confidence` (similarity) for each `medication`.

        Uses the best match across all segments of a text, breaking ties by earliest position.
        Both columns are null if no segment meets the similarity threshold.
        """
        segments = _explode_segments(texts.select("medication"), "medication")
        segments = segments.withColumnRenamed("segment", "text")
        similarity_desc = -col("similarity")
        nearest_names = min_row_per_group(
            self.index.matches(segments), ["text"], [similarity_desc, "name"]
        )
        predictions = nearest_names.join(self.ingredients, "name").select(
            "text", "ingredient", "similarity"
        )
        scored_segments = skew_join(segments, materialize(predictions, "predictions"))
        best_matches = min_row_per_group(
            scored_segments, ["medication"], [similarity_desc, "place"]
        )
        return texts.join(best_matches, "medication", "left").select(
            *texts.columns, "ingredient", col("similarity").alias("confidence")
        )


def suggest_ingredients(live: LiveMart) -> DataFrame:
    """Predict an ingredient for each unmapped text, using a model fitted on the curated names."""
    model = IngredientModel.fit(get_known_names(live))
    return model.predict(materialize(get_unmapped_texts(live), "texts"))
