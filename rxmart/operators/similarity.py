"""Exact similarity joins between texts and names that prune candidates to avoid a cross join."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    levenshtein,
    lit,
    log,
    regexp_extract_all,
    sequence,
    sqrt,
    struct,
    substring,
    when,
)

from rxmart.functions.numbers import floor_div, zero_if_null
from rxmart.operators.lookups import get_shuffle_partitions
from rxmart.storage.scratch import materialize

# Weight of a trigram that occurs in at most one name.
_WEIGHT_SCALE = 1000


def _distinct_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate texts and repartition to prevent AQE coalescing, as each text fans out ~100x."""
    return (
        texts.select("text")
        .distinct()
        .repartition(get_shuffle_partitions(texts), "text")
    )


def edit_distance_join(
    texts: DataFrame, names: DataFrame, max_distance: int
) -> DataFrame:
    """Return all (`text`, `name`) pairs within `max_distance` edits, with their `distance`.

    Uses Pass-Join (Li, Deng, Wang and Feng, 2011). Each name is split into `max_distance + 1`
    segments, so a matching text must contain at least one unchanged, within a bounded shift.
    Texts are joined on those few substrings, and distance is computed only for the candidates.
    """
    num_segments = max_distance + 1

    def extract_segment(column: str, shift: Column | int) -> Column:
        length, part = col("length"), col("part")
        start = floor_div(length * part, num_segments)
        end = floor_div(length * (part + 1), num_segments)
        in_bounds = (start + shift >= 0) & (end + shift <= F.length(column))
        return when(in_bounds, substring(column, start + shift + 1, end - start)).alias(
            "segment"
        )

    segment_index = names.select(
        "name",
        F.length("name").alias("length"),
        explode(sequence(lit(0), lit(max_distance))).alias("part"),
    ).select("*", extract_segment("name", 0))

    # The first unchanged segment has at most `part` edits before it and `max_distance - part` after.
    probe_structs = ", ".join(
        f"named_struct('longer', {length_diff}, 'part', {part}, 'shift', {shift})"
        for length_diff in range(-max_distance, max_distance + 1)
        for part in range(num_segments)
        for shift in range(-part, part + 1)
        if abs(length_diff - shift) <= max_distance - part
    )
    probes = (
        _distinct_texts(texts)
        .select("text", expr(f"inline(array({probe_structs}))"))
        .withColumn("length", F.length("text") - col("longer"))
        .select("text", "length", "part", extract_segment("text", col("shift")))
    )
    return (
        probes.join(segment_index, ["length", "part", "segment"])
        .select(
            "text", "name", levenshtein("text", "name", max_distance).alias("distance")
        )
        .filter(col("distance") >= 0)
        .distinct()
    )


def _pad_text(text_col: str) -> Column:
    return concat(lit("  "), text_col, lit("  "))


def _explode_trigrams(df: DataFrame, text_col: str) -> DataFrame:
    """Return one row per distinct trigram of each text, padded to capture its start and end."""
    trigrams = regexp_extract_all(_pad_text(text_col), lit(r"(?s)(?=(...))."))
    return df.select(text_col, explode(array_distinct(trigrams)).alias("trigram"))


@dataclass(frozen=True)
class TrigramIndex:
    """Inverted index of names by weighted trigram, for cosine similarity search.

    Rarer trigrams have higher weights. A name's most common trigrams are excluded from `postings`
    as long as they cannot reach the threshold on their own (prefix filtering from Bayardo, Ma and
    Srikant's All-Pairs, 2007). A common suffix alone therefore generates no candidate pairs, and
    no matches are lost.
    """

    weights: DataFrame
    postings: DataFrame
    names: DataFrame
    threshold: float

    @classmethod
    def fit(cls, names: DataFrame, threshold: float) -> TrigramIndex:
        """Compute trigram weights and build the index from a table of distinct `name` values."""
        trigrams = _explode_trigrams(names, "name")
        # Integer weights keep the sums exact regardless of row order.
        weight = ceil(_WEIGHT_SCALE / (1 + log("count") / 2)).alias("weight")
        weights = trigrams.groupBy("trigram").count().select("trigram", weight)
        name_window = Window.partitionBy("name")
        name_weight = F.sum("weight").over(name_window)
        cumulative_weight = F.sum("weight").over(
            name_window.orderBy("weight", "trigram")
        )
        entries = trigrams.join(weights, "trigram").withColumns(
            {
                "name_weight": name_weight,
                "common": cumulative_weight < name_weight * threshold**2,
            }
        )
        entries = materialize(entries, "trigram-index")
        is_common = col("common")
        return cls(
            weights=entries.select("trigram", "weight").distinct(),
            postings=entries.filter(~is_common).select("trigram", "name"),
            names=entries.groupBy("name", "name_weight").agg(
                collect_list(when(is_common, struct("trigram", "weight"))).alias(
                    "common"
                ),
                zero_if_null(F.sum(when(is_common, col("weight")))).alias(
                    "common_weight"
                ),
            ),
            threshold=threshold,
        )

    def matches(self, texts: DataFrame) -> DataFrame:
        """Return all (`text`, `name`) pairs whose `similarity` is at least the threshold."""
        trigrams = (
            _explode_trigrams(_distinct_texts(texts), "text")
            .join(self.weights, "trigram", "left")
            .fillna(_WEIGHT_SCALE, ["weight"])
            .withColumn("text_weight", F.sum("weight").over(Window.partitionBy("text")))
        )
        candidates = (
            trigrams.join(self.postings, "trigram")
            .groupBy("text", "text_weight", "name")
            .agg(F.sum("weight").alias("shared"))
            .join(self.names, "name")
        )
        norm = sqrt(col("text_weight") * col("name_weight"))
        common_matches = F.filter(
            "common", lambda entry: _pad_text("text").contains(entry["trigram"])
        )
        shared_weight = aggregate(
            common_matches, "shared", lambda acc, entry: acc + entry["weight"]
        )
        return (
            candidates.filter(
                (col("shared") + col("common_weight")) / norm >= self.threshold
            )
            .select("text", "name", (shared_weight / norm).alias("similarity"))
            .filter(col("similarity") >= self.threshold)
        )
