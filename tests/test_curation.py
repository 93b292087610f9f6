"""Test similarity joins against brute force and the ingredient model on held-out texts.

The drug names are synthetic and their typos are intentional.
"""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from rxmart.curation.suggestions import IngredientModel
from rxmart.operators.similarity import TrigramIndex, edit_distance_join
from rxmart.reports import curation
from rxmart.reports.common_sql import WITH
from tests.comparison import assert_same_rows, connect


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def words(seed: int, count: int, length_limit: int) -> list[str]:
    rng = random.Random(seed)
    unique_words = {
        "".join(rng.choices("AAB É💊Ç", k=rng.randrange(length_limit)))
        for _ in range(count)
    }
    return sorted(unique_words)


def column(spark, name, values):
    return spark.createDataFrame([(value,) for value in values], f"{name} string")


def read_curation_inputs(source_dir):
    """Return the known name-to-ingredient mapping and the item count for each unmapped text."""
    with connect(source_dir) as db:
        known_names = dict(
            db.sql("SELECT code, code FROM lookups WHERE kind = 'category'").fetchall()
        )
        known_names |= dict(db.sql(f"{WITH} FROM synonyms").fetchall())
        text_counts = db.sql(
            f"{WITH} SELECT medication, count(*) FROM lines GROUP BY ALL"
        ).fetchall()
    return known_names, {
        text: n
        for text, n in text_counts
        if text not in known_names and text != "NAO_INFORMADO"
    }


def stem(text: str) -> str:
    return re.split(" [0-9]", text)[0]


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, limit):
    texts = words(1, 250, 11)
    names = words(2, 200, 11)
    pairs = [
        (text, name, edit_distance(text, name)) for text in texts for name in names
    ]
    duplicated_df = column(spark, "text", texts * 2)
    matches_df = edit_distance_join(duplicated_df, column(spark, "name", names), limit)
    assert_same_rows(matches_df, [pair for pair in pairs if pair[2] <= limit])


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_trigram_index_matches_brute_force(spark, threshold):
    texts = words(3, 200, 16)
    names = words(4, 200, 16)

    def get_trigrams(word):
        return {f"  {word}  "[start : start + 3] for start in range(len(word) + 2)}

    doc_freq = Counter(trigram for name in names for trigram in get_trigrams(name))

    def sum_weights(trigrams):
        return sum(
            math.ceil(1000 / (1 + math.log(doc_freq[trigram] or 1) / 2))
            for trigram in trigrams
        )

    def cosine(a, b):
        return sum_weights(a & b) / math.sqrt(sum_weights(a) * sum_weights(b))

    pairs = [
        (text, name, cosine(get_trigrams(text), get_trigrams(name)))
        for text in texts
        for name in names
    ]
    index = TrigramIndex.fit(column(spark, "name", names), threshold)
    matches_df = index.matches(column(spark, "text", texts))
    assert_same_rows(matches_df, [pair for pair in pairs if pair[2] >= threshold])


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_synonym_candidates_match_brute_force(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    known_names, unmapped_counts = read_curation_inputs(source_dir)
    expected = []
    for text, item_count in unmapped_counts.items():
        distance, name = min(
            (edit_distance(stem(text), name), name) for name in known_names
        )
        if distance <= 2:
            expected.append((text, name, known_names[name], distance, item_count))
    assert_same_rows(curation.synonym_candidates(spark, source_dir), expected)


def test_model_classifies_held_out_misspellings_and_abstains_on_nonsense(
    spark, sample_dir
):
    known_names, _ = read_curation_inputs(sample_dir)
    rng = random.Random(6)

    def add_typo(name):
        pos = rng.randrange(len(name) - 1)
        typo = rng.choice([name[pos], name[pos + 1] + name[pos], "W" + name[pos + 1]])
        return (
            name[:pos]
            + typo
            + name[pos + 2 :]
            + rng.choice(["", " 20MG", " - AT NIGHT"])
        )

    held_out = {
        add_typo(name): label
        for name, label in known_names.items()
        if name == stem(name)
    }
    held_out = {
        text: label for text, label in held_out.items() if text not in known_names
    }
    nonsense = ["WWWWWW", "💊", "SEE ATTACHED SHEET"]
    model = IngredientModel.fit(
        spark.createDataFrame(list(known_names.items()), ["name", "ingredient"])
    )
    rows = model.predict(column(spark, "medication", [*held_out, *nonsense])).collect()
    predicted = {row.medication: row.ingredient for row in rows}

    assert len(held_out) > 500
    assert sum(
        predicted[text] == label for text, label in held_out.items()
    ) > 0.85 * len(held_out)
    assert [predicted[text] for text in nonsense] == [None] * len(nonsense)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_every_unmapped_text_gets_one_deterministic_suggestion(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    known_names, unmapped_counts = read_curation_inputs(source_dir)
    rows = curation.learn_ingredient_from_text(spark, source_dir).collect()
    assert_same_rows(
        [(row.medication, row.items) for row in rows], unmapped_counts.items()
    )
    for row in rows:
        assert (row.ingredient is None) == (row.confidence is None)
        assert row.ingredient is None or row.ingredient in known_names.values()
        assert row.confidence is None or 0 < row.confidence <= 1
        if stem(row.medication) in known_names:
            assert row.ingredient == known_names[stem(row.medication)]
    assert_same_rows(curation.learn_ingredient_from_text(spark, source_dir), rows)


def test_model_matches_name_at_any_position_in_text(spark):
    examples = [
        ("ZORBAMINE", "Z"),
        ("ORAL, QUELLATOL 5MG", "Q"),
        ("ORAL, ZORBAMINE", "Z"),
    ]
    model = IngredientModel.fit(spark.createDataFrame(examples, ["name", "ingredient"]))
    texts = [
        "ORAL - ZORBAMINE",
        "CX 2 ZORBAMINE",
        "AT NIGHT, ZORBAMINA 5MG",
        "QUELLATOL",
        "ORAL",
    ]
    predictions_df = model.predict(column(spark, "medication", texts)).select(
        "medication", "ingredient"
    )
    assert_same_rows(predictions_df, zip(texts, ["Z", "Z", "Z", "Q", None]))


def test_accuracy_is_at_least_80_percent_within_one_edit(spark, sample_dir):
    known_names, _ = read_curation_inputs(sample_dir)

    def get_deletion_variants(name):
        return {name, *(name[:pos] + name[pos + 1 :] for pos in range(len(name)))}

    names_by_variant = defaultdict(set)
    for name in known_names:
        for variant in get_deletion_variants(name):
            names_by_variant[variant].add(name)
    is_correct = []
    for row in curation.learn_ingredient_from_text(spark, sample_dir).collect():
        text = stem(row.medication)
        candidates = set().union(
            *(names_by_variant[variant] for variant in get_deletion_variants(text))
        )
        ingredients = {
            known_names[name] for name in candidates if edit_distance(text, name) <= 1
        }
        if len(ingredients) == 1:
            is_correct.append(row.ingredient in ingredients)
    assert len(is_correct) >= 50 and sum(is_correct) >= 0.8 * len(is_correct)
