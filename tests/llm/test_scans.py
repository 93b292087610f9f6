"""Tests for license, secret and contamination scans. All keys and passwords are synthetic."""

import random
import string

import pytest
from pyspark.sql import functions as F

from rxmart.llm.decontamination import find_contamination
from rxmart.llm.license_scan import license_word_idf, scan_licenses
from rxmart.llm.license_templates import TEMPLATES, Template
from rxmart.llm.reports import read_table
from rxmart.llm.secret_scan import redact_secrets, scan_secrets
from tests.inspection import plan
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    create_docs_df,
    generate_text,
    read_rows,
    table,
)


def run_scan(spark, operator, texts, *args, **kwargs):
    docs = create_docs_df(spark, list(enumerate(texts)))
    return sorted(operator(docs, *args, **kwargs).collect())


def test_detects_every_license_template_at_correct_offsets(spark):
    texts = [
        f"{generate_text(n, 9)}\n{t.text}\n{generate_text(-n, 9)}"
        for n, t in enumerate(TEMPLATES)
    ]
    for template, row in zip(TEMPLATES, run_scan(spark, scan_licenses, texts)):
        matches = [(m.label, m.score, row.text[m.start : m.end]) for m in row.licenses]
        assert matches.count((template.label, 1.0, template.text)) == 1


def test_fuzzy_license_match_requires_intact_key_phrases(spark):
    reworded = (
        "# Permission is granted, FREE of charge, to any person or robot obtaining a copy of\n"
        "# this software and associated files (the Software), to deal in the Software\n"
        "# without restriction"
    )
    shuffled = " ".join(
        random.Random(0).sample(reworded.split(), len(reworded.split()))
    )
    texts = [
        reworded,
        reworded.replace("without", "with"),
        shuffled,
        reworded[:80],
        reworded[80:],
    ]
    (match,), *others = (row.licenses for row in run_scan(spark, scan_licenses, texts))
    assert match.label == "mit" and 0.75 < match.score < 1
    assert others == [[]] * 4


def test_distinguishes_related_licenses(spark):
    (header,) = (t.text for t in TEMPLATES if t.label == "lgpl-3.0" and t.key_phrases)
    rows = run_scan(spark, scan_licenses, [header, "Licensed under CC BY-NC 4.0."])
    labels = [{match.label for match in row.licenses} for row in rows]
    assert labels == [{"gpl", "lgpl-3.0"}, {"cc-by", "cc-by-nc-4.0"}]


def test_idf_decreases_with_document_frequency(spark):
    idf = license_word_idf(
        create_docs_df(spark, [(1, "the MIT mit mit"), (2, "The"), (3, None)])
    )
    assert 0 < idf["the"] < idf["mit"] < idf["apache"]


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(
            create_docs_df(spark, []), [Template("own", "some terms", ("other terms",))]
        )


def test_flags_random_strings_but_not_digests_or_identifiers(spark):
    rng = random.Random(0)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_letters + string.digits + "+/_-",
    )
    keys = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in alphabets
        for _ in range(50)
    ]
    non_secrets = [
        "AbstractSingletonProxyFactoryBean get_user_by_id_or_name MAX_RETRY_COUNT_PER_HOST",
        "/usr/lib/python3/site-packages donaudampfschifffahrtsgesellschaft 2024-01-02_03-04-05-678",
        "3F2504E0-4F89-11D3-9A0C-0305E82C3301 D41D8CD98F00B204E9800998ECF8427E "
        + "-" * 40,
        f"sha256: {keys[0]} sha384-{keys[1]} data:image/png;base64,{keys[2]}",
    ]
    rows = run_scan(spark, scan_secrets, [f"é {key}." for key in keys] + non_secrets)
    assert sum(row.secrets == [("random", 2, 42)] for row in rows) >= 0.98 * len(keys)
    assert [row.secrets for row in rows[len(keys) :]] == [[]] * len(non_secrets)


def test_single_case_keys_are_not_mistaken_for_identifiers(spark):
    rng = random.Random(1)
    lower = string.ascii_lowercase
    upper = string.ascii_uppercase
    alphabets = lower, upper, upper + "234567", lower + string.digits
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    detected = [
        row.secrets == [("random", 0, 32)]
        for row in run_scan(spark, scan_secrets, keys)
    ]
    assert all(sum(detected[start : start + 100]) >= 95 for start in range(0, 400, 100))


def test_patterns_report_value_span_and_short_matches_suppress_overlaps(spark):
    texts = [
        f'\U0001f511 API_KEY": "{"0a" * 12}"',
        "token=token: abcdefgh",
        "ſecret=abcdefgh",
    ]
    secrets = [row.secrets for row in run_scan(spark, scan_secrets, texts)]
    assert secrets == [[("assign", 13, 37), ("hex", 13, 37)], [], []]


def test_redaction_merges_overlapping_matches_and_removes_all_secrets(spark):
    docs = create_docs_df(
        spark, [(1, f"é token={'0a' * 12}Z, AKIA{'Q7' * 8}"), (2, "plain"), (3, None)]
    )
    expected = [(1, "é token=[REDACTED], [REDACTED]"), (2, "plain"), (3, None)]
    assert_rows_equal(redact_secrets(docs), expected)
    assert scan_secrets(redact_secrets(docs)).filter(F.size("secrets") > 0).isEmpty()


@pytest.mark.parametrize(
    "automaton_bytes", [10_000, 25], ids=["one automaton", "in parts"]
)
def test_detects_questions_and_answers_at_original_offsets(spark, automaton_bytes):
    items = table(
        spark, "conversations", [(2, 0, "Où est la gare du nord?", "Tout droit")]
    )
    items = items.union(
        table(spark, "conversations", [(10, 0, "la gare du midi", None)])
    )
    benchmark = items.toDF("item_id", "unused", "question", "answer")
    texts = [
        "\U0001f686 «x» Où  EST\nla-gare du sud. Tout, droit!",
        "atout droit, gare du nordest",
    ]
    hit, clean = run_scan(
        spark,
        find_contamination,
        texts,
        benchmark,
        ["question", "answer"],
        3,
        automaton_bytes,
    )
    passages = [hit.text[span.start : span.end] for span in hit.spans]
    assert passages == ["Où  EST\nla-gare du", "Tout, droit"]
    assert (hit.n_words, hit.n_hit, hit.item_ids, hit.contaminated) == (
        10,
        7,
        ["10", "2"],
        True,
    )
    assert (clean.n_hit, clean.item_ids, clean.spans, clean.contaminated) == (
        0,
        [],
        [],
        False,
    )


@pytest.mark.parametrize("window", [1, 4, 10])
def test_detects_overlapping_and_repeated_windows(spark, window):
    def generate_word_lists(seed, count, max_words):
        rng = random.Random(seed)
        sizes = [rng.randint(window // 2 + 1, max_words) for _ in range(count)]
        return [rng.choices("ab" if window > 4 else "abcde", k=size) for size in sizes]

    items = generate_word_lists(1, 12, 3 * window)
    docs = generate_word_lists(2, 40, 600)
    benchmark = table(spark, "benchmark", list(enumerate(map(" ".join, items))))
    rows = run_scan(
        spark, find_contamination, map(" ".join, docs), benchmark, window=window
    )
    for words, row in zip(docs, rows):
        expected_positions, expected_ids = set(), set()
        for item_id, item in enumerate(items):
            width = min(window, len(item))
            item_windows = set(brute_force.windows(item, width))
            starts = [
                n
                for n, w in enumerate(brute_force.windows(words, width))
                if w in item_windows
            ]
            expected_positions |= brute_force.covered(starts, width)
            expected_ids |= {str(item_id)} if starts else set()
        assert {
            n for span in row.spans for n in range(span.first_word, span.end_word)
        } == expected_positions
        assert row.item_ids == sorted(expected_ids)


def test_20_mb_benchmark_uses_single_scan_without_copying_corpus(spark, sample_dir):
    words_expr = "transform(sequence(1, 100), n -> hex(xxhash64(id, n) & 16777215))"
    filler_df = spark.range(30_000).selectExpr(
        "-1 - id", f"array_join({words_expr}, ' ')"
    )
    docs, benchmark = (
        read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    result_df = find_contamination(docs, benchmark.union(filler_df))
    assert (
        result_df.inputFiles() == docs.inputFiles()
        and plan(result_df).count("EvalPython") == 1
    )
    items = read_rows(sample_dir, "benchmark")
    expected = brute_force.compute_benchmark_overlap(read_rows(sample_dir), items)
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit"), [row[:3] for row in expected]
    )
