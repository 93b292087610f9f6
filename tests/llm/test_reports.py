"""Test every report against a brute-force reference on sample, edge-case and empty tables."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rxmart.llm import reports
from tests.llm import brute_force
from tests.llm.corpora import assert_rows_equal, read_rows


def select_leading_columns(df, schema):
    """Assert that the leading columns match the schema's names and types, then select them."""
    expected = [tuple(column.split()) for column in schema.split(",")]
    assert df.dtypes[: len(expected)] == expected
    return df.select(*(name for name, _ in expected))


def measure_each_text(corpus, metrics_fn):
    return [(doc_id, *metrics_fn(text)) for doc_id, text in read_rows(corpus)]


def test_license_notices(spark, corpus):
    schema = """doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint,
        base_labels string, labels string, score double"""
    rows = select_leading_columns(
        reports.license_notices(spark, corpus), schema
    ).collect()
    expected = measure_each_text(corpus, brute_force.license_phrases)
    assert Counter(row[:6] for row in rows) == Counter(expected)
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_near_duplicate_classes(spark, corpus):
    schema = "doc_id bigint, n_shingles bigint, component_id bigint"
    result_df = select_leading_columns(
        reports.near_duplicate_classes(spark, corpus), schema
    )
    assert_rows_equal(
        result_df, [row[:3] for row in brute_force.jaccard_classes(read_rows(corpus))]
    )


def test_near_duplicate_links(spark, corpus):
    schema = "doc_id bigint, n_shingles bigint, component_id bigint, n_links bigint"
    result_df = select_leading_columns(
        reports.near_duplicate_links(spark, corpus), schema
    )
    assert_rows_equal(result_df, brute_force.jaccard_classes(read_rows(corpus)))


def test_secret_spans(spark, corpus):
    schema = """doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string,
        spans string"""
    rows = select_leading_columns(reports.secret_spans(spark, corpus), schema).collect()
    expected = measure_each_text(corpus, brute_force.pattern_secrets)
    assert Counter(row[:5] for row in rows) == Counter(expected)
    assert all(brute_force.sha256(row.spans) == row.base_sha256 for row in rows)


def test_secret_assignment_span_covers_name_and_value(spark, tmp_path):
    # The keys are dummy test values.
    texts = [
        f'\U0001f511 API_KEY": "{"0a" * 12}"',
        f"token=AKIA{'Q7' * 8}",
        "password = short",
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(reports.secret_spans(spark, str(tmp_path)).collect())
    expected = ["assign:2:37,hex:13:37", "assign:0:26,access:6:26", ""]
    assert [row.spans for row in rows] == expected
    assert [row.base_sha256 for row in rows] == [*map(brute_force.sha256, expected)]


def test_shard_slots(spark, corpus):
    schema = """doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint,
        grown_shard int"""
    rows = select_leading_columns(reports.shard_slots(spark, corpus), schema).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in read_rows(corpus)]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert Counter(row[:4] for row in rows) == Counter(expected)

    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    size_by_hash = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    for _, text in encoded:
        size_by_hash[brute_force.sha256(text.decode())] += len(text) + 1
    assert set(slots_by_shard) <= set(range(16))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(size_by_hash)
    ordered_sizes = [size_by_hash[key] for key in sorted(size_by_hash)]
    assert max(shard_sizes.values(), default=0) == brute_force.minimax_load(
        ordered_sizes, 16
    )


def test_benchmark_overlap(spark, corpus):
    schema = """doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string,
        contaminated boolean"""
    expected = brute_force.compute_benchmark_overlap(
        read_rows(corpus), read_rows(corpus, "benchmark")
    )
    assert_rows_equal(
        select_leading_columns(reports.benchmark_overlap(spark, corpus), schema),
        expected,
    )


def test_rendered_chats(spark, corpus):
    texts = defaultdict(str)
    turns = set(read_rows(corpus, "conversations", 4))
    for conv_id, _, role, text in sorted(turns, key=lambda turn: turn[1] or 0):
        texts[conv_id] += f"<|im_start|>{role or 'unknown'}\n{text or ''}<|im_end|>\n"
    deduplicated_texts = {
        text
        for text in texts.values()
        if not any(other != text and other.startswith(text) for other in texts.values())
    }
    rows = reports.rendered_chats(spark, corpus).collect()
    assert sorted(row.text for row in rows) == sorted(deduplicated_texts)
    assert all(texts[row.conv_id] == row.text for row in rows)


def test_quality_verdicts(spark, corpus):
    schema = """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint,
        n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean"""
    rows = select_leading_columns(
        reports.quality_verdicts(spark, corpus), schema
    ).collect()
    expected = measure_each_text(corpus, brute_force.quality_counts)
    assert Counter(row[:7] for row in rows) == Counter(expected)
    assert all(
        row.kept is False if row.base_failed else row.kept is not None for row in rows
    )


def test_repeated_passages(spark, corpus):
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    expected = [
        (*counts, brute_force.sha256(deduplicated_text))
        for *counts, deduplicated_text in brute_force.remove_repeated_spans(
            read_rows(corpus)
        )
    ]
    assert_rows_equal(
        select_leading_columns(reports.repeated_passages(spark, corpus), schema),
        expected,
    )


def test_packed_pieces(spark, corpus):
    schema = """doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint,
        sequence_id bigint, offset bigint"""
    rows = select_leading_columns(
        reports.packed_pieces(spark, corpus), schema
    ).collect()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = []
    for doc_id, text in read_rows(corpus):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
        for piece, (start, tokens) in enumerate(zip(starts, np.split(ids, starts[1:]))):
            expected.append(
                (doc_id, piece, start, len(tokens), zlib.crc32(tokens.tobytes()))
            )
    assert Counter(row[:5] for row in rows) == Counter(expected)

    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(length <= 2048 for length in sequence_lengths.values())
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 2048 * 1.005 + 1


@pytest.mark.parametrize(
    ("report", "threshold"),
    [(reports.quality_scores, 0.5), (reports.toxicity_scores, 0.7)],
)
def test_scores(spark, corpus, report, threshold):
    schema = "doc_id bigint, held_out boolean, score double, predicted int"
    rows = select_leading_columns(report(spark, corpus), schema).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in read_rows(corpus)
    )
    for row in rows:
        expected_held_out = (
            row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 1
        )
        assert row.held_out == expected_held_out
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)


def test_periodic_runs(spark, corpus):
    schema = """doc_id bigint, n_runs bigint, start bigint, length bigint, period bigint,
        exponent_milli bigint, runs_sha256 string, collapsed_sha256 string"""
    expected = measure_each_text(corpus, brute_force.run_summary)
    assert_rows_equal(
        select_leading_columns(reports.periodic_runs(spark, corpus), schema), expected
    )


def test_whitened_embeddings(spark, corpus):
    schema = """vec_id bigint, component int, n bigint, deviation bigint, whitened double,
        explained double, identity_error double"""
    rows = select_leading_columns(
        reports.whitened_embeddings(spark, corpus), schema
    ).collect()
    expected = brute_force.whitened(read_rows(corpus, "embeddings"))
    assert Counter(row[:4] for row in rows) == Counter(row[:4] for row in expected)
    expected_by_key = {row[:4]: row[4:] for row in expected}
    for row in rows:
        assert (abs(row.whitened), row.explained) == pytest.approx(
            expected_by_key[row[:4]], abs=1e-9
        )
        assert row.identity_error < 1e-9
