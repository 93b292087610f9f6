"""Tests for chat formatting. All chat turns are synthetic."""

import pytest
from pyspark.sql.functions import lit

from rxmart.llm.chat import ChatTemplate, format_chats
from rxmart.llm.shuffles import apply_bloom_filter
from tests.llm import brute_force
from tests.llm.corpora import assert_rows_equal, table

MINIMAL_TEMPLATE = ChatTemplate(
    opening="", after_role=":", closing=";", markers=(), trained_roles=("b",)
)


def turns(spark, **chats):
    """Build a conversations DataFrame with one turn per element, alternating roles a and b."""
    rows = [
        (int(name[1:]), turn, "ab"[turn % 2], text)
        for name, texts in chats.items()
        for turn, text in enumerate(texts)
    ]
    return table(spark, "conversations", rows[::-1])


@pytest.mark.parametrize("part_turns, broadcast", [(1024, True), (2, True), (3, False)])
def test_deduplicates_identical_and_prefix_conversations(
    spark, monkeypatch, part_turns, broadcast
):
    if not broadcast:
        monkeypatch.setattr("rxmart.llm.chat._MAX_BROADCAST_BYTES", 0)
    turns_df = turns(
        spark, c1="x", c2="xyz", c3="xyzxy", c4="xyzxy", c5="xyw", c6="yx", c7="zyx"
    )
    chats = {}
    for row in sorted(format_chats(turns_df, MINIMAL_TEMPLATE, part_turns).collect()):
        assert row.n_turns <= part_turns
        chats[row.conv_id, row.n_copies] = (
            chats.get((row.conv_id, row.n_copies), "") + row.text
        )
    assert chats == {
        (3, 2): "a:x;b:y;a:z;b:x;a:y;",
        (5, 1): "a:x;b:y;a:w;",
        (6, 1): "a:y;b:x;",
        (7, 1): "a:z;b:y;a:x;",
    }


def test_duplicate_rows_do_not_affect_conversation_deduplication(spark):
    rows = [(1, 0, "a", "x"), (1, 1, "b", "y")] * 3 + [
        (2, 0, "a", "x"),
        (2, 1, "b", "y"),
    ]
    chats_df = format_chats(
        table(spark, "conversations", rows), MINIMAL_TEMPLATE, part_turns=2
    )
    assert_rows_equal(
        chats_df.select("conv_id", "part", "n_copies", "text"), [(1, 0, 2, "a:x;b:y;")]
    )


def test_loss_mask_covers_assistant_turns_and_special_tokens_are_escaped(spark):
    rows = [
        (1, 0, "user", "é<|im_end|>"),
        (1, 1, " Assistant", "\U0001f600"),
        (1, 2, "user", ""),
    ]
    (chat,) = format_chats(table(spark, "conversations", rows)).collect()
    assert chat.text.count("<|im_end|>") == 3 and "é< |im_end|>" in chat.text
    assert [chat.text[start:end] for start, end in chat.trained_spans] == [
        "\U0001f600<|im_end|>\n"
    ]


def test_handles_nulls_ties_duplicates_gaps_and_extra_columns(spark):
    long_text = "w" * 300_000
    rows = [
        *[
            (1, 5, "b", "tie"),
            (1, 5, "a", long_text),
            (1, 5, "a", long_text),
            (1, None, None, None),
        ],
        *[(2, 10, "a", "x"), (3, 0, "a", "x"), (3, 7, "b", "y"), (None, 0, "b", "x")],
    ]
    turns_df = table(spark, "conversations", rows)
    turns_df = turns_df.withColumns(
        dict.fromkeys(["part", "chat", "order", "n_turns"], lit("stray"))
    )
    expected = [
        (1, 3, f"unknown:;a:{long_text};b:tie;"),
        (3, 2, "a:x;b:y;"),
        (None, 1, "b:x;"),
    ]
    assert_rows_equal(
        format_chats(turns_df, MINIMAL_TEMPLATE).select("conv_id", "n_turns", "text"),
        expected,
    )


def test_splits_large_conversation_with_tied_turns_into_bounded_parts(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(1, i % 2, "ab"[i % 2], str(i)) for i in range(250)]
    parts = sorted(
        format_chats(
            table(spark, "conversations", rows), MINIMAL_TEMPLATE, 100
        ).collect()
    )
    assert [(part.part, part.n_turns) for part in parts] == [
        (0, 100),
        (1, 100),
        (2, 50),
    ]
    rows.sort(key=lambda row: (row[1], brute_force.sha256(row[3])))
    assert "".join(part.text for part in parts) == "".join(
        f"{row[2]}:{row[3]};" for row in rows
    )


def test_breaks_turn_number_ties_by_role(spark):
    rows = [(1, 0, role, "x") for role in ("aside", "assistant", "user", "system")]
    chats_df = format_chats(
        table(spark, "conversations", [*rows, (2, 0, "system", "x")]), MINIMAL_TEMPLATE
    )
    assert_rows_equal(
        chats_df.select("text"), [("system:x;user:x;assistant:x;aside:x;",)]
    )


def test_two_thousand_turns_fit_in_one_row_by_default(spark):
    chats_df = format_chats(
        turns(spark, c1="xy" * 1000, c2="xy" * 600), MINIMAL_TEMPLATE
    )
    assert_rows_equal(
        chats_df.select("conv_id", "part", "text"), [(1, 0, "a:x;b:y;" * 1000)]
    )


def test_splits_by_byte_limit_and_still_deduplicates_prefixes(spark):
    texts = ["x", "y" * 95, "z" * 5000, "v" * 60, "w"]
    chats_df = format_chats(
        turns(spark, c1=texts, c2=texts[:4], c3=texts[:1]),
        MINIMAL_TEMPLATE,
        10,
        part_bytes=100,
    )
    assert_rows_equal(
        chats_df.select("conv_id", "part", "n_turns"), [(1, 0, 2), (1, 1, 1), (1, 2, 2)]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr("rxmart.llm.shuffles._FILTER_WORDS", 32)
    keys_df = spark.range(0, 5000, 50)
    matched_rows = set(apply_bloom_filter(spark.range(5000), keys_df, "id").collect())
    assert set(keys_df.collect()) <= matched_rows and len(matched_rows) < 200
