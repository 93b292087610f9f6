import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    SCHEMAS,
    replace_words,
    generate_text,
    table,
    write_corpus,
)
from tests.llm.test_packing import encoders

STAGES = dict(corpus_pipeline.STAGES)


def test_packed_sequences_reflect_every_stage(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(40)}
    question = generate_text(100, 15)
    # The password is a dummy test value.
    text_with_secret = (
        f"{generate_text(101, 50)} password=hunter2hunter2 {generate_text(102, 50)}"
    )
    rejected_texts = [
        "too short",
        generate_text(103, 300).replace(" ", "!!! "),
        clean_texts[0],
        replace_words(clean_texts[1], 0, 2),
        f"{generate_text(104, 80)} {question}? {generate_text(105, 80)}",
        None,
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            *clean_texts.items(),
            (50, text_with_secret),
            *enumerate(rejected_texts, start=60),
        ],
        labels=[(doc_id, 1) for doc_id in range(20)],
        benchmark=[(1, question)],
    )
    pieces = corpus_pipeline.run(spark, corpus_dir).collect()
    texts = {
        row.doc_id: encoders()[1].decode(np.frombuffer(row.ids, "<u4")[:-1])
        for row in pieces
    }
    assert texts == {
        **clean_texts,
        50: text_with_secret.replace("hunter2hunter2", "[REDACTED]"),
    }
    assert len(pieces) == len(texts) > 3 * len({row.sequence_id for row in pieces})


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", 9),
        ("near_duplicates", 3),
        ("decontamination", 2),
        ("secret_scan", 0),
    ],
)
def test_cleaning_stage_preserves_input_columns(spark, odd_corpus, name, dropped):
    extra_columns = [
        "kept",
        "n_words",
        "contaminated",
        "row",
        "component_id",
        "secrets",
        "_name",
        "_rank",
    ]
    docs_df = table(spark, "documents", EDGE_CASE_DOCS).withColumns(
        dict.fromkeys(extra_columns, lit("mine"))
    )
    result_df = STAGES[name](spark, docs_df, odd_corpus)
    rows = result_df.collect()
    assert (
        result_df.dtypes == docs_df.dtypes
        and len(rows) == len(EDGE_CASE_DOCS) - dropped
    )
    assert {row[len(SCHEMAS["documents"]) :] for row in rows} == {
        ("mine",) * len(extra_columns)
    }


def test_packing_ignores_extra_columns_and_emits_a_piece_for_every_row(
    spark, odd_corpus
):
    extra_columns = dict.fromkeys(["length", "offset", "ids", "piece"], lit("mine"))
    docs_df = table(spark, "documents", EDGE_CASE_DOCS).withColumns(extra_columns)
    assert STAGES["packing"](spark, docs_df, odd_corpus).filter(
        "piece = 0"
    ).count() == len(EDGE_CASE_DOCS)
