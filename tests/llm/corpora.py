"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "str",
            "lang": "str",
            "source": "str",
            "n_chars": "int64",
        }
    ),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "benchmark": pa.schema({"item_id": "int64", "text": "str"}),
    "conversations": pa.schema(
        {"conv_id": "int64", "turn": "int64", "role": "str", "text": "str"}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
_SYLLABLES = (
    "an ber ca do el fi gon ha in jo ka lu mé no or pa qui re st tu ü ve".split()
)


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_words(text, seed, n_changes, replacements=None):
    """Replace `n_changes` random words with unique tokens, or with samples from `replacements`."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = rng.choice(replacements) if replacements else f"x{seed}y{i}"
    return " ".join(words)


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "ONE"),
    (6, "É é K \U0001f600\x00\x1f a b"),
    (7, generate_text(1, 60)),
    (7, generate_text(1, 60)),
    (7, generate_text(2, 60)),
    (None, generate_text(3, 60)),
    (None, None),
    (-8, "\n" + generate_text(3, 60).replace(" ", " \t ") + "\r\n"),
    (2**63 - 1, generate_text(4, 60_000)),
    (9, "z" * 200_000),
    (10, "echo " * 5000),
]


def create_docs_df(spark, docs):
    return table(spark, "documents", docs).select("doc_id", "text")


def create_arrow_table(name, rows):
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name, rows):
    return spark.createDataFrame(create_arrow_table(name, rows))


def write_corpus(directory, **tables):
    """Write every corpus table to Parquet. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def read_rows(directory, name="documents", n_columns=2):
    arrow_table = pq.read_table(
        f"{directory}/{name}.parquet", columns=SCHEMAS[name].names[:n_columns]
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def assert_rows_equal(actual_df, expected):
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)
