import math

import pytest

from tests.llm.corpora import EDGE_CASE_DOCS, generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    # The credentials and chat turns are synthetic test data.
    pattern_docs = [
        (
            20,
            f"{generate_text(5, 30)} CC-BY cc by, all RIGHTS\nreserved. {generate_text(6, 30)} cc",
        ),
        (
            21,
            f"by é {generate_text(7, 40)} Token = 'abcdef0123456789abcdef0123456789' AKIA{'Z9' * 8}",
        ),
        (
            22,
            f"{generate_text(8, 30)} {generate_text(9, 25).upper()} {generate_text(9, 25)}\nx\nx\n\n\n",
        ),
    ]
    labels = [
        (7, 1),
        (7, 0),
        (7, 1),
        (None, 1),
        (4, None),
        (10, 0),
        (20, 1),
        (21, 1),
        (99, 1),
    ]
    vectors = [[math.sin(n * n * k) for k in range(1, 7)] for n in [*range(40), 3, 3]]
    vectors += [
        None,
        *([0.5] * 5 + [invalid] for invalid in (None, math.nan, math.inf, -math.inf)),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=EDGE_CASE_DOCS + pattern_docs,
        labels=[(doc_id, label, label) for doc_id, label in labels],
        benchmark=[
            (1, generate_text(9, 25)),
            (1, generate_text(9, 25)),
            (None, "One!"),
            (2, None),
            (10, "one"),
        ],
        conversations=[
            (1, 0, "user", "hi"),
            (1, 0, "user", "hi"),
            (None, None, None, None),
        ],
        embeddings=[
            *enumerate(vectors),
            (None, vectors[5]),
            (5, vectors[5]),
            (0, [1e-9] * 6),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
