"""Language-agnostic, document-level surface features for text quality classification."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from rxmart.llm.batches import run_starts
from rxmart.llm.words import TokenizedTexts, mix64, window_hashes, window_starts

# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "non_ascii": bytes(range(128, 256)),
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>{}[]~^\\",
}
FEATURES = (
    "log_words",
    "word_bytes",
    "short_words",
    "long_words",
    "stutter",
    "distinct_words",
    "distinct_pairs",
    "distinct_windows",
    *_BYTE_CLASSES,
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. All features are 0 for an empty text."""
    words = TokenizedTexts(texts)
    text_ids = words.owners()
    hashes = words.hashes()
    lengths = words.ends - words.starts

    def mean_per_word(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(texts)) / np.maximum(words.counts, 1)

    def distinct_ngram_ratio(width: int) -> np.ndarray:
        starts = window_starts(text_ids, width)
        # Pack the text ID into the high bits so that one sort groups each text's equal n-grams.
        shift = np.uint64(len(texts).bit_length())
        keys = mix64(window_hashes(hashes, width)[starts]) >> shift
        keys |= text_ids[starts].astype(np.uint64) << (np.uint64(64) - shift)
        distinct_counts = np.bincount(
            text_ids[starts][run_starts(np.sort(keys))], minlength=len(texts)
        )
        return distinct_counts / np.maximum(words.counts - width + 1, 1)

    bigram_starts = window_starts(text_ids, 2)
    return np.column_stack(
        [
            np.log1p(words.counts),
            mean_per_word(text_ids, lengths),
            mean_per_word(text_ids[lengths <= 3]),
            mean_per_word(text_ids[lengths >= 15]),
            mean_per_word(
                text_ids[
                    bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]]
                ]
            ),
            *map(distinct_ngram_ratio, (1, 2, 8)),
            _byte_class_fractions(words),
        ]
    )


def _byte_class_fractions(words: TokenizedTexts) -> np.ndarray:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES.values(), start=1):
        byte_to_class[list(members)] = class_id
    classes = np.frombuffer(words.data.translate(byte_to_class.tobytes()), np.uint8)
    texts = np.split(classes, words.text_starts[1:-1])
    counts = np.array(
        [np.bincount(text, minlength=len(_BYTE_CLASSES) + 1) for text in texts]
    )
    return counts[:, 1:] / counts.sum(axis=1, keepdims=True)
