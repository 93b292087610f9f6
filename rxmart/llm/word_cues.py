"""Extract lexical features (cues) from text: words, and stems that match across suffixes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rxmart.llm.batches import run_starts
from rxmart.llm.pu_learning import SparseRows
from rxmart.llm.words import ALPHANUMERIC, TokenizedTexts, mix64

# Stem lengths in bytes. A stem is a proper prefix of a word.
STEM_BYTES = range(3, 9)
_TYPICAL_WORD_COUNT = 100


class CueKeys:
    """64-bit hash keys for the cues in a block of texts, after ASCII lowercasing.

    Within a text, a cue is counted once per distinct word that matches it. Repeated words or lines
    do not increase the count, while a stem is counted once for each distinct suffix.
    """

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(texts, ALPHANUMERIC, fold_case=True)
        encoded = words.array().dictionary_encode()
        pairs = np.sort(
            words.owners().astype(np.int64) << 32 | encoded.indices.to_numpy()
        )
        self._n_texts = len(texts)
        self._texts, self._words = np.divmod(pairs[run_starts(pairs)], 1 << 32)
        self._keys, self._exists = _keys(
            TokenizedTexts(encoded.dictionary, ALPHANUMERIC)
        )

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys in ascending order and their occurrence counts."""
        keys, inverse = np.unique(self._keys[self._exists], return_inverse=True)
        doc_freqs = np.bincount(self._words)[np.nonzero(self._exists)[0]]
        return keys, np.bincount(inverse, doc_freqs).astype(np.int64)

    def occurrences_of(self, sorted_keys: np.ndarray) -> np.ndarray:
        """Count the occurrences of each of `sorted_keys`. A final element counts all other keys."""
        keys, counts = self.occurrences()
        return np.bincount(
            _lookup_indices(sorted_keys, keys), counts, len(sorted_keys) + 1
        ).astype(np.int64)

    def features(self, sorted_keys: np.ndarray) -> SparseRows:
        """Build a sparse feature matrix with one row per text and one column per key.

        Longer texts match more cues by chance, so counts are normalized by the square root of the
        text's distinct word count.
        """
        indices = _lookup_indices(sorted_keys, self._keys)
        is_match = self._exists & (indices < len(sorted_keys))
        matches = np.flatnonzero(is_match.any(axis=1)[self._words])
        entry, cue_type = np.nonzero(is_match[self._words[matches]])
        pairs = (
            self._texts[matches[entry]] << 32
            | indices[self._words[matches[entry]], cue_type]
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        text_idx, cue_idx = np.divmod(pairs, 1 << 32)
        values = np.log1p(
            counts * np.sqrt(_TYPICAL_WORD_COUNT / np.bincount(self._texts)[text_idx])
        )
        return SparseRows(text_idx, cue_idx, values, (self._n_texts, len(sorted_keys)))


def _lookup_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in `sorted_keys`, or `len(sorted_keys)` if it is missing."""
    indices = np.searchsorted(sorted_keys, keys)
    return np.where(
        np.append(sorted_keys, 0)[indices] == keys, indices, len(sorted_keys)
    )


def _keys(vocabulary: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of cue keys per word and a mask of the keys valid for that word's length."""
    data = vocabulary.data
    lengths = vocabulary.ends - vocabulary.starts
    prefixes = np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,))[
        vocabulary.starts
    ]
    stems = (mix64(prefixes << np.uint64(64 - 8 * size)) for size in STEM_BYTES)
    keys = np.column_stack([vocabulary.hashes(), *stems]).view(np.int64)
    return keys, lengths[:, None] > np.array([0, *STEM_BYTES])
