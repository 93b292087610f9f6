"""Tokenize blocks of texts into flat word arrays and hash sliding windows of words."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash

# Lookup tables with 1 for each UTF-8 byte that can be part of a word, including all non-ASCII bytes.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_SHORT_WORD_BYTES = 64


class TokenizedTexts:
    """A block of texts split into words, indexed consecutively across the block.

    Text `t` contains words `bounds[t]` to `bounds[t + 1]` (exclusive), and word `w` is
    `data[starts[w]:ends[w]]`. `fold_case` lowercases ASCII only, so byte offsets are preserved.
    """

    def __init__(
        self, texts: pa.Array, alphabet: bytes = NOT_SPACE, fold_case: bool = False
    ):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        joined = b" ".join(encoded) + b" "
        self.data = joined.lower() if fold_case else joined
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        self._in_word = np.frombuffer(self.data.translate(alphabet), bool)
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def array(self) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        word_bytes = np.frombuffer(self.data, np.uint8)[self._in_word]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Short words are hashed in vectorized 8-byte steps."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(7), strides=(1,)
        )
        hashes = mix64(lengths)
        pending = np.flatnonzero(lengths <= _SHORT_WORD_BYTES)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
            chunks = uint64_view[self.starts[pending] + offset] << excess_bits
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def char_spans(
        self, text_idx: int, spans: list[tuple[int, int]]
    ) -> list[list[int]]:
        """Convert word spans within one text to code point spans. Ends are exclusive."""
        if not spans:
            return []
        start, end = self.text_starts[text_idx : text_idx + 2]
        start_words, end_words = (np.array(spans) + self.bounds[text_idx]).T
        offsets = (
            np.stack([self.starts[start_words], self.ends[end_words - 1]], axis=1)
            - start
        )
        is_continuation = np.frombuffer(self.data, np.uint8)[start:end] >> 6 == 0b10
        return (
            offsets - np.searchsorted(np.flatnonzero(is_continuation), offsets)
        ).tolist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit integers, using the SplitMix64 constants."""
    values = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def doubling_steps(width: int) -> Iterable[int]:
    """Yield the offsets at which to combine windows to grow them from size 1 to `width`."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window of `width` items."""
    for step in doubling_steps(width):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    return hashes


def window_starts(text_indices: np.ndarray, width: int) -> np.ndarray:
    """Return the start positions of windows of `width` words that lie within a single text."""
    end_text_indices = text_indices[width - 1 :]
    return np.flatnonzero(text_indices[: len(end_text_indices)] == end_text_indices)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
