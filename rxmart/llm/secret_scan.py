"""Detect and redact secrets using regex patterns and token efficiency.

A byte-pair encoding (BPE) vocabulary has long tokens for common text, so random strings split into
tokens of one or two characters. Digests and identifiers can also tokenize poorly without being
secrets, so they are excluded first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from rxmart.llm.batches import map_texts
from rxmart.llm.columns import whole_text, with_fields
from rxmart.llm.vocabularies import load_tiktoken_encoding, broadcast_vocabulary
from rxmart.llm.words import merge_spans

SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 6
_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}

# Allowlist of random-looking public strings: UUIDs, hex digests from MD5 to SHA-512, and
# subresource integrity values.
_NON_SECRET_PATTERN = re.compile(
    r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|(0x)?([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|sha(1|256|384|512)-.+",
    re.IGNORECASE,
)
# Labels that immediately precede a digest or embedded data.
_DIGEST_LABEL_PATTERN = re.compile(
    r"(md5|sha-?\d+|crc\d*|checksum|digest|commit|etag|integrity|uuid|base64)(sum)?\W{1,4}\Z",
    re.IGNORECASE,
)
_LABEL_LOOKBACK_CHARS = 20
_IDENTIFIER_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_IDENTIFIER_PART_CHARS = 3.5
# Filler such as "zzzz" and gene sequences also tokenize poorly, but have few distinct letters.
_MIN_RANDOM_LETTERS = 9
# BPE merging is slow on long strings, so tokens are counted one slice at a time.
_SLICE_CHARS = 512


@dataclass(frozen=True)
class RandomnessTest:
    """Thresholds for classifying a string as random. `vocabulary` is a tiktoken rank file.

    Identifier-like strings are scored on their lowercased letters only. These merge more readily
    than mixed characters, so they have a separate threshold.
    """

    vocabulary: str = "byte_bpe_50k.tiktoken"
    min_chars: int = 20
    max_chars_per_token: float = 1.8
    max_letters_per_token: float = 2.0


def scan_secrets(
    docs: DataFrame,
    test: RandomnessTest = RandomnessTest(),
    whole_assignments: bool = False,
) -> DataFrame:
    """Add a `secrets` array of each finding's `kind`, `start` and `end`, sorted by start then kind.

    Offsets are in code points, and ends are exclusive. Findings of different kinds may overlap:

    - `assign`: a value of six or more characters assigned to a password, secret, token or API key;
    - `access`: a cloud access key id; `hex`: 24 or more lowercase hex digits;
    - `random`: a string that `test` flags as random and is not contained in another finding.

    With `whole_assignments`, an `assign` span starts at the key name instead of the value.

    Null or empty text has no findings, and long texts are not truncated. Null ids and duplicate
    rows pass through, empty input gives empty output, and any `secrets` column is overwritten.
    """
    scanner = _SecretScanner(
        test, broadcast_vocabulary(docs.sparkSession, test.vocabulary)
    )
    schema = "array<struct<kind string, start long, end long>>"
    findings = map_texts(
        lambda texts: scanner.scan(texts, whole_assignments), schema, whole_text()
    )
    return with_fields(docs, struct(findings.alias("secrets")))


def redact_secrets(
    docs: DataFrame, test: RandomnessTest = RandomnessTest(), mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace `scan_secrets` findings with `mask`. Other texts, including nulls, are unchanged."""
    scanner = _SecretScanner(
        test, broadcast_vocabulary(docs.sparkSession, test.vocabulary)
    )
    redacted = map_texts(
        lambda texts: scanner.redact(texts, mask), "string", whole_text()
    )
    text = coalesce(redacted, col("text").cast("string"))
    return with_fields(docs, struct(text.alias("text")))


class _SecretScanner:
    def __init__(self, test: RandomnessTest, ranks: Broadcast):
        self._test, self._ranks = test, ranks
        self._candidate = re.compile(f"[A-Za-z0-9+/_-]{{{test.min_chars},}}={{0,2}}")

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return load_tiktoken_encoding(self._ranks.value)

    def scan(
        self, texts: pa.Array, whole_assignments: bool
    ) -> list[list[tuple[str, int, int]]]:
        return [self._find(text, whole_assignments) for text in texts.to_pylist()]

    def redact(self, texts: pa.Array, mask: str) -> list[str | None]:
        """Return each text with its secrets masked, or None for texts without secrets."""
        redacted = []
        for text in texts.to_pylist():
            spans = merge_spans((start, end) for _, start, end in self._find(text))
            offsets = [0, *(offset for span in spans for offset in span), len(text)]
            clean_segments = (
                text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            )
            redacted.append(mask.join(clean_segments) if spans else None)
        return redacted

    def _find(
        self, text: str, whole_assignments: bool = False
    ) -> list[tuple[str, int, int]]:
        hits = [
            *_find_pattern_matches(text, whole_assignments),
            *self._by_token_efficiency(text),
        ]
        hits.sort(key=lambda span: (span[1], SECRET_KINDS.index(span[0])))
        spans, max_end = [], 0
        for kind, start, end in hits:
            if kind != "random" or end > max_end:
                spans.append((kind, start, end))
            max_end = max(max_end, end)
        return spans

    def _by_token_efficiency(self, text: str) -> Iterator[tuple[str, int, int]]:
        for match in self._candidate.finditer(text):
            if not _is_digest(match) and self._looks_random(match[0]):
                yield "random", *match.span()

    def _looks_random(self, candidate: str) -> bool:
        if not _has_long_parts(candidate):
            return self._chars_per_token([candidate]) <= self._test.max_chars_per_token
        # Single-case keys also have long parts, but only an identifier's parts are real words.
        words = [
            p.lower()
            for p in _IDENTIFIER_PART_PATTERN.findall(candidate)
            if p.isalpha()
        ]
        letters = "".join(words)
        is_diverse = (
            2 * len(letters) > len(candidate)
            and len(set(letters)) >= _MIN_RANDOM_LETTERS
        )
        return (
            is_diverse
            and self._chars_per_token(words) <= self._test.max_letters_per_token
        )

    def _chars_per_token(self, parts: list[str]) -> float:
        slices = (
            p[i : i + _SLICE_CHARS]
            for p in parts
            for i in range(0, len(p), _SLICE_CHARS)
        )
        return sum(map(len, parts)) / sum(
            len(self._encoding.encode_ordinary(s)) for s in slices
        )


def _find_pattern_matches(
    text: str, whole_assignments: bool
) -> Iterator[tuple[str, int, int]]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH:
            yield "assign", *match.span(0 if whole_assignments else 1)
    for kind, pattern in _PATTERNS.items():
        for match in pattern.finditer(text):
            yield kind, *match.span()


def _has_long_parts(candidate: str) -> bool:
    """Return whether the string's parts are long on average or all numeric.

    Identifiers, paths and numbers have long parts; random strings switch character class often.
    """
    parts = _IDENTIFIER_PART_PATTERN.findall(candidate)
    return sum(map(len, parts)) >= _IDENTIFIER_PART_CHARS * len(parts) or all(
        part.isdigit() for part in parts
    )


def _is_digest(match: re.Match) -> bool:
    preceding_text = match.string[
        max(match.start() - _LABEL_LOOKBACK_CHARS, 0) : match.start()
    ]
    basename = match[0].rpartition("/")[2]
    return bool(
        _NON_SECRET_PATTERN.fullmatch(match[0])
        or _NON_SECRET_PATTERN.fullmatch(basename)
        or _DIGEST_LABEL_PATTERN.search(preceding_text)
    )
