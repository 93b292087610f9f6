"""Detect licence notices using a positional inverted index of their rarest words.

Template words are weighted by inverse document frequency (IDF) in the corpus, and each template's
highest-weighted words are indexed with their positions. Every occurrence in a document votes for
the template's implied start position. Positions with enough votes are aligned with the template,
and match if most of its weight and all of its key phrases are present.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, explode

from rxmart.llm.batches import map_texts, nest
from rxmart.llm.columns import whole_text, with_fields
from rxmart.llm.license_templates import TEMPLATES, Template
from rxmart.llm.spdx_tags import MARKER, parse_tags
from rxmart.llm.words import ALPHANUMERIC, TokenizedTexts

_RESULT_SCHEMA = """n_words long, licenses array<struct<
    label string, score double, first_word long, end_word long, start long, end long>>"""
_WORD_PATTERN = re.compile(rb"[a-z0-9\x80-\xff]+")
_UNKNOWN_WORD_ID = -1
_TOLERANCE = 1e-9
# A clause that begins within this many words after another belongs to the same notice.
_CLAUSE_GAP = 100


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    idf: Mapping[str, float] | None = None,
    min_score: float = 0.75,
) -> DataFrame:
    """Add `n_words` and `licenses`, all template matches sorted by start word and then label.

    Words are sequences of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased. Each
    match has a `label`, a `score` (the fraction of template weight matched, from `min_score` to
    1), and word and code point spans. Matches may overlap. Each licence in an SPDX tag is reported
    with a score of 1, whether or not it has a template.

    Null and empty texts have no matches, and long texts are not truncated. Null ids and duplicate
    rows are preserved, empty input gives empty output, and existing columns with the same names
    are overwritten.

    If `idf` is omitted, it is computed in an extra pass over all documents. The documents are
    never shuffled.
    """
    index = _InvertedIndex(
        templates, idf or license_word_idf(docs, templates), min_score
    )
    return with_fields(docs, map_texts(index.scan, _RESULT_SCHEMA, whole_text()))


def license_word_idf(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> dict[str, float]:
    """Compute the inverse document frequency of each template word. Values are always positive."""
    vocabulary = _vocabulary(templates)

    def get_distinct_word_ids(texts: pa.Array) -> pa.Array:
        words, ids = _encode_words(texts, vocabulary)
        in_vocab = ids != _UNKNOWN_WORD_ID
        pairs = np.unique(
            words.owners()[in_vocab] * np.int64(len(vocabulary)) + ids[in_vocab]
        )
        rows, word_ids = np.divmod(pairs, len(vocabulary))
        return nest(rows, len(texts), {"held": word_ids})["held"]

    # Append a sentinel id to every document so that its count gives the total document count.
    doc_word_ids = array_append(
        map_texts(get_distinct_word_ids, "array<long>", whole_text()), _UNKNOWN_WORD_ID
    )
    doc_freqs = dict(
        docs.select(explode(doc_word_ids).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    n_docs = doc_freqs.get(_UNKNOWN_WORD_ID, 0)
    return {
        word: math.log(1 + (n_docs + 1) / (doc_freqs.get(word_id, 0) + 1))
        for word_id, word in enumerate(vocabulary)
    }


def _tokenize(text: str) -> list[str]:
    return [word.decode() for word in _WORD_PATTERN.findall(text.encode().lower())]


def _vocabulary(templates: Sequence[Template]) -> list[str]:
    return sorted({word for template in templates for word in _tokenize(template.text)})


def _encode_words(
    texts: pa.Array, vocabulary: list[str]
) -> tuple[TokenizedTexts, np.ndarray]:
    words = TokenizedTexts(texts, ALPHANUMERIC, fold_case=True)
    ids = pc.index_in(words.array(), pa.array(vocabulary, pa.large_binary()))
    return words, ids.fill_null(_UNKNOWN_WORD_ID).to_numpy()


def _find_phrase_positions(phrase: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero((sliding_window_view(ids, len(phrase)) == phrase).all(axis=1))


class _EncodedTemplate:
    """A template encoded as word ids, with weights normalised to sum to 1."""

    def __init__(
        self,
        template: Template,
        word_to_id: Mapping[str, int],
        idf: Mapping[str, float],
    ):
        def encode(text: str) -> np.ndarray:
            return np.array(
                [word_to_id.get(word, _UNKNOWN_WORD_ID) for word in _tokenize(text)]
            )

        self.label = template.label
        self.ids = encode(template.text)
        self.overrides, self.keys = template.overrides, []
        for phrase in map(encode, template.key_phrases or [template.text]):
            if not 0 < len(phrase) <= len(self.ids) or not len(
                _find_phrase_positions(phrase, self.ids)
            ):
                raise ValueError(
                    f"the key phrases of {self.label} must be words of its text"
                )
            self.keys.append((_find_phrase_positions(phrase, self.ids)[0], phrase))
        weights = np.array([idf[word] for word in _tokenize(template.text)])
        self.weights = weights / weights.sum()
        # Maximum position shift allowed for inserted or deleted words.
        self.slack = len(self.ids) // 4 if template.key_phrases else 0

    def rarest(self, weight_fraction: float) -> np.ndarray:
        """Return the positions of the fewest words whose weights reach `weight_fraction`."""
        order = np.argsort(-self.weights, kind="stable")
        return order[
            : np.searchsorted(np.cumsum(self.weights[order]), weight_fraction) + 1
        ]

    def align(
        self, ids: np.ndarray, origin: int
    ) -> tuple[int, float, int, int, int] | None:
        """Align the template with a text, starting at word position `origin`.

        Returns the position of the first key phrase, the matched weight, the total shift, and the
        start and end of the matched words, or None if a key phrase is missing.
        """
        shifts = np.array(sorted(range(-self.slack, self.slack + 1), key=abs))
        positions = origin + np.arange(len(self.ids))[:, None] + shifts
        is_match = ids.take(positions, mode="clip") == self.ids[:, None]
        is_match &= (positions >= 0) & (positions < len(ids))
        phrase_matches = [
            is_match[start : start + len(phrase)].all(axis=0)
            for start, phrase in self.keys
        ]
        if not all(mask.any() for mask in phrase_matches):
            return None
        word_matched = is_match.any(axis=1)
        best_shift_idx = is_match[word_matched].argmax(axis=1)
        nearest = positions[word_matched, best_shift_idx]
        total_shift = np.abs(shifts[best_shift_idx]).sum()
        key_pos = positions[self.keys[0][0], phrase_matches[0].argmax()]
        return (
            key_pos,
            1 - self.weights[~word_matched].sum(),
            total_shift,
            nearest.min(),
            nearest.max() + 1,
        )


class _InvertedIndex:
    """An index of (word, notice, position) postings for the rarest words of each notice."""

    def __init__(
        self, templates: Sequence[Template], idf: Mapping[str, float], min_score: float
    ):
        if not 0 < min_score <= 1:
            raise ValueError("min_score must be above 0 and at most 1")
        self._vocabulary = _vocabulary(templates)
        self._min_score = min_score
        word_to_id = {word: word_id for word_id, word in enumerate(self._vocabulary)}
        self._notices = [
            _EncodedTemplate(template, word_to_id, idf) for template in templates
        ]
        # Index more weight than a match is allowed to miss, so voting has no false negatives.
        self._postings = pd.DataFrame(
            [
                (notice.ids[position], notice_id, position, notice.weights[position])
                for notice_id, notice in enumerate(self._notices)
                for position in notice.rarest(1 - min_score / 2)
            ],
            columns=["word", "notice", "position", "weight"],
        )
        self._votes_needed = self._postings.groupby("notice").weight.sum() - (
            1 - min_score
        )

    def scan(self, texts: pa.Array) -> list[tuple]:
        words, ids = _encode_words(texts, self._vocabulary)
        best_matches: list[dict] = [{} for _ in range(len(texts))]
        for notice_id, row, origin in self._candidates(words, ids):
            notice, (text_start, text_end) = (
                self._notices[notice_id],
                words.bounds[row : row + 2],
            )
            if not (
                alignment := notice.align(ids[text_start:text_end], origin - text_start)
            ):
                continue
            key_pos, score, total_shift, start, end = alignment
            if score >= self._min_score - _TOLERANCE:
                # Nearby origins can match the same notice, so deduplicate by key phrase position.
                match = (-score, total_shift, start, end)
                best_matches[row][notice_id, key_pos] = min(
                    match, best_matches[row].get((notice_id, key_pos), match)
                )
        licenses = [
            self._listed(words, row, matches)
            for row, matches in enumerate(best_matches)
        ]
        for row in np.flatnonzero(
            pc.match_substring(pc.ascii_lower(texts), MARKER.lower())
        ):
            spdx_matches = [
                (label, 1.0, *span) for label, *span in parse_tags(texts[row].as_py())
            ]
            licenses[row] = sorted(
                licenses[row] + spdx_matches, key=lambda match: (match[2], match[0])
            )
        return list(zip(words.counts, licenses))

    def _candidates(
        self, words: TokenizedTexts, ids: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (notice id, row, start position) for each candidate with enough votes."""
        positions = np.flatnonzero(np.isin(ids, self._postings.word))
        rows = np.searchsorted(words.bounds, positions, "right") - 1
        hits = pd.DataFrame({"word": ids[positions], "place": positions, "row": rows})
        votes = hits.merge(self._postings, on="word")
        votes["origin"] = votes.place - votes.position
        for notice_id, notice_votes in votes.sort_values("origin").groupby("notice"):
            origins = notice_votes.origin.to_numpy()
            slack = self._notices[notice_id].slack
            prefix_sums = np.concatenate([[0], np.cumsum(notice_votes.weight)])
            low = np.searchsorted(origins, origins - slack)
            high = np.searchsorted(origins, origins + slack, "right")
            candidates = notice_votes[
                prefix_sums[high] - prefix_sums[low]
                >= self._votes_needed[notice_id] - _TOLERANCE
            ]
            for row, origin in set(zip(candidates.row, candidates.origin)):
                yield notice_id, row, origin

    def _listed(
        self, words: TokenizedTexts, row: int, best_matches: dict
    ) -> list[tuple]:
        overridden = {
            (label, position)
            for (notice_id, _), (*_, end) in best_matches.items()
            if (label := self._notices[notice_id].overrides)
            for position in range(end, end + _CLAUSE_GAP)
        }
        matches = sorted(
            (start, self._notices[notice_id].label, end, -neg_score)
            for (notice_id, _), (neg_score, _, start, end) in best_matches.items()
            if (self._notices[notice_id].label, start) not in overridden
        )
        char_spans = words.char_spans(
            row, [(start, end) for start, _, end, _ in matches]
        )
        return [
            (label, score, start, end, *span)
            for (start, label, end, score), span in zip(matches, char_spans)
        ]
