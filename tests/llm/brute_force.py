"""Brute-force reference implementations of the exact operators. Documents are (id, text) pairs."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def covered(starts, width):
    return {start + offset for start in starts for offset in range(width)}


def license_phrases(text):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    words = split_normalized_words(text)
    matches = [
        (start, label)
        for phrase, label in phrases.items()
        for start, ngram in enumerate(windows(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def jaccard_classes(docs, width=5, threshold=Fraction(4, 5)):
    """Return each document's id, shingle count, connected component id and degree."""
    shingle_sets = []
    for _, text in docs:
        words = split_on_whitespace(ascii_lower(text))
        shingle_sets.append(
            set(windows(words, min(width, len(words)))) if words else set()
        )
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    neighbors = []
    for i, shingles in enumerate(shingle_sets):
        overlaps = Counter(j for shingle in shingles for j in inverted_index[shingle])
        union_sizes = {
            j: len(shingles) + len(shingle_sets[j]) - n for j, n in overlaps.items()
        }
        neighbors.append(
            {j for j in overlaps if overlaps[j] >= threshold * union_sizes[j]} - {i}
        )
    results = []
    for i, (doc_id, _) in enumerate(docs):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[j] for j in frontier)) - visited
        ids = [docs[j][0] for j in visited if docs[j][0] is not None]
        results.append(
            (doc_id, len(shingle_sets[i]), min(ids, default=None), len(neighbors[i]))
        )
    return results


def pattern_secrets(text):
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, flags, group, min_length) in enumerate(
            [
                ("assign", assignment_pattern, re.IGNORECASE | re.ASCII, 2, 6),
                ("access", "AKIA[A-Z0-9]+", 0, 0, 20),
                ("hex", "[0-9a-f]+", 0, 0, 24),
            ]
        )
        for match in re.finditer(pattern, text, flags)
        if len(match[group]) >= min_length
    ]
    counts = Counter(kind for _, _, kind, _ in matches)
    serialized = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)
    )
    return counts["assign"], counts["access"], counts["hex"], sha256(serialized)


def compute_benchmark_overlap(docs, items):
    inverted_index = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        for ngram in windows(words, min(10, len(words))) if words else []:
            inverted_index[ngram].add("" if item_id is None else str(item_id))
    results = []
    for doc_id, text in docs:
        words = split_normalized_words(text)
        positions = set()
        item_ids = set()
        for width in {len(ngram) for ngram in inverted_index}:
            for start, ngram in enumerate(windows(words, width)):
                if ngram in inverted_index:
                    positions |= covered([start], width)
                    item_ids |= inverted_index[ngram]
        digest = sha256(",".join(sorted(item_ids)))
        results.append(
            (doc_id, len(words), len(positions), len(item_ids), digest, bool(positions))
        )
    return results


def quality_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(windows(words, 8))
    repeated_positions = covered(
        [i for i, ngram in enumerate(windows(words, 8)) if ngram_counts[ngram] > 1], 8
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def remove_repeated_spans(docs, width=35):
    """Return each document's id, word count, removed count and remaining words joined by spaces."""
    tokenized_docs = [split_on_whitespace(text) for _, text in docs]
    ngram_counts = Counter(
        ngram for words in tokenized_docs for ngram in windows(words, width)
    )
    results = []
    for (doc_id, _), words in zip(docs, tokenized_docs):
        starts = [
            i
            for i, ngram in enumerate(windows(words, width))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = covered(starts, width)
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), cleaned_text))
    return results


def minimax_load(sizes, max_partitions):
    """Return the smallest maximum sum over splits into up to `max_partitions` contiguous ranges."""
    prefix_sums = [0]
    for size in sizes:
        prefix_sums.append(prefix_sums[-1] + size)
    best = prefix_sums
    for _ in range(max_partitions - 1):
        best = [
            min(
                max(best[split], prefix_sum - prefix_sums[split])
                for split in range(count + 1)
            )
            for count, prefix_sum in enumerate(prefix_sums)
        ]
    return best[-1]


def runs(tokens, min_length=12):
    """Return (start, length, period) of each periodic run by trying every period and position."""
    vocab = {}
    ids = np.array([vocab.setdefault(token, len(vocab)) for token in tokens], np.int32)
    period_by_span = {}
    for period in range(1, len(ids) // 2 + 1):
        matches = ids[:-period] == ids[period:]
        min_matches = max(min_length - period, period)
        if np.count_nonzero(matches) >= min_matches:
            bounds = np.flatnonzero(
                np.diff(matches, prepend=False, append=False)
            ).reshape(-1, 2)
            for start, end in bounds[
                bounds[:, 1] - bounds[:, 0] >= min_matches
            ].tolist():
                period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def run_summary(text):
    tokens = (text or "").encode().split()
    all_runs = runs(tokens)
    removed_positions = {
        start + n for start, length, period in all_runs for n in range(period, length)
    }
    longest = max(all_runs, key=lambda run: run[1], default=None)
    return (
        len(all_runs),
        *((*longest, 1000 * longest[1] // longest[2]) if all_runs else [None] * 4),
        sha256(
            "".join(
                f"{start},{length},{period}\n" for start, length, period in all_runs
            )
        ),
        sha256(
            b" ".join(
                word for i, word in enumerate(tokens) if i not in removed_positions
            ).decode()
        ),
    )


def cues(text):
    features = Counter()
    for word in set(re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())):
        features.update(
            [("word", word), *(("stem", word[:n]) for n in range(3, min(len(word), 9)))]
        )
    return features


def whitened(rows, n_components=4):
    """Return (id, component, n, deviation, absolute PCA-whitened value, explained variance ratio)."""
    quantized_rows = [
        (vec_id, tuple(math.floor(256 * x) for x in vector))
        for vec_id, vector in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    samples = np.array(list({vector for _, vector in quantized_rows}))
    if not quantized_rows:
        return []
    _, singular_values, axes = np.linalg.svd(
        samples - samples.mean(axis=0), full_matrices=False
    )
    variances = singular_values**2 / len(samples)
    n = len(samples)
    return [
        (
            vec_id,
            k + 1,
            n,
            int(np.square(n * np.array(vector) - samples.sum(axis=0)).sum()),
            abs((vector - samples.mean(axis=0)) @ axes[k]) / math.sqrt(variances[k]),
            variances[k] / variances.sum(),
        )
        for vec_id, vector in quantized_rows
        for k in range(n_components)
    ]
