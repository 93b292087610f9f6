"""Find all runs (maximal repetitions) in a set of sequences using their Re-Pair grammar.

Every run has a lowest derivation tree node that fully contains it, and at that node it crosses the
boundary between the rule's two children (I et al., "Detecting regularities on grammar-compressed
strings", 2015). Crossing runs are therefore computed once per rule, then offset to each occurrence
of that rule. Lower nodes report fragments of the same runs, which are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from rxmart.llm.batches import run_starts
from rxmart.llm.re_pair import re_pair

# (prime modulus, base) pairs for the fingerprints. Both primes are below 2^31.
_FINGERPRINT_PARAMS = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 1_664_525_017))
# Maximum number of (rule, period) candidates evaluated at once.
_CHUNK_SIZE = 1 << 19


def find_runs(
    symbols: np.ndarray, sequence_ids: np.ndarray, min_length: int
) -> pd.DataFrame:
    """Return the `start`, `end` and smallest `period` of each run, sorted by start and period.

    A run repeats its period at least twice, has at least `min_length` symbols, and cannot be
    extended within its sequence.
    """
    grammar = re_pair(symbols, sequence_ids)
    rules = grammar.rules[grammar.rules.end - grammar.rules.start >= min_length]
    intervals = np.hstack(
        [
            np.empty((4, 0), np.int64),
            *_find_crossing_intervals(symbols, rules, min_length),
        ]
    )
    crossing_runs = pd.DataFrame(
        dict(zip(("rule", "start", "end", "period"), intervals))
    )
    # Multiples of a period produce duplicate intervals, so keep only the smallest period.
    crossing_runs = crossing_runs.groupby(
        ["rule", "start", "end"], as_index=False
    ).min()

    spans = crossing_runs.merge(grammar.uses, on="rule")
    spans = spans.assign(
        start=spans.start + spans.position, end=spans.end + spans.position
    )
    spans = spans.sort_values(["period", "start", "end"], ascending=[True, True, False])
    max_end = spans.groupby("period").end.cummax()
    maximal_runs = spans.iloc[run_starts(spans.period.to_numpy(), max_end.to_numpy())]
    return maximal_runs[["start", "end", "period"]].sort_values(["start", "period"])


def _find_crossing_intervals(
    symbols: np.ndarray, rules: pd.DataFrame, min_length: int
) -> Iterator[np.ndarray]:
    """Yield the rule, start, end and period of periodic intervals crossing each rule's `middle`.

    Such an interval has a full period on one side of the boundary, so it is found by extending that
    period in both directions. Intervals are clipped to their rule and relative to its start.
    """
    forward = _FingerprintMatcher(symbols)
    backward = _FingerprintMatcher(symbols[::-1])
    size = len(symbols)
    bounds = np.stack([rules.index, rules.start, rules.middle, rules.end])
    rule_offsets = np.cumsum(np.append(0, (rules.end - rules.start) // 2))
    for chunk_start in range(0, rule_offsets[-1], _CHUNK_SIZE):
        candidate_idx = np.arange(
            chunk_start, min(chunk_start + _CHUNK_SIZE, rule_offsets[-1])
        )
        rule_idx = np.searchsorted(rule_offsets, candidate_idx, "right") - 1
        rule, start, middle, end = bounds[:, rule_idx]
        period = candidate_idx - rule_offsets[rule_idx] + 1
        for left, right in ((middle - period, middle), (middle, middle + period)):
            in_bounds = (start <= left) & (right <= end)
            run_start = left - backward.common(
                size - right, size - left, (left - start) * in_bounds
            )
            run_end = right + forward.common(left, right, (end - right) * in_bounds)
            is_run = run_end - run_start >= np.maximum(min_length, 2 * period)
            intervals = np.stack([rule, run_start - start, run_end - start, period])
            intervals = intervals[:, is_run & (run_start < middle) & (middle < run_end)]
            yield intervals[:, run_starts(*intervals[:3])]


class _FingerprintMatcher:
    """Compares substrings of a sequence in constant time using Karp-Rabin fingerprints."""

    def __init__(self, symbols: np.ndarray):
        self._symbols, self._tables = symbols, []
        for prime, base in _FINGERPRINT_PARAMS:
            powers = np.ones(1, np.int64)
            while len(powers) < len(symbols):
                powers = np.append(
                    powers, powers * pow(base, len(powers), prime) % prime
                )
            prefixes = np.append(
                0, np.cumsum(symbols * powers[: len(symbols)] % prime) % prime
            )
            self._tables.append((prime, powers, prefixes))

    def common(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length for each pair of positions, capped at `limit`."""
        low, high = np.zeros_like(limit), limit.copy()
        pending = np.flatnonzero(limit > 0)
        pending = pending[self._symbols[left[pending]] == self._symbols[right[pending]]]
        # Inside a run the full length matches, so the binary search tries the upper bound first.
        length = high[pending]
        while len(pending):
            equal = self._equal(left[pending], right[pending], length)
            low[pending[equal]], high[pending[~equal]] = (
                length[equal],
                length[~equal] - 1,
            )
            pending = pending[low[pending] < high[pending]]
            length = (low[pending] + high[pending] + 1) // 2
        return low

    def _equal(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        equal = np.ones(len(left), bool)
        for prime, powers, prefixes in self._tables:
            shifted_hash = (prefixes[left + length] - prefixes[left]) * powers[
                right - left
            ]
            equal &= (
                shifted_hash - prefixes[right + length] + prefixes[right]
            ) % prime == 0
        return equal
