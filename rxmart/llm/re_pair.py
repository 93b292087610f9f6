"""Batched Re-Pair compression of multiple sequences.

Re-Pair (Larsson and Moffat, "Off-line dictionary-based compression", 2000) replaces the most
frequent adjacent pair with a new symbol until no pair repeats. A pair that outranks every pair it
overlaps cannot lose occurrences to earlier replacements, so each iteration replaces all such
pairs at once using vectorized operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from rxmart.llm.batches import run_starts
from rxmart.llm.words import mix64


class Grammar(NamedTuple):
    """Binary production rules that derive each sequence from a single symbol.

    Rule `r` defines the symbol `terminals + r`. Its row in `rules` holds its `left` and `right`
    symbols, and the `start`, `middle` and `end` offsets of the first input span it derives. `uses`
    lists the start `position` of every span derived by each `rule`.
    """

    terminals: int
    rules: pd.DataFrame
    uses: pd.DataFrame


def re_pair(symbols: np.ndarray, sequence_ids: np.ndarray) -> Grammar:
    """Compress zero-based symbol ids into a grammar. Rules never cross a sequence boundary."""
    state = _CompressionState(symbols, sequence_ids)
    while len(positions := state.dominant_pairs()):
        state.replace(positions)
    # No repeated pairs remain. Merging pairwise builds a balanced tree, which keeps rules short.
    while len(positions := state.pairs()):
        state.replace(positions[_mark_non_overlapping(positions)])
    return state.grammar()


def _mark_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Return a mask selecting alternate positions in each consecutive run, so no pairs overlap."""
    index = np.arange(len(positions))
    starts = run_starts(positions - index)
    return (index - np.repeat(starts, np.diff(starts, append=len(positions)))) % 2 == 0


class _CompressionState:
    """Partially compressed input, where symbol `i` covers the span `edges[i]:edges[i + 1]`."""

    def __init__(self, symbols: np.ndarray, sequence_ids: np.ndarray):
        self.symbols = symbols.astype(np.int64)
        self.sequence = sequence_ids
        self.edges = np.arange(len(symbols) + 1)
        self.terminals = self.next_symbol = int(symbols.max(initial=-1)) + 1
        self._rules = [np.empty((5, 0), np.int64)]
        self._uses = [np.empty((2, 0), np.int64)]

    def pairs(self) -> np.ndarray:
        return np.flatnonzero(self.sequence[:-1] == self.sequence[1:])

    def _kinds(self, positions: np.ndarray) -> np.ndarray:
        return self.symbols[positions] * self.next_symbol + self.symbols[positions + 1]

    def dominant_pairs(self) -> np.ndarray:
        """Return positions of repeated pairs that outrank both neighbours at every occurrence."""
        positions = self.pairs()
        keys, ids = np.unique(self._kinds(positions), return_inverse=True)
        is_counted = self.symbols[positions] != self.symbols[positions + 1]
        is_counted[~is_counted] = _mark_non_overlapping(positions[~is_counted])
        counts = np.bincount(ids[is_counted], minlength=len(keys))
        # Break ties by hash. Breaking them by position would grow one rule a symbol at a time.
        ranks = np.lexsort((mix64(keys), counts)).argsort()[ids]
        rank_at = np.full(len(self.symbols) + 1, -1)
        rank_at[positions + 1] = ranks
        is_dominant = counts > 1
        is_dominant[
            ids[np.maximum(rank_at[positions], rank_at[positions + 2]) > ranks]
        ] = False
        return positions[is_counted & is_dominant[ids]]

    def replace(self, positions: np.ndarray) -> None:
        keys, first, ids = np.unique(
            self._kinds(positions), return_index=True, return_inverse=True
        )
        first_pos = positions[first]
        new_symbols = self.next_symbol + ids
        children = self.symbols[first_pos], self.symbols[first_pos + 1]
        self._rules.append(
            np.stack([*children, *(self.edges[first_pos + i] for i in range(3))])
        )
        self._uses.append(
            np.stack([new_symbols - self.terminals, self.edges[positions]])
        )
        self.symbols[positions] = new_symbols
        self.next_symbol += len(keys)
        self.symbols, self.sequence, self.edges = (
            np.delete(values, positions + 1)
            for values in (self.symbols, self.sequence, self.edges)
        )

    def grammar(self) -> Grammar:
        rules = zip(("left", "right", "start", "middle", "end"), np.hstack(self._rules))
        uses = zip(("rule", "position"), np.hstack(self._uses))
        return Grammar(
            self.terminals, pd.DataFrame(dict(rules)), pd.DataFrame(dict(uses))
        )
