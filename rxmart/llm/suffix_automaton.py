"""Suffix automaton over one bounded shard of passages, pruned to its repeated sequences.

The construction follows Blumer et al., "The Smallest Automaton Recognizing the Subwords of a
Text" (1985). A state represents word sequences with the same end positions, so keeping only states
with two or more end positions recognizes exactly the sequences that occur at least twice.
"""

from __future__ import annotations

import io
from bisect import bisect_left
from dataclasses import dataclass
from itertools import chain

import numpy as np

_SEPARATOR = -1
_UNKNOWN = -2


@dataclass(frozen=True)
class RepeatAutomaton:
    """A pruned suffix automaton, stored as flat arrays for fast serialization and loading.

    State 0 is the initial state. A symbol is the index of a word's hash in `vocabulary`. The edges
    of state `s` are the slice `first_edge[s]:first_edge[s + 1]`, sorted by `symbol`.
    """

    vocabulary: np.ndarray
    longest: np.ndarray
    suffix_link: np.ndarray
    first_edge: np.ndarray
    symbol: np.ndarray
    target: np.ndarray

    @classmethod
    def build(
        cls, hashes: np.ndarray, counts: np.ndarray, copies: np.ndarray
    ) -> RepeatAutomaton:
        """Build from concatenated word hashes.

        Passage `i` consists of the next `counts[i]` hashes and occurs `copies[i]` times.
        """
        vocabulary, symbols = np.unique(hashes, return_inverse=True)
        ends = np.cumsum(counts)
        edges, longest, links, prefix_states = _build_suffix_automaton(
            np.insert(symbols, ends, _SEPARATOR).tolist()
        )

        occurrences = np.zeros(len(edges), np.int64)
        occurrences[prefix_states] = np.insert(np.repeat(copies, counts), ends, 0)
        occurrences = occurrences.tolist()
        for state in np.argsort(longest)[:0:-1].tolist():
            occurrences[links[state]] += occurrences[state]
        keep_mask = np.array(occurrences) > 1
        keep_mask[0] = True

        transitions = [edges[state] for state in np.flatnonzero(keep_mask).tolist()]
        source = np.repeat(
            np.arange(len(transitions)), [len(table) for table in transitions]
        )
        symbol = np.fromiter(chain.from_iterable(transitions), np.int32)
        target = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        valid_edges = np.flatnonzero(keep_mask[target] & (symbol != _SEPARATOR))
        valid_edges = valid_edges[
            np.lexsort((symbol[valid_edges], source[valid_edges]))
        ]
        new_state_ids = (np.cumsum(keep_mask) - 1).astype(np.int32)
        return cls(
            vocabulary,
            np.array(longest, np.int32)[keep_mask],
            new_state_ids[np.array(links)[keep_mask]],
            np.searchsorted(
                source[valid_edges], np.arange(len(transitions) + 1)
            ).astype(np.int32),
            symbol[valid_edges],
            new_state_ids[target[valid_edges]],
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> RepeatAutomaton:
        return cls(**np.load(io.BytesIO(data)))

    def matching_statistics(self, hashes: np.ndarray) -> np.ndarray:
        """Return the length of the longest sequence ending at each word that repeats in the shard."""
        indices = np.searchsorted(self.vocabulary, hashes)
        symbols = np.where(
            self.vocabulary.take(indices, mode="clip") == hashes, indices, _UNKNOWN
        )
        longest, link, first_edge, label, target = map(
            memoryview,
            (self.longest, self.suffix_link, self.first_edge, self.symbol, self.target),
        )
        statistics, state, match_length = [], 0, 0
        for symbol in symbols.tolist():
            while True:
                end = first_edge[state + 1]
                edge = bisect_left(label, symbol, first_edge[state], end)
                if edge < end and label[edge] == symbol:
                    state = target[edge]
                    match_length = match_length + 1
                    break
                if state == 0:
                    break
                state = link[state]
                match_length = longest[state]
            statistics.append(match_length)
        return np.array(statistics, np.int64)


def _build_suffix_automaton(
    symbols: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Return each state's edges, maximum length and suffix link, and the state of each prefix."""
    edges: list[dict[int, int]] = [{}]
    longest = [0]
    links = [-1]
    prefix_states = []
    last = 0
    for length, symbol in enumerate(symbols, start=1):
        state, last = last, len(edges)
        edges.append({})
        longest.append(length)
        links.append(0)
        prefix_states.append(last)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        next_state = edges[state][symbol]
        if longest[next_state] == longest[state] + 1:
            links[last] = next_state
            continue
        clone = len(edges)
        edges.append(edges[next_state].copy())
        longest.append(longest[state] + 1)
        links.append(links[next_state])
        links[next_state] = links[last] = clone
        while state >= 0 and edges[state][symbol] == next_state:
            edges[state][symbol] = clone
            state = links[state]
    return edges, longest, links, prefix_states
