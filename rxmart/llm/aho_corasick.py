"""An Aho-Corasick automaton over 32-bit symbols, stored in three flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Symbols per lane. A scan is vectorised by splitting its input into lanes that advance in lockstep.
_LANE_LENGTH = 256


class Automaton(NamedTuple):
    """A multi-pattern matcher with states numbered breadth-first from the root, state 0.

    `edges[s]` packs the parent of state `s` and its incoming symbol into one key, sorted ascending.
    `fallback[s]` is its failure link (the state of its longest proper suffix), and `marks[s]` is
    the OR of the bitmasks of all patterns that end there. `depth` is the maximum pattern length.
    """

    edges: np.ndarray
    fallback: np.ndarray
    marks: np.ndarray
    depth: int

    def scan(self, symbols: np.ndarray) -> np.ndarray:
        """Return the combined bitmask of the patterns that end at each position."""
        # A state depends only on the last `depth` symbols, so each lane starts that much earlier.
        padded = np.pad(symbols, (self.depth, -len(symbols) % _LANE_LENGTH))
        lane_starts = np.arange(0, len(symbols), _LANE_LENGTH)
        states = np.zeros_like(lane_starts)
        match_masks = np.zeros(len(padded), self.marks.dtype)
        for step in range(self.depth + _LANE_LENGTH):
            states = self.advance(states, padded[lane_starts + step])
            match_masks[lane_starts + step] = self.marks[states]
        return match_masks[self.depth : self.depth + len(symbols)]

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = np.zeros(len(states), np.int32)
        pending = np.arange(len(states))
        while len(pending):
            edge_keys = states.astype(np.int64) << 32 | symbols[pending]
            edge_idx = np.searchsorted(self.edges, edge_keys, "right") - 1
            has_edge = self.edges[edge_idx] == edge_keys
            next_states[pending[has_edge]] = edge_idx[has_edge]
            retry = ~has_edge & (states > 0)
            pending = pending[retry]
            states = self.fallback[states[retry]]
        return next_states


def build_automaton(
    symbols: np.ndarray, lengths: np.ndarray, masks: np.ndarray
) -> Automaton:
    """Build an automaton level by level from the patterns concatenated in `symbols`."""
    automaton = Automaton(
        np.array([-1]), np.zeros(1, np.int32), np.zeros(1, masks.dtype), 0
    )
    starts = np.cumsum(lengths) - lengths
    states = np.zeros(len(lengths), np.int64)
    for depth in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > depth)
        edge_keys = states[active] << 32 | symbols[starts[active] + depth]
        edges, edge_idx = np.unique(edge_keys, return_inverse=True)
        states[active] = len(automaton.edges) + edge_idx

        failure_links = automaton.advance(
            automaton.fallback[edges >> 32], edges & 0xFFFFFFFF
        )
        outputs = automaton.marks[failure_links]
        is_terminal = lengths[active] == depth + 1
        np.bitwise_or.at(outputs, edge_idx[is_terminal], masks[active[is_terminal]])
        automaton = Automaton(
            *map(np.append, automaton[:3], (edges, failure_links, outputs)), depth + 1
        )
    return automaton
