"""Trie-based Jaccard similarity join of two bounded collections of weighted sets.

Build-side sets are indexed in a path-compressed trie, keyed by their tokens in global order.
Probe-side sets traverse it together. The overlap with each prefix is computed once for all sets
that share it, and a probe is pruned from a subtree as soon as the remaining tokens cannot provide
the required overlap.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

# Probes are batched so that each token-by-probe matrix has at most this many cells.
_PROBE_CELLS = 4_000_000


@dataclass(frozen=True)
class WeightedSets:
    """Weighted sets, where set `i` has sorted `tokens[i]` and total size `sizes[i]`.

    Sizes include unshared elements. A pair is emitted only if `opens` is true for its first
    shared token.
    """

    tokens: Sequence[np.ndarray]
    sizes: np.ndarray
    weights: np.ndarray
    opens: np.ndarray


@dataclass
class _Node:
    """Trie node holding the tokens of its incoming edge and pruning bounds for its subtree."""

    edge: np.ndarray
    smallest: float = np.inf
    longest_rest: int = 0
    ending: list[int] = field(default_factory=list)
    children: dict[int, _Node] = field(default_factory=dict)

    def split(self, pos: int, weights: np.ndarray) -> None:
        """Keep the first `pos` tokens of the edge and move the rest to a new child."""
        child = _Node(
            self.edge[pos:],
            self.smallest,
            self.longest_rest,
            self.ending,
            self.children,
        )
        self.edge, self.ending, self.children = (
            self.edge[:pos],
            [],
            {child.edge[0]: child},
        )
        self.longest_rest += weights[child.edge].sum()


class SetTrie:
    def __init__(self, sets: WeightedSets, set_ids: np.ndarray):
        self._sets = sets
        self._root = _Node(np.empty(0, np.int64))
        for set_id in set_ids:
            self._insert(set_id)

    def _insert(self, set_id: int) -> None:
        node = self._root
        suffix = self._sets.tokens[set_id]
        while len(suffix):
            node = node.children.setdefault(suffix[0], _Node(suffix))
            length = min(len(suffix), len(node.edge))
            mismatches = np.flatnonzero(suffix[:length] != node.edge[:length])
            prefix_len = mismatches[0] if len(mismatches) else length
            if prefix_len < len(node.edge):
                node.split(prefix_len, self._sets.weights)
            suffix = suffix[prefix_len:]
            node.smallest = min(node.smallest, self._sets.sizes[set_id])
            node.longest_rest = max(node.longest_rest, self._sets.weights[suffix].sum())
        node.ending.append(set_id)

    def join(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed set ids with the probes whose Jaccard similarity meets `threshold`."""
        batch_size = max(_PROBE_CELLS // len(self._sets.weights), 1)
        for start in range(0, len(probes), batch_size):
            yield from self._descend(probes[start : start + batch_size], threshold)

    def _descend(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        sets, sizes = self._sets, self._sets.sizes[probes]
        weights = np.zeros((len(sets.weights), len(probes)), np.int32)
        for column, probe in enumerate(probes):
            weights[sets.tokens[probe], column] = sets.weights[sets.tokens[probe]]
        remaining = weights.sum(axis=0, dtype=np.int32) - weights.cumsum(
            axis=0, dtype=np.int32
        )

        def is_match(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (size_sum - overlap) * threshold.numerator
            )

        all_probes = np.arange(len(probes))
        zero_overlap = np.zeros(len(probes), np.int64)
        stack = [
            (child, all_probes, zero_overlap) for child in self._root.children.values()
        ]
        while stack:
            node, active, parent_overlap = stack.pop()
            edge_hits = weights[np.ix_(node.edge, active)]
            overlap = parent_overlap + edge_hits.sum(axis=0)
            upper_bound = overlap + np.minimum(
                remaining[node.edge[-1], active], node.longest_rest
            )
            viable = is_match(upper_bound, sizes[active] + node.smallest)
            first_hit = np.flatnonzero((parent_overlap == 0) & (overlap > 0))
            viable[first_hit] &= sets.opens[
                node.edge[(edge_hits[:, first_hit] > 0).argmax(axis=0)]
            ]
            if not viable.any():
                continue
            active, overlap = active[viable], overlap[viable]
            for set_id in node.ending:
                yield set_id, probes[
                    active[is_match(overlap, sizes[active] + sets.sizes[set_id])]
                ]
            stack.extend((child, active, overlap) for child in node.children.values())
