"""Bin packing for a bounded set of items: best-fit decreasing followed by local search."""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import combinations

import numpy as np


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, largest first, to the fullest bin they fit in, and return each item's bin."""
    assignments = np.empty(len(sizes), np.int64)
    open_bins: list[tuple[int, int]] = []
    n_bins = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        best_idx = bisect_left(open_bins, (size, 0))
        if best_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_idx)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        assignments[item] = bin_id
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return assignments


def improve_packing(
    sizes: np.ndarray, assignments: np.ndarray, capacity: int
) -> np.ndarray:
    """Swap items between underfull bins as long as the sum of squared bin loads increases.

    In a swap, a bin takes one item from another in exchange for up to two of its own. The
    objective favours uneven loads, so free space concentrates in a few bins until they are empty.
    Every swap strictly improves the objective, which guarantees termination; the search stops
    early if the bin count reaches its lower bound.
    Returns the bin of each item, numbered consecutively from 0.
    """
    search = _LocalSearch(sizes, assignments, capacity)
    lower_bound = max(
        -(-int(sizes.sum()) // capacity), int((2 * sizes > capacity).sum())
    )
    while np.count_nonzero(search.fill) > lower_bound and search.sweep():
        continue
    return np.unique(search.bin_of, return_inverse=True)[1]


class _LocalSearch:
    def __init__(self, sizes: np.ndarray, assignments: np.ndarray, capacity: int):
        self._sizes = sizes.astype(np.int64)
        self._capacity = capacity
        self.bin_of = assignments.copy()
        self.fill = np.bincount(assignments, sizes).astype(np.int64)
        self._contents: list[list[int]] = [[] for _ in self.fill]
        for item, bin_id in enumerate(assignments.tolist()):
            self._contents[bin_id].append(item)

    def sweep(self) -> bool:
        """Apply each underfull bin's best swap, fullest first. Return whether anything changed."""
        candidates = np.flatnonzero(self.fill[self.bin_of] < self._capacity)
        candidates = candidates[np.argsort(self._sizes[candidates], kind="stable")]
        changed = False
        for bin_id in np.argsort(-self.fill, kind="stable").tolist():
            if 0 < self.fill[bin_id] < self._capacity:
                changed |= self._exchange(bin_id, candidates)
        return changed

    def _offers(self, bin_id: int) -> dict[int, tuple[int, ...]]:
        """Return one subset of up to two of the bin's items for each achievable total size."""
        items = self._contents[bin_id]
        item_sizes = dict(zip(items, self._sizes[items].tolist()))
        # Subsets have at most two items, so the first and last item of each size are enough.
        size_maps = {item_sizes[item]: item for item in items}, {
            item_sizes[i]: i for i in reversed(items)
        }
        representatives = sorted(
            {item for size_map in size_maps for item in size_map.values()}
        )
        subsets = (
            subset
            for count in (2, 1, 0)
            for subset in combinations(representatives, count)
        )
        return {sum(item_sizes[item] for item in subset): subset for subset in subsets}

    def _exchange(self, bin_id: int, candidates: np.ndarray) -> bool:
        subsets = self._offers(bin_id)
        subset_sizes = np.array(sorted(subsets))
        sizes = self._sizes[candidates]
        source_bins = self.bin_of[candidates]
        load = self.fill[bin_id]
        other_loads = self.fill[source_bins]
        slack = self._capacity - load
        other_slack = self._capacity - other_loads
        # The gain is convex in the net size moved, so only the smallest and largest feasible
        # subsets need to be evaluated for each candidate item.
        min_idx = np.searchsorted(subset_sizes, sizes - slack)
        max_idx = np.searchsorted(subset_sizes, sizes + other_slack, "right") - 1
        feasible = np.flatnonzero(
            (min_idx <= max_idx) & (source_bins != bin_id) & (other_slack > 0)
        )
        outgoing_sizes = subset_sizes[np.stack([min_idx[feasible], max_idx[feasible]])]
        load_delta = sizes[feasible] - outgoing_sizes
        gains = load_delta * (load - other_loads[feasible] + load_delta)
        if gains.max(initial=0) <= 0:
            return False
        best_idx = np.unravel_index(gains.argmax(), gains.shape)
        incoming_item = int(candidates[feasible[best_idx[1]]])
        other_bin = int(self.bin_of[incoming_item])
        self._move(incoming_item, bin_id)
        for item in subsets[outgoing_sizes[best_idx]]:
            self._move(item, other_bin)
        return True

    def _move(self, item: int, target: int) -> None:
        source = self.bin_of[item]
        self._contents[source].remove(item)
        self._contents[target].append(item)
        self.fill[source] -= self._sizes[item]
        self.fill[target] += self._sizes[item]
        self.bin_of[item] = target
