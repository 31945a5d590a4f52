"""Bin packing within a single task: best-fit decreasing, followed by local search over underfull bins."""

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import combinations

import numpy as np


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, assigning items longest first to the fullest bin they fit in."""
    bins = np.empty(len(lengths), np.int64)
    open_bins: list[tuple[int, int]] = []
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        best_idx = bisect_left(open_bins, (length, 0))
        if best_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_idx)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item] = bin_id
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


class _SwapSearch:
    """Local search over underfull bins. Items must be indexed in ascending order of length."""

    def __init__(self, lengths: np.ndarray, bins: np.ndarray, capacity: int) -> None:
        self.lengths = lengths
        self.bins = bins
        self.capacity = capacity
        self.fills = np.bincount(bins, lengths).astype(np.int64)
        self.contents: list[list[int]] = [[] for _ in self.fills]
        for item, bin_id in enumerate(bins.tolist()):
            self.contents[bin_id].append(item)

    def sweep(self) -> bool:
        """Apply the best move or swap for each underfull bin, and return whether the packing improved."""
        is_underfull = (self.fills > 0) & (self.fills < self.capacity)
        underfull_bins = np.flatnonzero(is_underfull)
        items = np.flatnonzero(is_underfull[self.bins])
        lengths = self.lengths[items]
        improved = False
        for source in underfull_bins[
            np.argsort(self.fills[underfull_bins], kind="stable")
        ].tolist():
            if 0 < self.fills[source] < self.capacity:
                improved |= self._improve(source, underfull_bins, items, lengths)
        return improved

    def _offers(self, source: int) -> dict[int, tuple[int, ...]]:
        """Map each total length to one or two items that could move out of the bin, preferring a single item."""
        items_by_length = defaultdict(list)
        for item in self.contents[source]:
            items_by_length[int(self.lengths[item])].append(item)
        candidates = [
            (length, item)
            for length, items in items_by_length.items()
            for item in items[:2]
        ]
        pairs = {
            length_a + length_b: (a, b)
            for (length_a, a), (length_b, b) in combinations(candidates, 2)
        }
        return pairs | {length: (item,) for length, item in candidates}

    def _gains(
        self, source: int, targets: np.ndarray, net_tokens: np.ndarray | int
    ) -> np.ndarray:
        """Return half the increase in squared fill from moving ``net_tokens`` to each target, or 0 if infeasible."""
        new_fills = self.fills[targets] + net_tokens
        return (
            net_tokens
            * (new_fills - self.fills[source])
            * ((new_fills <= self.capacity) & (targets != source))
        )

    def _improve(
        self, source: int, targets: np.ndarray, items: np.ndarray, lengths: np.ndarray
    ) -> bool:
        free_space = self.capacity - self.fills[source]
        best_swap = (0, source, (), ())
        for total_length, outgoing in self._offers(source).items():
            if len(outgoing) == 1:
                gains = self._gains(source, targets, total_length)
                best_idx = gains.argmax()
                best_swap = max(
                    best_swap, (gains[best_idx], targets[best_idx], outgoing, ())
                )
            num_candidates = lengths.searchsorted(total_length + free_space, "right")
            candidate_bins = self.bins[items[:num_candidates]]
            gains = self._gains(
                source, candidate_bins, total_length - lengths[:num_candidates]
            )
            best_idx = gains.argmax()
            best_swap = max(
                best_swap,
                (
                    gains[best_idx],
                    candidate_bins[best_idx],
                    outgoing,
                    (int(items[best_idx]),),
                ),
            )
        gain, target, outgoing, incoming = best_swap
        if gain > 0:
            self._move(outgoing, source, target)
            self._move(incoming, target, source)
        return bool(gain > 0)

    def _move(self, items: tuple[int, ...], source: int, target: int) -> None:
        for item in items:
            self.contents[source].remove(item)
            self.contents[target].append(item)
            self.bins[item] = target
            self.fills[source] -= self.lengths[item]
            self.fills[target] += self.lengths[item]


def improve_by_swaps(
    lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> np.ndarray:
    """Return each item's bin index after local search over the underfull bins.

    The search stops when no move, one-for-one swap or two-for-one swap increases the sum of squared fills.
    This objective favours fuller bins, so free space is concentrated in a few bins until they are empty.
    """
    movable_items = np.flatnonzero(np.bincount(bins, lengths)[bins] < capacity)
    movable_items = movable_items[np.argsort(lengths[movable_items], kind="stable")]
    search = _SwapSearch(lengths[movable_items], bins[movable_items], capacity)
    while search.sweep():
        pass
    improved_bins = bins.copy()
    improved_bins[movable_items] = search.bins
    return improved_bins
