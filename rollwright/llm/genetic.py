"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array mapping each item to its bin, with bins numbered consecutively from 0. Each gene is a whole bin.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1
_MAX_INJECTED_BINS = 12
_MAX_REMOVED_BINS = 4


class Island:
    """A population of packings for one list of item lengths, sorted by descending fitness."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, size: int, rng: np.random.Generator
    ):
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.size = size
        self.random = rng
        self.population: list[tuple[tuple[int, int], np.ndarray]] = []

    def populate(self) -> None:
        """Seed the population with best-fit decreasing and with best fit on slightly perturbed item orders."""
        for noise_scale in np.linspace(0, 0.2, self.size):
            weights = self.lengths * (
                1 + noise_scale * self.random.standard_normal(len(self.lengths))
            )
            self.admit(
                self._best_fit(
                    np.full(len(self.lengths), _UNASSIGNED),
                    np.argsort(-weights, kind="stable"),
                )
            )

    def admit(self, packing: np.ndarray) -> None:
        """Insert a packing unless one of equal fitness exists, evicting the least fit if the population is full.

        Fewer bins means higher fitness. Ties favour uneven loads, because a nearly empty bin is easier to eliminate.
        """
        loads = self._fills(packing)
        cost = (len(loads), -int(loads @ loads))
        if all(cost != other_cost for other_cost, _ in self.population):
            insort(self.population, (cost, packing), key=lambda member: member[0])
            del self.population[self.size :]

    def evolve(self, generations: int) -> None:
        """Produce one child per generation, stopping early once the bin count reaches its lower bound."""
        lower_bound = self.fewest_bins()
        for _ in range(generations):
            if self.population[0][0][0] <= lower_bound:
                return
            candidates_a, candidates_b = self.random.integers(
                len(self.population), size=(2, 2)
            )
            self.admit(
                self.cross(
                    self.population[candidates_a.min()][1],
                    self.population[candidates_b[0]][1],
                )
            )

    def cross(self, parent_a: np.ndarray, parent_b: np.ndarray) -> np.ndarray:
        """Inject well-filled bins from ``parent_b``, drop conflicting ``parent_a`` bins, and repack unassigned items.

        As a mutation, a few of the emptiest bins of ``parent_a`` are also removed.
        """
        loads = self._fills(parent_b)
        well_filled = np.flatnonzero(loads >= np.median(loads))
        injected = np.isin(
            parent_b,
            self.random.choice(
                well_filled, self.random.integers(1, _MAX_INJECTED_BINS + 1)
            ),
        )
        emptiest = np.argsort(self._fills(parent_a), kind="stable")[
            : self.random.integers(_MAX_REMOVED_BINS + 1)
        ]
        child = np.where(
            np.isin(parent_a, np.concatenate([parent_a[injected], emptiest])),
            _UNASSIGNED,
            parent_a,
        )
        child[injected] = parent_b[injected] + parent_a.max() + 1
        assigned = child != _UNASSIGNED
        child[assigned] = (np.cumsum(self._fills(child) > 0) - 1)[child[assigned]]
        self._trade_up(child)
        return self._best_fit(child, self._loose_by_length(child))

    def fewest_bins(self) -> int:
        """Return the Martello-Toth lower bound: a bin with less than k free cannot take an item of length k or more."""
        lengths = np.sort(self.lengths)
        prefix_sums = np.concatenate([[0], np.cumsum(lengths)])
        k = np.append(lengths[2 * lengths <= self.capacity], 0)
        low = np.searchsorted(lengths, k)
        high = np.searchsorted(lengths, self.capacity - k, side="right")
        bounds = (
            len(lengths)
            - high
            - (prefix_sums[low] - prefix_sums[high]) // self.capacity
        )
        return int(max(bounds.max(), np.sum(2 * lengths > self.capacity)))

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap unassigned items with shorter assigned ones where they fit, since short items are easier to repack."""
        free_space = self.capacity - self._fills(packing)
        assigned = np.flatnonzero(packing != _UNASSIGNED)
        candidates = assigned[free_space[packing[assigned]] > 0]
        bins = packing[candidates]
        candidate_lengths = self.lengths[candidates]
        for item in self._loose_by_length(packing):
            gains = self.lengths[item] - candidate_lengths
            feasible = np.flatnonzero((gains > 0) & (gains <= free_space[bins]))
            if len(feasible):
                best = feasible[np.argmax(gains[feasible])]
                packing[item], packing[candidates[best]] = bins[best], _UNASSIGNED
                free_space[bins[best]] -= gains[best]
                candidates[best], candidate_lengths[best] = item, self.lengths[item]

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the feasible bin with the least free space, opening a new bin if none fits."""
        free_space = self.capacity - self._fills(packing)
        usable = np.flatnonzero(
            free_space >= self.lengths[items].min(initial=self.capacity)
        )
        open_bins = sorted(zip(free_space[usable].tolist(), usable.tolist()))
        n_bins = len(free_space)
        assignments = []
        for length in self.lengths[items].tolist():
            position = bisect_left(open_bins, (length, 0))
            if position < len(open_bins):
                available, bin_id = open_bins.pop(position)
            else:
                available = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            assignments.append(bin_id)
            if available > length:
                insort(open_bins, (available - length, bin_id))
        packing[items] = assignments
        return packing

    def _loose_by_length(self, packing: np.ndarray) -> np.ndarray:
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        return unassigned[np.argsort(-self.lengths[unassigned], kind="stable")]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNASSIGNED, self.lengths)[1:].astype(np.int64)
