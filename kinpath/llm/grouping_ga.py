"""A grouping genetic algorithm for bin packing (Falkenauer, Journal of Heuristics, 1996).

A *packing* maps each item to a bin index. Indices are contiguous from 0, and each bin is a gene.
"""

from bisect import bisect_left, insort

import numpy as np

_UNASSIGNED = -1
_INJECTED_BINS = 6
_MUTATED_BINS = 6


class Island:
    """Evolves packings of items into equal-capacity bins. ``lengths`` must be sorted descending."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: list[int]) -> None:
        self._lengths = lengths.astype(np.int32)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)

    def first_population(self, size: int) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing, with increasingly noisy ordering."""
        unassigned = np.full(len(self._lengths), _UNASSIGNED, np.int32)
        noises = (
            self._random.normal(1, 0.02 * n, len(self._lengths)) for n in range(size)
        )
        orders = (np.argsort(-self._lengths * noise, kind="stable") for noise in noises)
        return [self._best_fit(unassigned.copy(), order) for order in orders]

    def fitness(self, packing: np.ndarray) -> tuple[int, int]:
        """Score a packing, preferring fewer bins and then a higher sum of squared bin loads.

        Uneven loads score higher because a nearly empty bin is easier to eliminate.
        """
        loads = self._fills(packing)
        return -len(loads), int(loads @ loads)

    def evolve(
        self, population: list[np.ndarray], size: int, n_children: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the fittest ``size`` packings, best first.

        Stops after ``n_children`` offspring, or earlier if the bin count reaches its lower bound.
        """
        by_fitness = {self.fitness(packing): packing for packing in population}
        min_bins = self._fewest_bins()
        for _ in range(n_children):
            order = sorted(by_fitness, reverse=True)[:size]
            by_fitness = {fitness: by_fitness[fitness] for fitness in order}
            if -order[0][0] <= min_bins:
                break
            *tournament, donor = self._random.integers(len(order), size=4)
            child = self.mutate(
                self.crossover(
                    by_fitness[order[min(tournament)]], by_fitness[order[donor]]
                )
            )
            by_fitness[self.fitness(child)] = child
        return [
            by_fitness[fitness] for fitness in sorted(by_fitness, reverse=True)[:size]
        ]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting a few well-filled ``donor`` bins intact into ``receiver``.

        Receiver bins that contain an injected item are removed to avoid duplicates, and their
        remaining items are repacked.
        """
        loads = self._fills(donor)
        donor_bins = self._draw(np.flatnonzero(loads >= loads.mean()), _INJECTED_BINS)
        is_injected = _in_bins(donor, donor_bins)
        child = np.where(
            _in_bins(receiver, receiver[is_injected]), _UNASSIGNED, receiver
        )
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        return self._repack(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few random bins, weighted by unused capacity, and repack their items.

        At least half of the bins are kept: removing all would always give the same best-fit result.
        """
        slack = self._capacity - self._fills(packing)
        priorities = slack / self._random.exponential(size=len(slack))
        removed_bins = np.argsort(-priorities)[: min(_MUTATED_BINS, len(slack) // 2)]
        return self._repack(
            np.where(_in_bins(packing, removed_bins), _UNASSIGNED, packing)
        )

    def _draw(self, bins: np.ndarray, max_bins: int) -> np.ndarray:
        return self._random.permutation(bins)[: self._random.integers(max_bins) + 1]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def _fewest_bins(self) -> int:
        volume_bound = -(-int(self._lengths.sum()) // self._capacity)
        return max(volume_bound, int((2 * self._lengths > self._capacity).sum()))

    def _repack(self, packing: np.ndarray) -> np.ndarray:
        in_use = np.bincount(packing + 1)[1:] > 0
        packing = np.append(np.cumsum(in_use) - 1, _UNASSIGNED).astype(np.int32)[
            packing
        ]
        self._swap_for_shorter(packing)
        return self._best_fit(packing, np.flatnonzero(packing == _UNASSIGNED))

    def _swap_for_shorter(self, packing: np.ndarray) -> None:
        """Swap each unassigned item with a shorter packed one if that improves bin utilization."""
        lengths = self._lengths
        slack = np.append(self._capacity - self._fills(packing), 0)
        candidates = np.flatnonzero(slack[packing] > 0)
        bins = packing[candidates]
        candidate_lengths = lengths[candidates]
        for item in np.flatnonzero(packing == _UNASSIGNED) if len(candidates) else ():
            gains = lengths[item] - candidate_lengths
            gains[gains > slack[bins]] = 0
            if gains[best := gains.argmax()] > 0:
                packing[item], packing[candidates[best]] = bins[best], _UNASSIGNED
                candidates[best], candidate_lengths[best] = item, lengths[item]
                slack[bins[best]] -= gains[best]

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign ``items`` in order to the fullest bin that fits, opening a new bin if needed."""
        slack = self._capacity - self._fills(packing)
        n_bins = len(slack)
        open_bin_ids = np.flatnonzero(slack)
        open_bins = sorted(zip(slack[open_bin_ids].tolist(), open_bin_ids.tolist()))
        for item, length in zip(items.tolist(), self._lengths[items].tolist()):
            idx = bisect_left(open_bins, (length, 0))
            space, bin_id = (
                open_bins.pop(idx) if idx < len(open_bins) else (self._capacity, n_bins)
            )
            packing[item], n_bins = bin_id, max(n_bins, bin_id + 1)
            if space > length:
                insort(open_bins, (space - length, bin_id))
        return packing


def _in_bins(packing: np.ndarray, bins: np.ndarray) -> np.ndarray:
    is_selected = np.zeros(len(packing), bool)
    is_selected[bins] = True
    return is_selected[packing]
