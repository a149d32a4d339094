"""An Aho-Corasick automaton over integer symbols, stored in flat arrays.

States are numbered in breadth-first order from the root, 0. Pattern symbols must be positive;
symbol 0 never matches.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kinpath.llm.words import sizes_to_bounds, segment_ids

_SYMBOL_BITS = 32
_LANE_SYMBOLS = 64


class Automaton(NamedTuple):
    """A multi-pattern matcher that uses 13 bytes per distinct pattern prefix and 8 per pattern."""

    # Per state: the parent state and transition symbol packed into one integer, sorted ascending.
    edges: np.ndarray
    # Per state: the failure link, i.e. the state of its longest proper suffix.
    fallbacks: np.ndarray
    # Per state: the length of the longest pattern that ends there.
    longest: np.ndarray
    # Per pattern: its terminal state and its label, sorted by terminal state.
    ends: np.ndarray
    labels: np.ndarray
    depth: int

    @classmethod
    def build(
        cls,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
    ) -> "Automaton":
        """Build an automaton from non-empty patterns.

        Pattern ``n`` is the ``lengths[n]`` symbols beginning at offset ``starts[n]``.
        """
        depth = int(lengths.max(initial=1))
        levels = [np.zeros(1, np.int64)]
        ends = np.zeros(len(starts), np.int32)
        for offset in range(depth):
            active = np.flatnonzero(lengths > offset)
            edge_keys = _edges(ends[active], symbols[starts[active] + offset])
            level, inverse = np.unique(edge_keys, return_inverse=True)
            ends[active] = sum(map(len, levels)) + inverse
            levels.append(level)
        bounds = sizes_to_bounds(list(map(len, levels)))
        edges = np.concatenate(levels)
        del levels

        fallbacks = np.zeros(len(edges), np.int32)
        longest = np.zeros(len(edges), np.min_scalar_type(depth))
        longest[ends] = lengths
        order = np.argsort(ends)
        matcher = cls(
            edges,
            fallbacks,
            longest,
            ends[order],
            labels[order].astype(np.int32),
            depth,
        )
        for states in map(slice, bounds[2:], bounds[3:]):
            parents, edge_symbols = np.divmod(edges[states], 1 << _SYMBOL_BITS)
            fallbacks[states] = matcher._step(fallbacks[parents], edge_symbols)
            longest[states] = np.maximum(longest[states], longest[fallbacks[states]])
        return matcher

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol.

        A state depends on at most the last ``depth`` symbols, so the input is split into lanes for
        vectorized processing. Each lane overlaps the previous one by ``depth - 1`` warm-up symbols.
        """
        overlap = self.depth - 1
        padded = np.pad(symbols, (overlap, _LANE_SYMBOLS))
        lanes = sliding_window_view(padded, overlap + _LANE_SYMBOLS)[::_LANE_SYMBOLS].T
        states = np.zeros((len(lanes) + 1, lanes.shape[1]), np.int32)
        for offset, column in enumerate(lanes):
            states[offset + 1] = self._step(states[offset], column)
        return states[self.depth :].T.ravel()[: len(symbols)]

    def labels_at(self, states: np.ndarray) -> np.ndarray:
        """Return the distinct labels of patterns ending at ``states``, including suffix matches."""
        suffixes = [np.unique(states)]
        while len(matching := suffixes[-1][self.longest[suffixes[-1]] > 0]):
            suffixes.append(self.fallbacks[matching])
        visited = np.unique(np.concatenate(suffixes))
        starts, stops = (
            np.searchsorted(self.ends, visited, side) for side in ("left", "right")
        )
        bounds = sizes_to_bounds(stops - starts)
        patterns = np.arange(bounds[-1]) + (starts - bounds[:-1])[segment_ids(bounds)]
        return np.unique(self.labels[patterns])

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = np.zeros(len(states), np.int32)
        lanes = np.flatnonzero(symbols)
        states = states[lanes]
        while len(lanes):
            edge_keys = _edges(states, symbols[lanes])
            edge_idx = np.searchsorted(self.edges, edge_keys)
            has_edge = self.edges.take(edge_idx, mode="clip") == edge_keys
            next_states[lanes[has_edge]] = edge_idx[has_edge]
            needs_fallback = ~has_edge & (states > 0)
            lanes = lanes[needs_fallback]
            states = self.fallbacks[states[needs_fallback]]
        return next_states


def _edges(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << _SYMBOL_BITS | symbols
