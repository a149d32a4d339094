"""Subword segmentation lattices and forward-backward inference over them (Kudo, ACL 2018)."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from kinpath.llm.words import sizes_to_bounds, segment_ids

# End-of-word sentinel. It is outside the byte range, so no piece can contain it.
_END = 256


class PieceTrie:
    """A byte-level trie of vocabulary pieces. The vocabulary must include all 256 single bytes."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        if not {bytes([byte]) for byte in range(256)} <= set(pieces):
            raise ValueError("the vocabulary must hold every single byte as a piece")
        nodes = {b"": 0}
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        self.size = len(pieces)
        self._steps = pd.Index([nodes[p[:-1]] * (_END + 1) + p[-1] for p in nodes if p])
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(self.size)

    def occurrences(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start offsets, stop offsets and ids of all pieces found in ``symbols``."""
        starts = np.arange(len(symbols))
        nodes = np.zeros_like(starts)
        matches, length = [], 0
        while len(starts):
            nodes = (
                self._steps.get_indexer(nodes * (_END + 1) + symbols[starts + length])
                + 1
            )
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            length = length + 1
            piece_ids = self._piece_at[nodes]
            is_terminal = piece_ids >= 0
            matches.append(
                (
                    starts[is_terminal],
                    starts[is_terminal] + length,
                    piece_ids[is_terminal],
                )
            )
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """A lattice over a batch of words, with a node per byte boundary and an edge per piece match.

    Each path through a word is one segmentation. If no piece spans a node, every path must visit
    it, so the word is split there into independent *parts* whose probabilities multiply. All parts
    are processed together, one byte per step, so even a text without spaces needs no more steps
    than the byte length of its longest part.
    """

    def __init__(self, trie: PieceTrie, words: Sequence[bytes]) -> None:
        bounds = sizes_to_bounds(np.fromiter(map(len, words), np.int64) + 1)
        symbols = np.frombuffer(b"\0".join(words) + b"\0", np.uint8).astype(np.int16)
        symbols[bounds[1:] - 1] = _END
        starts, stops, self._pieces = trie.occurrences(symbols)
        n_opened, n_closed = (
            np.bincount(offsets, minlength=len(symbols))
            for offsets in (starts + 1, stops)
        )
        is_part_start = np.cumsum(n_opened - n_closed) == 0
        is_part_start[bounds[1:] - 1] = is_part_start[bounds[:-1]] = False
        # Duplicate the node between adjacent parts so that each has its own start and end nodes.
        shift = np.cumsum(is_part_start)
        is_part_start[bounds[:-1]] = True
        self._starts = starts + shift[starts]
        self._stops = stops + shift[starts]
        part_bounds = np.append(
            np.flatnonzero(is_part_start) + shift[is_part_start], bounds[-1] + shift[-1]
        )
        self._first = part_bounds[:-1]
        self._last = part_bounds[1:] - 1
        self._part = segment_ids(part_bounds)
        self._word_bounds = np.searchsorted(np.flatnonzero(is_part_start), bounds)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute each word's log-likelihood per column of piece scores (forward algorithm)."""
        forward = self._sweep(log_probabilities, self._starts, self._stops, self._first)
        return np.add.reduceat(forward[self._last], self._word_bounds[:-1])

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece, using ``weights`` as word frequencies."""
        forward = self._sweep(log_probabilities, self._starts, self._stops, self._first)
        backward = self._sweep(log_probabilities, self._stops, self._starts, self._last)
        part_ids = self._part[self._starts]
        weights = weights[segment_ids(self._word_bounds)]
        edge_scores = (
            forward[self._starts]
            + log_probabilities[self._pieces]
            + backward[self._stops]
        )
        edge_counts = (
            np.exp(edge_scores - forward[self._last][part_ids]) * weights[part_ids]
        )
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))

    def _sweep(
        self,
        scores: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        origins: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp of the scores of all paths to each node from its part's origin."""
        distances = np.abs(targets - origins[self._part[targets]])
        order = np.argsort(distances * len(self._part) + targets)
        sources = sources[order]
        targets = targets[order]
        piece_ids = self._pieces[order]
        edge_bounds = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        nodes = targets[edge_bounds[:-1]]
        distances = distances[order[edge_bounds[:-1]]]
        log_sums = np.zeros((len(self._part), *scores.shape[1:]))
        for start, stop in pairwise(
            np.flatnonzero(np.diff(distances, prepend=-1, append=-1))
        ):
            edges = slice(edge_bounds[start], edge_bounds[stop])
            incoming_scores = log_sums.take(sources[edges], axis=0) + scores.take(
                piece_ids[edges], axis=0
            )
            group_starts = edge_bounds[start:stop] - edges.start
            log_sums[nodes[start:stop]] = np.logaddexp.reduceat(
                incoming_scores, group_starts
            )
        return log_sums
