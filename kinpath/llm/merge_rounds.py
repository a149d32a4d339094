"""Vectorised byte-pair encoding (BPE) of a batch of words, in rounds over a flat symbol array."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np

from kinpath.llm.words import sizes_to_bounds, segment_ids

# A word needs one round per merge, so words with more symbols than this are split into parts.
PART_SYMBOLS = 256

_NO_RANK = np.iinfo(np.int32).max

Encoded = tuple[np.ndarray, np.ndarray]
"""The concatenated symbols of a batch of words, and the offsets that delimit each word."""


class BpeMerges:
    """A BPE merge table.

    Adjacent pieces can merge if their concatenation is in the vocabulary. Pairs are ranked by the
    score of the merged piece.
    """

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]) -> None:
        pairs = sorted(
            (ids[piece[:split]] << 32 | ids[piece[split:]], merged)
            for piece, merged in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        # Append a sentinel entry for pairs that cannot be merged.
        self._pairs, merged = np.array([*pairs, (np.iinfo(np.int64).max, 0)]).T.copy()
        self._merged = merged.astype(np.int32)
        self._ranks = np.unique(-np.array(scores), return_inverse=True)[1][
            merged
        ].astype(np.int32)
        self._ranks[-1] = _NO_RANK

    def apply(self, symbols: np.ndarray, bounds: np.ndarray) -> Encoded:
        """Repeatedly merge the best-ranked pair in each word, choosing the leftmost on ties."""
        part_bounds = sizes_to_bounds(-(-np.diff(bounds) // PART_SYMBOLS))
        word_ids = segment_ids(part_bounds)
        starts = (
            bounds[word_ids]
            + (np.arange(len(word_ids)) - part_bounds[word_ids]) * PART_SYMBOLS
        )
        merged = self._rounds(symbols, starts)

        cache: dict[bytes, np.ndarray] = {}
        for long_word in np.flatnonzero(np.diff(part_bounds) > 1):
            word_slice = slice(bounds[long_word], bounds[long_word + 1])
            self._mend_seams(symbols[word_slice], merged[word_slice], cache)
        is_piece = merged >= 0
        return merged[is_piece], sizes_to_bounds(is_piece)[bounds]

    def _rounds(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Run all merge rounds, returning each piece at its first symbol's index and -1 elsewhere.

        Each round finds the pair with the lowest (rank, position) in every word and merges them all
        at once. The arrays are then compacted by dropping the consumed symbols and the words with
        no mergeable pairs left.
        """
        result = np.full(len(symbols), -1, np.int32)
        original_pos = np.arange(len(symbols))
        sizes = np.diff(starts, append=len(symbols))
        merge_idx = self._entries(symbols, np.roll(symbols, -1))
        while len(sizes):
            stops = np.cumsum(sizes)
            merge_idx[stops - 1] = -1
            sort_keys = self._ranks[merge_idx].astype(np.int64) << 32 | np.arange(
                len(merge_idx)
            )
            rank, pos = np.divmod(
                np.minimum.reduceat(sort_keys, stops - sizes), 1 << 32
            )
            has_merge = rank != _NO_RANK
            keep_mask = np.repeat(has_merge, sizes)
            pos = pos[has_merge]
            result[original_pos[~keep_mask]] = symbols[~keep_mask]

            merged = self._merged[merge_idx[pos]]
            keep_mask[pos + 1] = False
            symbols = symbols[keep_mask]
            original_pos = original_pos[keep_mask]
            merge_idx = merge_idx[keep_mask]
            pos_in_word = pos - (stops - sizes)[has_merge]
            sizes = sizes[has_merge] - 1
            pos = np.cumsum(sizes) - sizes + pos_in_word
            symbols[pos] = merged
            # Only the pairs on either side of a merge need a new lookup. Pairs that cross a word
            # boundary are masked out in the next round.
            merge_idx[pos - 1] = self._entries(symbols[pos - 1], merged)
            merge_idx[pos] = self._entries(merged, symbols.take(pos + 1, mode="wrap"))
        return result

    def _entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        merge_idx = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[merge_idx] == pairs, merge_idx, -1)

    def _mend_seams(
        self, symbols: np.ndarray, merged: np.ndarray, cache: dict[bytes, np.ndarray]
    ) -> None:
        """Update ``merged`` in place at part boundaries to match the encoding of the whole word.

        A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
        the encoding of that pair's text. It is therefore enough to re-encode a window around each
        boundary, widening it until its outermost pieces are unchanged.
        """
        size = len(symbols)
        for boundary, part_end in pairwise(
            [*range(PART_SYMBOLS, size, PART_SYMBOLS), size]
        ):
            radius = 8
            while True:
                start, stop = max(0, boundary - radius), min(
                    part_end, boundary + radius
                )
                while merged[start] < 0:
                    start -= 1
                while stop < part_end and merged[stop] < 0:
                    stop += 1
                window = symbols[start:stop]
                if (reencoded := cache.get(window.tobytes())) is None:
                    reencoded = cache[window.tobytes()] = self._rounds(
                        window, np.zeros(1, np.int64)
                    )
                old, new = (
                    pieces[pieces >= 0] for pieces in (merged[start:stop], reencoded)
                )
                if (start == 0 or old[0] == new[0]) and (
                    stop == part_end or old[-1] == new[-1]
                ):
                    break
                radius *= 2
            merged[start:stop] = reencoded
