"""Shingling, MinHash signatures, and sequential and exact similarity tests for candidate pairs.

The sequential test is BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012).
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kinpath.llm.words import Words, as_bytes, sizes_to_bounds, segment_ids

SIGNATURE_TYPE = np.dtype("<u2")

_SHINGLES_PER_CHUNK = 512
_BITMAP_BYTES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class MinHash:
    """Parameters and similarity tests for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingle
    sets is at least ``threshold``. The false negative rate is at most ``miss_probability``, split
    equally between LSH banding and the sequential test. A signature has ``hashes`` values, which
    the sequential test compares ``batch`` at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    hashes: int = 288
    batch: int = 32

    @cached_property
    def band_rows(self) -> int:
        """The maximum rows per LSH band that meets the false negative budget at the threshold."""
        for rows in range(self.hashes, 0, -1):
            if (1 - self.threshold**rows) ** (
                self.hashes // rows
            ) <= self.miss_probability / 2:
                return rows
        raise ValueError(
            f"{self.hashes} hashes are too few for a threshold of {self.threshold}"
        )

    @property
    def bands(self) -> int:
        return self.hashes // self.band_rows

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches to avoid pruning, keyed by the total hashes compared after each batch.

        With a uniform prior and ``m`` matches among ``n`` values, the posterior of the similarity is
        Beta(m + 1, n - m + 1), whose mass above the threshold ``t`` is P(Binomial(n + 1, t) <= m).
        A pair is pruned once that mass falls below ``bound``. The probability of pruning a true
        near duplicate is less than ``bound / (1 - t)`` per batch.
        """
        batch_ends = [*range(self.batch, self.hashes, self.batch), self.hashes]
        bound = self.miss_probability / 2 * (1 - self.threshold) / len(batch_ends)
        bernoulli_pmf = [1 - self.threshold, self.threshold]
        binomial_pmf = np.array(bernoulli_pmf)
        min_matches = {}
        for n_compared in range(1, self.hashes + 1):
            binomial_pmf = np.convolve(binomial_pmf, bernoulli_pmf)
            if n_compared in batch_ends:
                min_matches[n_compared] = int(
                    np.searchsorted(np.cumsum(binomial_pmf), bound)
                )
        return min_matches

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = range(self.hashes)
        return np.array(
            [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in seeds], np.uint32
        )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, ignoring ASCII case.

        A text shorter than the shingle size produces one shingle; a text with no words has none.
        """
        words = Words(pc.ascii_lower(texts))
        word_counts = np.diff(words.bounds)
        bounds = sizes_to_bounds(
            np.maximum(word_counts - self.shingle_words + 1, word_counts > 0)
        )
        text_ids = segment_ids(bounds)
        starts = np.arange(bounds[-1]) + (words.bounds - bounds)[text_ids]
        stops = np.minimum(starts + self.shingle_words, words.bounds[1:][text_ids])
        hashes = words.run_hashes(starts, stops)
        return [
            _distinct(hashes[start:stop]) for start, stop in pairwise(bounds.tolist())
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a shingle set's signature: the low 16 bits of each hash function's minimum."""
        values = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(self.hashes, 0xFFFFFFFF, np.uint32)
        for offset in range(0, len(values), _SHINGLES_PER_CHUNK):
            permuted = (
                values[offset : offset + _SHINGLES_PER_CHUNK, None] * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes.astype(SIGNATURE_TYPE)

    def plausible(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the ``pairs`` of row indices into ``signatures`` that pass the sequential test."""
        matches, start = np.zeros(len(pairs), np.int64), 0
        for n_compared, min_matches in self.least_matches.items():
            if not len(pairs):
                break
            left, right = (
                signatures[:, start:n_compared].take(indices, axis=0)
                for indices in pairs.T
            )
            matches += np.einsum(
                "ij->i", (left == right).view(np.uint8), dtype=np.uint16
            )
            passing_idx = np.flatnonzero(matches >= min_matches)
            pairs, matches, start = (
                pairs.take(passing_idx, axis=0),
                matches[passing_idx],
                n_compared,
            )
        return pairs

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check two non-empty shingle sets against the threshold using exact Jaccard similarity."""
        union_size = len(_distinct(np.concatenate([left, right])))
        numerator, denominator = self._ratio
        return (
            denominator * (len(left) + len(right) - union_size)
            >= numerator * union_size
        )

    def similar_pairs(self, sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
        """Return the ``pairs`` of indices into ``sets`` that pass the ``similar`` test.

        Optimised for many pairs over few sets. Texts generated from the same template have few
        distinct shingles in total, so intersecting two bitmaps takes only a few machine words.
        """
        bitmaps = _shared_shingle_bitmaps(sets)
        intersection_sizes = np.zeros(len(pairs), np.int64)
        chunk_size = max(1, _BITMAP_BYTES_PER_CHUNK // bitmaps[0].nbytes)
        for offset in range(0, len(pairs), chunk_size):
            left, right = (
                bitmaps.take(indices, axis=0)
                for indices in pairs[offset : offset + chunk_size].T
            )
            intersection_sizes[offset : offset + chunk_size] = np.bitwise_count(
                left & right
            ).sum(axis=1)
        sizes = np.fromiter(map(len, sets), np.int64)
        union_sizes = sizes[pairs[:, 0]] + sizes[pairs[:, 1]] - intersection_sizes
        numerator, denominator = self._ratio
        return pairs[denominator * intersection_sizes >= numerator * union_sizes]


def stack_signatures(*columns: pa.Array) -> np.ndarray:
    """Concatenate binary signature columns into a matrix with one signature per row."""
    rows = [signature for column in columns for signature in as_bytes(column)]
    return np.frombuffer(b"".join(rows), SIGNATURE_TYPE).reshape(len(rows), -1)


def _shared_shingle_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap row per set, with a bit for each shingle that occurs in two or more sets."""
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs > 1
    shared_mask = is_shared[shingle_ids]
    set_ids = segment_ids(sizes_to_bounds(list(map(len, sets))))[shared_mask]
    word_idx, bit_idx = np.divmod(
        (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]], 64
    )
    width = np.count_nonzero(is_shared) // 64 + 1
    bitmaps = np.zeros(len(sets) * width, np.uint64)
    np.add.at(
        bitmaps, set_ids * width + word_idx, np.uint64(1) << bit_idx.astype(np.uint64)
    )
    return bitmaps.reshape(-1, width)


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
