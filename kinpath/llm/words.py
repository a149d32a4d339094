"""Vectorized tokenization and hashing of text batches inside Arrow tasks."""

from collections.abc import Callable, Iterable
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

# Bytes of text that a task processes at a time, regardless of the input batch size.
SLICE_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# The SplitMix64 multipliers: two odd 64-bit constants with well-mixed bits.
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_MEMO_BYTES = 96 << 20
_MEMO_ENTRY_OVERHEAD = 140


def use_small_batches(df: DataFrame) -> None:
    """Limit the session's Arrow batches to ``SLICE_BYTES``, unless a limit is already configured.

    By default a batch of texts can reach 64 MB, and a task holds several copies of it in off-heap
    memory that Spark does not track.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` in each segment."""
    return np.diff(sizes_to_bounds(values)[bounds])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of ``texts``, each within ``max_bytes`` excluding its last text."""
    starts = sizes_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_indices = np.flatnonzero(np.diff(starts // max_bytes, prepend=-1)).tolist()
    return [
        slice(start, stop) for start, stop in pairwise([*split_indices, len(texts)])
    ]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def split_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``data`` at ``bounds`` into an Arrow binary array without copying the bytes."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def join_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of ``values``; the inverse of ``split_bytes``."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


class Words:
    """A batch of texts tokenized on ASCII whitespace.

    ``data`` holds the UTF-8 bytes of all texts, each followed by a line feed, and ``text_bounds``
    holds their byte offsets. Word ``i`` is ``data[starts[i]:stops[i]]``. ``bounds`` gives each
    text's range of word indices. The optional ``breaks`` callback returns additional offsets in
    ``data``, inside words, at which to split.
    """

    def __init__(
        self, texts: pa.Array, breaks: Callable[[np.ndarray], np.ndarray] | None = None
    ) -> None:
        raw = texts.cast(pa.large_binary()).fill_null(b"")
        empty, line_feed = pa.array([b"", b"\n"], pa.large_binary())
        terminated = pc.binary_join_element_wise(raw, empty, line_feed)
        self.data, self.text_bounds = join_bytes(terminated)
        is_whitespace = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        offsets = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        if breaks:
            offsets = np.sort(
                np.concatenate([offsets, breaks(self.data).repeat(2)]), kind="stable"
            )
        self.starts = offsets[0::2]
        self.stops = offsets[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        words_and_gaps = split_bytes(self.data, np.append(offsets, len(self.data)))
        encoded = words_and_gaps.take(np.arange(0, len(offsets), 2)).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = as_bytes(encoded.dictionary)

    def __len__(self) -> int:
        return len(self.ids)

    @cached_property
    def line_bounds(self) -> np.ndarray:
        """Byte offsets of the lines in ``data``. Each line includes its line feed."""
        return np.concatenate([[0], np.flatnonzero(self.data == 0x0A) + 1])

    def code_points_before(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets."""
        return offsets - np.searchsorted(
            np.flatnonzero((self.data & 0xC0) == 0x80), offsets
        )

    @cached_property
    def _hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.vocabulary), np.uint64)[
            self.ids
        ]

    def run_hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a 64-bit rolling hash of each word span. Long spans can be crafted to collide."""
        multiplier = MULTIPLIERS[0]
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (multiplier, pow(multiplier, -1, 1 << 64))
        )
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self._hashes * powers, out=prefix_sums[1:])
        return (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]

    def run_digests(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a non-polynomial 64-bit hash of each word span. Costs one hash call per span."""
        offsets = (
            (indices * self._hashes.itemsize).tolist() for indices in (starts, stops)
        )
        spans = map(self._hashes.tobytes().__getitem__, map(slice, *offsets))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(starts))


class WordCache:
    """A memory-bounded, per-task cache for the results of an expensive function of words.

    The function is not stored. It is often a bound method of the cache's owner, and the reference
    cycle would keep both objects alive during the worker's subsequent tasks.
    """

    def __init__(self) -> None:
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def get(
        self, words: list[bytes], compute: Callable[[list[bytes]], Iterable[bytes]]
    ) -> list[bytes]:
        if self._size > _MEMO_BYTES:
            self._known, self._size = {}, 0
        values = list(map(self._known.get, words))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        new_words = [words[index] for index in miss_indices]
        computed = list(compute(new_words))
        for index, word, value in zip(miss_indices, new_words, computed, strict=True):
            values[index] = self._known[word] = value
        self._size += (
            sum(map(len, new_words + computed)) + len(new_words) * _MEMO_ENTRY_OVERHEAD
        )
        return values
