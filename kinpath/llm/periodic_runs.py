"""Detect and collapse periodically repeating word sequences, such as looping model output.

Every word in such a *run* occurs multiple times within it. A word that occurs too rarely in its
text segment therefore cannot belong to a run, and the segment can be split there. Counting and
splitting repeat until the segments are stable. This prunes ordinary prose within a few iterations,
and only the remaining segments are scanned for periods.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct
from pyspark.sql.pandas.types import from_arrow_type

from kinpath.llm.columns import unpack_rows
from kinpath.llm.words import (
    Words,
    sizes_to_bounds,
    split_bytes,
    segment_ids,
    slice_by_bytes,
    segment_sums,
)

_RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
_COLLAPSE_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_dropped_words", pa.int64()),
        ("runs", pa.list_(_RUN_TYPE)),
        ("shortened", pa.binary()),
    ]
)

# Adversarial input may lose only one word per iteration. Beyond this depth it is cheaper to scan
# the segment without splitting further, which finds the same runs.
_MAX_DEPTH = 64


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 12
    min_repeats: int = 2

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run repeats at least twice")


class Runs(NamedTuple):
    """Runs stored as parallel arrays. Run ``i`` covers the word range ``[start[i], stop[i])``."""

    start: np.ndarray
    stop: np.ndarray
    period: np.ndarray


def collapse_periodic_runs(
    documents: DataFrame, rule: RunRule = RunRule()
) -> DataFrame:
    """Collapse each periodic run in ``text`` to its first period, keeping all rows.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal span of words that
    repeats at a fixed distance, and its period is the smallest such distance. Runs may overlap or
    nest; a word is removed, along with its preceding whitespace, if it falls after the first period
    of any run that contains it. The rest of the text is unchanged.

    Adds ``n_words`` and ``n_dropped_words`` for the original text, and all its ``runs`` sorted by
    start and period, each with a ``start``, ``length`` and ``period`` in words. Null and empty texts
    have no words and are unchanged. Each result depends only on the row's text, so ids and duplicate
    rows have no effect. Requires no shuffle and takes roughly linear time in the text length,
    regardless of the periods.
    """

    @arrow_udf(from_arrow_type(_COLLAPSE_RESULT_TYPE))
    def collapse_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch)
        ):
            yield _collapse_runs(Words(texts), rule)

    rows = documents.select(
        struct("*").alias("row"), collapse_texts("text").alias("found")
    )
    new_columns = {
        name: col("found")[name] for name in ("n_words", "n_dropped_words", "runs")
    }
    text = expr("IF(found.n_dropped_words > 0, string(found.shortened), row.text)")
    return unpack_rows(rows, {"text": text, **new_columns})


def _collapse_runs(words: Words, rule: RunRule) -> pa.Array:
    runs = find_runs(words.ids, words.bounds, rule)
    run_bounds = np.searchsorted(runs.start, words.bounds)
    relative_starts = runs.start - words.bounds[segment_ids(run_bounds)]
    run_structs = pa.StructArray.from_arrays(
        [relative_starts, runs.stop - runs.start, runs.period], type=_RUN_TYPE
    )

    is_dropped = _coverage_mask(len(words), runs.start + runs.period, runs.stop)
    drop_starts, drop_stops = (
        np.flatnonzero(np.diff(is_dropped, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    # Send only the modified texts back to the JVM, without their appended newlines.
    has_runs = np.diff(run_bounds) > 0
    ends = words.text_bounds[:-1][has_runs], words.text_bounds[1:][has_runs] - 1
    edges = np.sort(
        np.concatenate(
            [*ends, words.stops[drop_starts - 1], words.stops[drop_stops - 1]]
        )
    )
    starts, ends = edges[0::2], edges[1::2]
    output_bytes = words.data[_coverage_mask(len(words.data), starts, ends)]
    output_bounds = sizes_to_bounds(ends - starts)[
        np.searchsorted(starts, words.text_bounds)
    ]

    columns = [
        np.diff(words.bounds),
        segment_sums(is_dropped, words.bounds),
        pa.ListArray.from_arrays(run_bounds.astype(np.int32), run_structs),
        split_bytes(output_bytes, output_bounds).cast(pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, type=_COLLAPSE_RESULT_TYPE)


def _coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true within any ``[start, stop)`` range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, stops, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def find_runs(ids: np.ndarray, bounds: np.ndarray, rule: RunRule) -> Runs:
    """Return the runs in word ``ids``, sorted by start and period. ``bounds`` delimits the texts."""
    segment_labels = find_candidate_segments(ids, bounds, rule)
    positions = np.flatnonzero(segment_labels >= 0)
    segment_bounds = np.append(
        np.flatnonzero(np.diff(segment_labels[positions], prepend=-1)), len(positions)
    )
    # Surround each segment with unique sentinels so that matches cannot cross its boundaries.
    symbols = np.insert(
        ids[positions], segment_bounds, -1 - np.arange(len(segment_bounds))
    )
    source_positions = np.insert(positions, segment_bounds, -1)
    segment_starts = segment_bounds[:-1] + np.arange(1, len(segment_bounds))

    start, stop, period = _scan_lags(
        symbols, segment_starts, np.diff(segment_bounds), rule
    )
    order = np.lexsort((period, start))
    return Runs(
        source_positions[start[order]],
        source_positions[stop[order] - 1] + 1,
        period[order],
    )


def find_candidate_segments(
    ids: np.ndarray, bounds: np.ndarray, rule: RunRule
) -> np.ndarray:
    """Label each word with the start index of its stable segment, or -1 if it cannot be in a run."""
    labels = bounds[segment_ids(bounds)]
    active_indices = np.arange(len(ids))
    for _ in range(_MAX_DEPTH):
        if not len(active_indices):
            break
        previous_labels = labels[active_indices]
        codes = _factorize_pairs(previous_labels, ids[active_indices])
        is_rare = np.bincount(codes)[codes] < rule.min_repeats

        was_start = np.diff(previous_labels, prepend=-1) != 0
        is_start = was_start | is_rare | np.append(False, is_rare[:-1])
        child_ids = np.cumsum(is_start) - 1
        parent_ids = np.cumsum(was_start) - 1
        is_candidate = ~is_rare & (np.bincount(child_ids)[child_ids] >= rule.min_words)
        labels[active_indices] = np.where(
            is_candidate, active_indices[is_start][child_ids], -1
        )
        active_indices = active_indices[
            is_candidate & (np.bincount(parent_ids, is_rare)[parent_ids] > 0)
        ]
    return labels


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of 32-bit values as dense integer codes starting at 0."""
    pairs = (left.astype(np.int64) << 32) + right
    return pa.array(pairs).dictionary_encode().indices.to_numpy()


def _scan_lags(
    symbols: np.ndarray,
    segment_starts: np.ndarray,
    segment_sizes: np.ndarray,
    rule: RunRule,
) -> Runs:
    """Find runs by comparing each segment with itself at every lag that could be a period.

    A run needs a known number of consecutive matches, so words are sampled at that stride and each
    match is extended in both directions. This takes O(n log n) comparisons across all lags. Lags are
    batched into power-of-two ranges, each of which needs about one comparison per word.
    """
    runs = Runs(*np.empty((3, 0), np.int64))
    matcher = _Matcher(symbols)
    max_lags = segment_sizes // rule.min_repeats
    for exponent in range(int(max_lags.max(initial=0)).bit_length()):
        segment, offset = _counted(
            (max_lags + 1 - (1 << exponent)).clip(0, 1 << exponent)
        )
        lag = offset + (1 << exponent)
        min_matches = np.maximum(rule.min_words, rule.min_repeats * lag) - lag
        scan, offset = _counted((segment_sizes[segment] - lag) // min_matches)
        positions = segment_starts[segment[scan]] + (offset + 1) * min_matches[scan] - 1
        is_match = symbols[positions] == symbols[positions + lag[scan]]
        positions = positions[is_match]
        lag = lag[scan[is_match]]
        min_matches = min_matches[scan[is_match]]

        start, stop = matcher.extend(positions, lag)
        is_run = stop - start >= min_matches
        new_runs = (start[is_run], (stop + lag)[is_run], lag[is_run])
        runs = _deduplicate_runs(Runs(*map(np.concatenate, zip(runs, new_runs))))
    return runs


def _counted(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, n)`` with ``0 <= n < counts[i]`` as two parallel arrays."""
    bounds = sizes_to_bounds(counts)
    group_ids = segment_ids(bounds)
    return group_ids, np.arange(len(group_ids)) - bounds[group_ids]


def _deduplicate_runs(runs: Runs) -> Runs:
    """Keep the smallest period for each span, since a run also matches at multiples of its period."""
    order = np.lexsort((runs.period, runs.stop, runs.start))
    start, stop, period = (column[order] for column in runs)
    is_first = (np.diff(start, prepend=-1) != 0) | (np.diff(stop, prepend=-1) != 0)
    return Runs(start[is_first], stop[is_first], period[is_first])


class _Matcher:
    """Extends matches exactly, without comparing hashes, in a logarithmic number of steps.

    Level ``k`` assigns a code to each substring of ``2 ** k`` symbols so that equal substrings share
    a code (Karp, Miller and Rosenberg, 1972). Levels are built until all codes are unique.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels: list[np.ndarray] = []
        codes = _factorize_pairs(symbols, symbols)
        while codes.max(initial=-1) + 1 < len(codes):
            shifted_codes = np.roll(codes, -(1 << len(self._levels)))
            self._levels.append(codes)
            codes = _factorize_pairs(codes, shifted_codes)

    def extend(
        self, positions: np.ndarray, lag: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximal range around each position that matches the symbols ``lag`` ahead."""
        start, stop = positions.copy(), positions.copy()
        for level, codes in reversed(list(enumerate(self._levels))):
            step = 1 << level
            start -= step * (codes[start - step] == codes[start - step + lag])
            stop += step * (codes[stop] == codes[stop + lag])
        return start, stop
