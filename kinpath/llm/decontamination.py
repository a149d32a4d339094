"""Detect benchmark contamination: passages of benchmark questions and answers in documents."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import count, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct
from pyspark.sql.pandas.types import from_arrow_type

from kinpath.llm.automaton import Automaton
from kinpath.llm.columns import WORD_PATTERN, normalized_words, unpack_rows
from kinpath.llm.words import (
    Words,
    as_bytes,
    sizes_to_bounds,
    segment_ids,
    slice_by_bytes,
    use_small_batches,
)
from kinpath.storage.scratch import apply_materialized_steps, materialize_with_metrics

_WORD = re.compile(WORD_PATTERN)
# Translation table that lowercases ASCII letters and maps every word separator byte to a space.
_NORMALISE = bytes(
    byte if _WORD.match(chr(byte)) else 0x20 for byte in bytes(range(256)).lower()
)

_SPAN = pa.struct(
    [(name, pa.int32()) for name in ("first_word", "n_words", "start", "end")]
)
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("hit_spans", pa.list_(_SPAN)),
    ]
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    automaton_bytes: int = 256 << 20,
) -> DataFrame:
    """Annotate each row with the spans that match ``window`` consecutive words of a benchmark item.

    ``benchmark`` has columns ``item_id, text``; questions and answers can be separate rows or one
    text. An item shorter than ``window`` is matched in full. Matching ignores ASCII case and
    punctuation.

    Adds ``n_words``, ``n_hit`` (the number of words covered by any match), ``item_ids`` (distinct,
    sorted as strings) and ``hit_spans``. Each span has ``first_word``, ``n_words``, and ``start``
    and ``end`` as code point offsets into the original text. Null and empty texts have no words in
    either input. An item with a null id still matches but is omitted from ``item_ids``. Results
    depend only on each row's text, so document ids and duplicate rows do not affect them.

    All benchmark n-grams are compiled into one Aho-Corasick automaton over word ids. It is built
    once, broadcast, and scans each text once without a shuffle. Its size is bounded up front: the
    default ``automaton_bytes`` fits about two million benchmark words. Larger benchmarks are
    sharded across several automata, which gives the same result at the cost of one pass over the
    documents per shard.
    """
    use_small_batches(documents)
    items = benchmark.select(
        col("item_id").cast("string"), normalized_words("text").alias("words")
    )
    n_windows_sql = f"greatest(1, size(words) - {window} + 1)"
    items, metrics = materialize_with_metrics(
        items.where("size(words) > 0")
        .selectExpr(
            "item_id", "array_join(words, ' ') AS text", f"{n_windows_sql} AS windows"
        )
        .distinct(),
        bytes=f"coalesce(sum(octet_length(text) + windows * {13 * window + 8}L), 0)",
    )
    n_shards = max(1, ceil(metrics["bytes"] / automaton_bytes))
    shards = (
        items.where(f"pmod(xxhash64(item_id, text), {n_shards}) = {n}")
        for n in range(n_shards)
    )
    *prior_scans, final_scan = (
        partial(_scan_rows, items=shard, window=window) for shard in shards
    )
    null_result = lit(None).cast(from_arrow_type(_SCAN_RESULT_TYPE))
    rows = documents.select(struct("*").alias("row"), null_result.alias("found"))

    result_cols = {name: col("found")[name] for name in _SCAN_RESULT_TYPE.names}
    n_hit = expr("aggregate(found.hit_spans, 0L, (n, span) -> n + span.n_words)")
    return unpack_rows(
        final_scan(apply_materialized_steps(rows, prior_scans)),
        {**result_cols, "n_hit": n_hit},
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    packed = documents.select("text", struct("*").alias("original"))
    return (
        find_contamination(packed, benchmark, **options)
        .where("n_hit = 0")
        .select("original.*")
    )


def _scan_rows(rows: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Scan each row's text for ``items`` and merge the matches into the ``found`` column."""
    scanner_args = rows.sparkSession.sparkContext.broadcast(
        _compile_scanner_args(items.toArrow(), window)
    )

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        scanner = _Scanner(*scanner_args.value)
        for texts, prior_results in batches:
            for chunk in slice_by_bytes(texts):
                yield pa.array(
                    scanner.scan(texts[chunk], prior_results[chunk].to_pylist()),
                    _SCAN_RESULT_TYPE,
                )

    return rows.withColumn("found", scan("row.text", "found"))


def _compile_scanner_args(
    items: pa.Table, window: int
) -> tuple[tuple, dict[bytes, int], list[str | None]]:
    """Build the ``_Scanner`` arguments, using types a worker can unpickle without this package."""
    words = _split_normalized_words(items["text"].combine_chunks())
    sizes = np.diff(words.bounds)
    window_bounds = sizes_to_bounds(np.maximum(sizes - window + 1, 1))
    item_idx = segment_ids(window_bounds)
    starts = np.arange(len(item_idx)) + (words.bounds - window_bounds)[item_idx]
    automaton = Automaton.build(
        words.ids + 1, starts, np.minimum(sizes, window)[item_idx], item_idx
    )
    return (
        tuple(automaton),
        dict(zip(words.vocabulary, count(1))),
        items["item_id"].to_pylist(),
    )


def _split_normalized_words(texts: pa.Array) -> Words:
    """Normalize and tokenize ``texts``, preserving each word's original byte offsets."""
    normalized = [raw.translate(_NORMALISE) for raw in as_bytes(texts)]
    return Words(pa.array(normalized, pa.large_binary()))


class _Scanner:
    """Matches texts against benchmark items using an automaton and its word-to-symbol mapping."""

    def __init__(
        self, automaton_fields: tuple, symbols: dict[bytes, int], item_ids: list
    ) -> None:
        self._automaton = Automaton(*automaton_fields)
        self._symbols = symbols
        self._item_ids = item_ids

    def scan(self, texts: pa.Array, prior_results: list[dict | None]) -> list[dict]:
        """Return the matches for each text, merged with ``prior_results`` from earlier passes."""
        words = _split_normalized_words(texts)
        states = self._states(words)
        lengths = self._automaton.longest[states]
        results = [
            prior or {"n_words": n_words, "item_ids": [], "hit_spans": []}
            for prior, n_words in zip(prior_results, np.diff(words.bounds).tolist())
        ]
        hit_texts = np.unique(
            np.searchsorted(words.bounds, np.flatnonzero(lengths), "right") - 1
        )
        for text_idx in hit_texts:
            result, word_slice = results[text_idx], slice(
                *words.bounds[text_idx : text_idx + 2]
            )
            ends = np.flatnonzero(lengths[word_slice])
            hit_ids = {
                self._item_ids[i]
                for i in self._automaton.labels_at(states[word_slice][ends])
            }
            result["item_ids"] = sorted(hit_ids.union(result["item_ids"]) - {None})
            spans = np.column_stack(
                [ends + 1 - lengths[word_slice][ends], lengths[word_slice][ends]]
            )
            prior = [
                (span["first_word"], span["n_words"]) for span in result["hit_spans"]
            ]
            result["hit_spans"] = _to_original_spans(
                words, text_idx, *np.vstack([spans, *prior]).T
            )
        return results

    def _states(self, words: Words) -> np.ndarray:
        """Return the state after each word, using symbol 0 to reset the automaton between texts."""
        symbols = np.fromiter(
            map(self._symbols.get, words.vocabulary, repeat(0)), np.int32
        )
        stops = words.bounds[1:]
        states = self._automaton.run(np.insert(symbols[words.ids], stops, 0))
        return np.delete(states, stops + np.arange(len(stops)))


def _to_original_spans(
    words: Words, text_idx: int, starts: np.ndarray, lengths: np.ndarray
) -> list[dict]:
    """Merge a text's overlapping or adjacent word spans and map them to code point offsets."""
    size = (starts + lengths).max() + 1
    deltas = np.bincount(starts, minlength=size) - np.bincount(
        starts + lengths, minlength=size
    )
    starts, stops = (
        np.flatnonzero(np.diff(deltas.cumsum() > 0, prepend=False)).reshape(-1, 2).T
    )
    word_offset, (begin, end) = (
        words.bounds[text_idx],
        words.text_bounds[text_idx : text_idx + 2],
    )
    byte_pos = (
        np.array(
            [words.starts[word_offset + starts], words.stops[word_offset + stops - 1]]
        )
        - begin
    )
    continuations = np.flatnonzero((words.data[begin:end] & 0xC0) == 0x80)
    spans = np.vstack(
        [starts, stops - starts, byte_pos - np.searchsorted(continuations, byte_pos)]
    )
    return [dict(zip(_SPAN.names, span)) for span in spans.T.tolist()]
