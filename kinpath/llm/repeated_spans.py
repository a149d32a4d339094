"""Span-level deduplication: remove passages that already occur earlier in the corpus."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    length,
    lit,
    when,
)

from kinpath.llm.columns import KEY_TYPE, document_key, pack_keyed_rows, unpack_rows
from kinpath.llm.words import MULTIPLIERS, Words, slice_by_bytes, use_small_batches
from kinpath.operators.joins import is_small, skew_join
from kinpath.storage.scratch import keeps_only_result, materialize

_SENTENCE_END_PATTERN = r"""[.!?…。！？]["'”’»)\]」』）]*$"""
_CAPITALISED = r"^\p{Lu}"
# Ranges of the first two UTF-8 bytes of kana and CJK unified ideographs.
_UNSPACED_SCRIPT_RANGES = ((0xE381, 0xE383), (0xE390, 0xE9BF))
_LAST_RANK = 2**63 - 1
_SPAN_SCHEMA = (
    f"key {KEY_TYPE}, start INT, end INT, hash BIGINT, check INT, seen_in_text BOOLEAN"
)


@dataclass(frozen=True)
class SpanRule:
    """Thresholds for treating consecutive sentences as a span.

    A span needs at least ``sentences`` sentences and ``min_words`` words, so common phrases are
    not treated as duplicates. A run of ``enough_words`` words qualifies at any sentence count.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30


def remove_repeated_spans(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove sentences in previously seen spans from ``text``, preserving all rows.

    Adds ``removed_spans``, the ``start`` and ``end`` of each removed range as code point offsets
    into the original text, and ``n_removed_chars``. An existing ``n_chars`` column is updated for
    modified rows.

    A sentence ends at the end of a line or at a word ending in ``.``, ``!`` or ``?``. Text pasted
    mid-sentence is detectable only by capitalization, so a capitalized word also starts a sentence
    if it begins a run of at least ``min_words`` words with no other capitalized word. Spans are
    compared word by word, ignoring whitespace. Each Chinese or Japanese character starts a word.

    "Previously" means earlier in the same text or under a smaller ``doc_id``; null ids sort last.
    Rows with the same id are not deduplicated against each other, so duplicate rows get the same
    result. Null and empty texts are unchanged, and a fully duplicated text becomes empty.
    """
    ranges = repeated_ranges(documents, rule)
    ranges = broadcast(ranges) if is_small(ranges) else ranges
    joined = pack_keyed_rows(documents).join(ranges, "key", "left")
    cuts = col("cuts")
    deduped_text = arrow_udf(_remove_ranges, "string")(
        when(cuts.isNotNull(), col("row.text")), cuts
    )
    updates = {
        "text": coalesce(deduped_text, "row.text"),
        "removed_spans": coalesce(cuts, array()),
        "n_removed_chars": coalesce("n_removed_chars", lit(0)),
    }
    if "n_chars" in documents.columns:
        updates["n_chars"] = coalesce(length(deduped_text), "row.n_chars")
    return unpack_rows(joined, updates)


@keeps_only_result
def repeated_ranges(documents: DataFrame, rule: SpanRule) -> DataFrame:
    """Return ``key, cuts, n_removed_chars`` for each document with text to remove."""

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _extract_spans(batch[chunk], rule)
                for chunk in slice_by_bytes(batch["text"])
            )

    use_small_batches(documents)
    spans = materialize(
        documents.select(document_key(), "text").mapInArrow(hash_spans, _SPAN_SCHEMA)
    )
    rank = f"IF(key.unnamed, {_LAST_RANK}, key.doc_id)"
    first_in_text = spans.where("NOT seen_in_text").drop("seen_in_text")
    shared_spans = (
        first_in_text.groupBy("hash", "check")
        .agg(expr(f"min({rank}) AS first_rank"), expr(f"max({rank}) AS last_rank"))
        .where("first_rank < last_rank")
        .drop("last_rank")
    )
    # Shared spans grow with the corpus, so use a sort-merge join and never broadcast them.
    first_ranks = materialize(shared_spans).hint("merge")
    duplicates = skew_join(
        first_in_text,
        first_ranks,
        ["hash", "check"],
        "left_semi",
        where=f"first_rank < {rank}",
    )
    return _merge_ranges(
        duplicates.unionByName(spans.where("seen_in_text").drop("seen_in_text"))
    )


def _merge_ranges(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_gap_flag = spans.select(
        "key", "start", "end", (col("start") > prev_max_end).alias("after_gap")
    )
    with_range_id = with_gap_flag.withColumn("cut", count_if("after_gap").over(window))
    merged = with_range_id.groupBy("key", "cut").agg(
        expr("min(start) start"), expr("max(end) end")
    )
    return merged.groupBy("key").agg(
        expr("sort_array(collect_list(struct(start, end))) AS cuts"),
        expr("sum(end - start) AS n_removed_chars"),
    )


def _unspaced_word_starts(data: np.ndarray) -> np.ndarray:
    """Return byte offsets of kana and ideographs that follow a non-whitespace character."""
    lead_offsets = np.flatnonzero(data[1:-1] >= _UNSPACED_SCRIPT_RANGES[0][0] >> 8) + 1
    prefixes = data[lead_offsets].astype(np.int32) << 8 | data[lead_offsets + 1]
    is_unspaced = np.any(
        [
            (low <= prefixes) & (prefixes <= high)
            for low, high in _UNSPACED_SCRIPT_RANGES
        ],
        axis=0,
    )
    return lead_offsets[is_unspaced & (data[lead_offsets - 1] > 0x20)]


def _sentence_bounds(words: Words, rule: SpanRule) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    vocabulary = pa.array(words.vocabulary, pa.large_binary()).view(pa.large_string())

    def find_word_indices(pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
        return np.flatnonzero(matches[words.ids])

    is_start = np.zeros(len(words) + 1, bool)
    is_start[np.searchsorted(words.starts, words.line_bounds)] = True
    is_start[find_word_indices(_SENTENCE_END_PATTERN) + 1] = True
    is_candidate = is_start.copy()
    is_candidate[find_word_indices(_CAPITALISED)] = True
    candidates = np.flatnonzero(is_candidate)
    is_start[candidates[:-1][np.diff(candidates) >= rule.min_words]] = True
    return np.flatnonzero(is_start)


def _shortest_span_ends(bounds: np.ndarray, rule: SpanRule) -> np.ndarray:
    """Return the exclusive end sentence index of the shortest span starting at each sentence."""
    ends_by_sentences = np.arange(len(bounds) - 1) + rule.sentences
    ends_by_min_words, ends_by_enough_words = (
        np.searchsorted(bounds, bounds[:-1] + n)
        for n in (rule.min_words, rule.enough_words)
    )
    return np.minimum(
        np.maximum(ends_by_sentences, ends_by_min_words), ends_by_enough_words
    )


def _extract_spans(batch: pa.RecordBatch, rule: SpanRule) -> pa.RecordBatch:
    """Extract and hash the shortest span starting at, and the shortest ending at, each sentence.

    Any longer span is covered by the minimal spans it contains, so it does not need to be hashed.
    """
    words = Words(batch["text"], breaks=_unspaced_word_starts)
    bounds = _sentence_bounds(words, rule)
    n_sentences = len(bounds) - 1
    sentences = np.arange(n_sentences)
    forward_stops = _shortest_span_ends(bounds, rule)
    backward_starts = (
        n_sentences - _shortest_span_ends(len(words) - bounds[::-1], rule)[::-1]
    )
    is_backward_only = (backward_starts >= 0) & (
        forward_stops[backward_starts.clip(0)] != sentences + 1
    )
    starts = np.append(sentences, backward_starts[is_backward_only])
    stops = np.append(forward_stops, sentences[is_backward_only] + 1)

    text_sentence_bounds = np.searchsorted(bounds, words.bounds)
    text_ids = np.searchsorted(text_sentence_bounds, starts, side="right") - 1
    valid_indices = np.flatnonzero(stops <= text_sentence_bounds[text_ids + 1])
    valid_indices = valid_indices[np.argsort(starts[valid_indices], kind="stable")]
    text_ids = text_ids[valid_indices]
    starts = bounds[starts[valid_indices]]
    stops = bounds[stops[valid_indices]]

    hashes = words.run_digests(starts, stops)
    checksums = words.run_hashes(starts, stops) >> np.uint64(32)
    salted_hashes = pd.Index(
        hashes + text_ids.astype(np.uint64) * np.uint64(MULTIPLIERS[1])
    )
    # Extend each span to the next word so that removing it does not leave doubled whitespace.
    next_word_start = np.append(words.starts, len(words.data))[stops]
    end_offset = np.minimum(next_word_start, words.text_bounds[text_ids + 1] - 1)
    text_offset, start_offset, end_offset = words.code_points_before(
        np.stack([words.text_bounds[text_ids], words.starts[starts], end_offset])
    )
    return pa.record_batch(
        {
            "key": batch["key"].take(text_ids),
            "start": (start_offset - text_offset).astype(np.int32),
            "end": (end_offset - text_offset).astype(np.int32),
            "hash": hashes.view(np.int64),
            "check": checksums.astype(np.int32),
            "seen_in_text": salted_hashes.duplicated(),
        }
    )


def _remove_ranges(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    def remove_from_text(
        raw_text: bytes | None, ranges: list[dict] | None
    ) -> str | None:
        if ranges is None:
            return None
        text = raw_text.decode(errors="replace")
        segments = []
        offset = 0
        for span in ranges:
            before = text[offset : span["start"]]
            removed = text[span["start"] : span["end"]]
            offset = span["end"]
            # Preserve the line break or end-of-text whitespace that followed the removed span.
            trailing_whitespace = removed[len(removed.rstrip()) :]
            if offset == len(text) or "\n" in trailing_whitespace:
                before = before.rstrip() + trailing_whitespace if before.strip() else ""
            segments.append(before)
        return "".join(segments) + text[offset:]

    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(map(remove_from_text, raw_texts, cuts.to_pylist()), texts.type)
