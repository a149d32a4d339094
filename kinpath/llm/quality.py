"""Document quality filtering based on the share of text in content lines versus boilerplate."""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_uppercase, digits

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from kinpath.llm.line_crf import ChainCrf
from kinpath.llm.words import (
    MULTIPLIERS,
    Words,
    split_bytes,
    segment_ids,
    slice_by_bytes,
    segment_sums,
    use_small_batches,
)

# Character classes: symbols, other punctuation that is rare in prose, and sentence terminators.
SYMBOLS = "#*$%&|<>"
_OTHER_MARKS = "!+/=@[\\]^_`{}~"
_SENTENCE_ENDS = ".!?\"')"

# Line features and their weights before training. Positive weights favor the content label.
_PRIOR_WEIGHTS = {
    "bias": 2.0,
    "symbols": -10.0,
    "other_marks": -4.0,
    "capitals": -4.0,
    "digits": -2.0,
    "stutters": -6.0,
    "repeated_words": -1.0,
    "repeated_line": -1.0,
    "ends_sentence": 1.0,
    "shortness": -2.0,
}
UNTRAINED_LINE_MODEL = ChainCrf(
    tuple(_PRIOR_WEIGHTS.values()), ((1.0, -1.0), (-1.0, 1.0))
)

_CHAIN_LINES = 16
_MEAN_RUN_LINES = 6

_QUALITY_FIELDS = {
    "n_words": "BIGINT",
    "word_chars": "BIGINT",
    "n_symbols": "BIGINT",
    "n_dup_lines": "BIGINT",
    "n_repeat_words": "BIGINT",
    "base_failed": "BOOLEAN",
    "kept": "BOOLEAN",
    "content_share": "DOUBLE",
    "boilerplate_lines": "ARRAY<INT>",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def evaluate_quality(
    documents: DataFrame,
    model: ChainCrf = UNTRAINED_LINE_MODEL,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add text quality metrics and a ``kept`` flag to every row, without a shuffle.

    Words are split on ASCII whitespace. Adds ``n_words``; ``word_chars``, their total code points;
    ``n_symbols``; ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and
    ``n_repeat_words``, the words covered by 3-grams that occur more than once in the text.
    ``base_failed`` is true if there are too few words or too many repeated words.

    ``model`` classifies the non-blank lines. ``boilerplate_lines`` holds the zero-based numbers of
    boilerplate lines, and ``content_share`` is the fraction of ``word_chars`` in content lines.
    Ties between label sequences resolve to content, and the minimum share is inclusive. Null or
    empty text has all-zero metrics and is not kept. Each row is evaluated on its text alone, so
    ids and duplicate rows do not affect the result.
    """
    use_small_batches(documents)
    quality = _quality_column(model, rules)
    return documents.withColumns({name: quality[name] for name in _QUALITY_FIELDS})


def drop_low_quality(
    documents: DataFrame,
    model: ChainCrf = UNTRAINED_LINE_MODEL,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, unchanged."""
    use_small_batches(documents)
    return documents.where(_quality_column(model, rules)["kept"])


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 2000,
    max_lines: int = 64,
) -> ChainCrf:
    """Train the line CRF on document-level ``labels``: ``doc_id, quality`` (1 = good, 0 = bad).

    Lines inherit their document's label. Runs of lines from both classes are interleaved into
    chains so the CRF also learns label transitions. The training sample is bounded: at most
    ``max_documents`` are selected by id hash, half per class, with up to ``max_lines`` each.
    Null and other labels are ignored. Returns the untrained model if either class has no lines.
    """

    @arrow_udf("ARRAY<ARRAY<DOUBLE>>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lines in (
            _LineFeatures(batch[chunk])
            for batch in batches
            for chunk in slice_by_bytes(batch)
        ):
            features = pa.array(list(lines.features), pa.list_(pa.float64()))
            yield pa.ListArray.from_arrays(lines.bounds, features)

    def sample_class(quality: int) -> DataFrame:
        class_labels = (
            labels.where(col("quality") == quality)
            .select("doc_id", "quality")
            .distinct()
        )
        return class_labels.orderBy(xxhash64("doc_id")).limit(max_documents // 2)

    labeled_docs = documents.select("doc_id", "text").join(
        broadcast(sample_class(0).union(sample_class(1))), "doc_id"
    )
    features = F.slice(extract_features("text"), 1, max_lines).alias("lines")
    sample = labeled_docs.select("doc_id", "quality", features).sort(
        "doc_id", "quality", "lines"
    )
    rows = sample.take(max_documents)
    features_by_class = [
        [line for row in rows if row.quality == label for line in row.lines]
        for label in (0, 1)
    ]
    return (
        UNTRAINED_LINE_MODEL.fit(*_build_training_chains(features_by_class))
        if all(features_by_class)
        else UNTRAINED_LINE_MODEL
    )


def _build_training_chains(
    features_by_class: list[list[list[float]]],
) -> tuple[np.ndarray, np.ndarray]:
    n_chains = 2 * max(map(len, features_by_class)) // _CHAIN_LINES + 1
    transitions = (
        np.random.default_rng(0).random(n_chains * _CHAIN_LINES) < 1 / _MEAN_RUN_LINES
    )
    labels = (np.cumsum(transitions) % 2).reshape(n_chains, _CHAIN_LINES)
    features = np.empty((n_chains, _CHAIN_LINES, len(_PRIOR_WEIGHTS)))
    for label, class_features in enumerate(features_by_class):
        features[labels == label] = np.resize(
            class_features, features[labels == label].shape
        )
    return np.ascontiguousarray(features.swapaxes(0, 1)), np.ascontiguousarray(labels.T)


def _quality_column(model: ChainCrf, rules: QualityRules) -> Column:
    @arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _QUALITY_FIELDS.items())
    )
    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                _evaluate_batch(_LineFeatures(batch[chunk]), model, rules)
                for chunk in slice_by_bytes(batch)
            )

    return evaluate("text")


class _LineFeatures:
    """Line ``numbers``, ``counts`` and ``features`` for the non-blank lines in a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words(texts)
        line_word_bounds = np.searchsorted(words.starts, words.line_bounds)
        text_line_bounds = np.searchsorted(words.line_bounds, words.text_bounds)
        lines = np.flatnonzero(np.diff(line_word_bounds))
        text_ids = segment_ids(text_line_bounds)[lines]
        self.bounds = np.searchsorted(lines, text_line_bounds)
        self.numbers = lines - text_line_bounds[text_ids]

        # Skip lowercase letters and spaces: they make up most of a text and are not counted below.
        candidate_offsets = np.flatnonzero(
            ((words.data < 0x61) | (words.data > 0x7A)) & (words.data != 0x20)
        )
        candidate_bytes = words.data[candidate_offsets]

        def count_bytes(byte_values: bytes) -> np.ndarray:
            match_offsets = candidate_offsets[
                np.isin(np.arange(256), list(byte_values))[candidate_bytes]
            ]
            return np.diff(np.searchsorted(match_offsets, words.line_bounds))[lines]

        def sum_per_line(values: np.ndarray) -> np.ndarray:
            return segment_sums(values, line_word_bounds)[lines]

        line_ids = (
            split_bytes(words.data, words.line_bounds)
            .dictionary_encode()
            .indices.to_numpy()
        )
        n_words = np.diff(line_word_bounds)[lines]
        word_chars = sum_per_line(words.stops - words.starts) - count_bytes(
            bytes(range(0x80, 0xC0))
        )
        self.counts = {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": count_bytes(SYMBOLS.encode()),
            "n_dup_lines": pd.Index(
                text_ids * len(line_ids) + line_ids[lines]
            ).duplicated(),
            "n_repeat_words": sum_per_line(_repeated_window_mask(words)),
        }

        def density(count: np.ndarray) -> np.ndarray:
            return np.sqrt(count / np.maximum(word_chars, 1))

        last_bytes = words.data[words.stops[line_word_bounds[lines + 1] - 1] - 1]
        features = {
            "bias": np.ones(len(lines)),
            "symbols": density(self.counts["n_symbols"]),
            "other_marks": density(count_bytes(_OTHER_MARKS.encode())),
            "capitals": density(count_bytes(ascii_uppercase.encode())),
            "digits": density(count_bytes(digits.encode())),
            "stutters": sum_per_line(_consecutive_repeat_mask(words, line_word_bounds))
            / n_words,
            "repeated_words": self.counts["n_repeat_words"] / n_words,
            "repeated_line": self.counts["n_dup_lines"],
            "ends_sentence": np.isin(last_bytes, list(_SENTENCE_ENDS.encode())),
            "shortness": 1 / n_words,
        }
        self.features = np.column_stack([features[name] for name in _PRIOR_WEIGHTS])


def _consecutive_repeat_mask(words: Words, line_word_bounds: np.ndarray) -> np.ndarray:
    is_repeat = np.append(np.diff(words.ids, prepend=-1) == 0, False)
    is_repeat[line_word_bounds] = False
    return is_repeat[:-1]


def _repeated_window_mask(words: Words, window: int = 3) -> np.ndarray:
    text_ids = segment_ids(words.bounds)
    starts = np.flatnonzero(text_ids[: 1 - window] == text_ids[window - 1 :])
    salts = text_ids[starts].astype(np.uint64) * np.uint64(MULTIPLIERS[1])
    repeated_starts = starts[
        pd.Index(words.run_hashes(starts, starts + window) + salts).duplicated(False)
    ]
    mask = np.zeros(len(words), bool)
    mask[repeated_starts[:, None] + np.arange(window)] = True
    return mask


def _evaluate_batch(
    lines: _LineFeatures, model: ChainCrf, rules: QualityRules
) -> pa.Array:
    totals = {
        name: segment_sums(counts, lines.bounds)
        for name, counts in lines.counts.items()
    }
    is_content = model.decode(lines.features, lines.bounds)
    content_chars = segment_sums(lines.counts["word_chars"] * is_content, lines.bounds)
    content_share = content_chars / np.maximum(totals["word_chars"], 1)
    base_failed = (totals["n_words"] < rules.min_words) | (
        100 * totals["n_repeat_words"] > rules.max_repeat_percent * totals["n_words"]
    )
    boilerplate_indices = np.flatnonzero(~is_content)
    boilerplate_lines = pa.ListArray.from_arrays(
        np.searchsorted(boilerplate_indices, lines.bounds),
        lines.numbers[boilerplate_indices].astype(np.int32),
    )
    passed = ~base_failed & (content_share >= rules.min_content_share)
    return pa.StructArray.from_arrays(
        [*totals.values(), base_failed, passed, content_share, boilerplate_lines],
        list(_QUALITY_FIELDS),
    )
