"""Language identification using unigram models over a fixed subword vocabulary.

A text's probability under a language is summed over all possible segmentations, so the result does
not depend on a single tokenisation tuned to one language. Whitespace is normalised to one space
before each word. Pieces never cross word boundaries, so the sum factorises over the words.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    explode_outer,
    lit,
    map_from_arrays,
    row_number,
    split,
    when,
    xxhash64,
)

from kinpath.llm.lattice import Lattice, PieceTrie
from kinpath.llm.words import (
    SLICE_BYTES,
    WordCache,
    Words,
    as_bytes,
    segment_ids,
    slice_by_bytes,
    use_small_batches,
)
from kinpath.storage.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Limits the size of the model, which is sent to every task and holds one vocabulary-sized vector
# per language.
MAX_LANGUAGES = 512

_SMOOTHING = 0.01
_LATTICE_CELLS = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models over a shared vocabulary.

    ``log_probabilities`` has one row per piece in ``trie`` and one column per language.
    """

    trie: PieceTrie
    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def from_counts(
        cls, trie: PieceTrie, languages: list[str], counts: np.ndarray
    ) -> LanguageModel:
        smoothed = counts + _SMOOTHING
        return cls(
            trie, languages, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32)
        )

    def score_words(self, words: list[bytes]) -> Iterator[np.ndarray]:
        """Yield each word's log-probability under every language."""
        for chunk in slice_by_bytes(
            pa.array(words, pa.binary()), _LATTICE_CELLS // len(self.languages)
        ):
            yield from _build_lattice(self.trie, words[chunk]).log_likelihoods(
                self.log_probabilities
            )


def read_pieces(path: str | Path) -> list[bytes]:
    """Read a byte-level vocabulary from a file with one Base64-encoded piece per line."""
    return [
        b64decode(line.split(b" ")[0]) for line in Path(path).read_bytes().splitlines()
    ]


def fit_language_model(
    examples: DataFrame,
    pieces: list[bytes],
    max_documents: int = 500,
    iterations: int = 3,
) -> LanguageModel:
    """Fit per-language piece probabilities to ``text, lang`` rows by expectation maximisation.

    Training uses at most ``max_documents`` distinct texts per language, sampled by hash. Rows with
    a null language or no letters are ignored. Word counts and expected piece counts are computed on
    the executors; only the totals per language and piece are collected to the driver.
    """
    valid_df = (
        examples.select("lang", "text").where("lang IS NOT NULL").where(_has_letter())
    )
    doc_counts_df = valid_df.groupBy("lang").agg(approx_count_distinct("text"))
    doc_counts = dict(doc_counts_df.take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
    trie = PieceTrie(pieces)
    languages = sorted(doc_counts)
    model = LanguageModel.from_counts(
        trie, languages, np.zeros((trie.size, len(languages)))
    )
    if languages:
        with scratch_scope(examples.sparkSession):
            word_counts = materialize(
                _count_words(_sample_examples(valid_df, doc_counts, max_documents))
            )
            for _ in range(iterations):
                model = LanguageModel.from_counts(
                    trie, languages, _expected_piece_counts(word_counts, model)
                )
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each row's full text as ``lang_pred``, without a shuffle.

    ``score`` is that language's posterior probability under a uniform prior; ties go to the name
    that sorts first. Null texts and texts with no letters get ``und`` and a score of 0, as do all
    texts if the model has no languages. Each prediction depends only on the row's text, so ids and
    duplicate rows do not affect it.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )

    @arrow_udf("lang_pred STRING, score DOUBLE")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache()
        max_bytes = min(SLICE_BYTES, 16 * SLICE_BYTES // len(model.languages))
        for batch in batches:
            yield from (
                _predict_languages(batch[chunk], model, cache)
                for chunk in slice_by_bytes(batch, max_bytes)
            )

    use_small_batches(documents)
    prediction = identify(when(_has_letter(), col("text")))
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _build_lattice(trie: PieceTrie, words: list[bytes]) -> Lattice:
    return Lattice(trie, [b" " + word for word in words])


def _predict_languages(
    texts: pa.Array, model: LanguageModel, cache: WordCache
) -> pa.Array:
    words = Words(texts)
    score_bytes = cache.get(
        words.vocabulary,
        lambda misses: map(np.ndarray.tobytes, model.score_words(misses)),
    )
    word_scores = np.frombuffer(b"".join(score_bytes)).reshape(-1, len(model.languages))
    text_ids = segment_ids(words.bounds)
    text_scores = np.array(
        [
            np.bincount(text_ids, column[words.ids], len(texts))
            for column in word_scores.T
        ]
    )
    posterior = 1 / np.exp(text_scores - text_scores.max(axis=0)).sum(axis=0)
    predictions = pa.array(model.languages).take(text_scores.argmax(axis=0))
    is_valid = texts.is_valid()
    columns = [
        pc.if_else(is_valid, predictions, UNDETERMINED),
        pc.if_else(is_valid, posterior, 0.0),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def _sample_examples(
    examples: DataFrame, doc_counts: dict[str, int], max_documents: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes in each language.

    A loose hash threshold is applied first so that the window ranks only a few rows.
    """
    sample_rates = map_from_arrays(
        lit(list(doc_counts)),
        lit([2 * max_documents / max(count, 1) for count in doc_counts.values()]),
    )
    hashed_df = examples.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    candidates_df = hashed_df.where(col("draw") < sample_rates[col("lang")]).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates_df.withColumn("rank", rank).where(col("rank") <= max_documents)


def _count_words(examples: DataFrame) -> DataFrame:
    words = explode_outer(split("text", r"[\x20\x09-\x0D]+")).alias("word")
    return (
        examples.select("lang", words)
        .where("word != ''")
        .groupBy("lang", "word")
        .count()
    )


def _expected_piece_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the expected count of each piece per language under ``model`` (the E-step)."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros_like(model.log_probabilities, np.float64)
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch["word"], _LATTICE_CELLS)
        ):
            for lang in rows["lang"].unique():
                lang_rows = rows.filter(pc.equal(rows["lang"], lang))
                lang_idx = model.languages.index(lang.as_py())
                partial_counts[:, lang_idx] += _build_lattice(
                    model.trie, as_bytes(lang_rows["word"])
                ).expected_counts(
                    model.log_probabilities[:, lang_idx], lang_rows["count"].to_numpy()
                )
        flat_indices = np.flatnonzero(partial_counts)
        yield pa.record_batch(
            {"cell": flat_indices, "uses": partial_counts.flat[flat_indices]}
        )

    partial_counts_df = word_counts.mapInArrow(
        compute_partial_counts, "cell BIGINT, uses DOUBLE"
    )
    flat_indices, totals = (
        partial_counts_df.groupBy("cell").sum("uses").toArrow().columns
    )
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[flat_indices.to_numpy()] = totals.to_numpy()
    return counts
