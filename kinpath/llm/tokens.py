"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from itertools import compress
from operator import not_
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import WhitespaceSplit

from kinpath.llm.words import (
    WordCache,
    Words,
    as_bytes,
    sizes_to_bounds,
    split_bytes,
    join_bytes,
    segment_ids,
    slice_by_bytes,
    use_small_batches,
)

ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_WORDS_PER_CALL = 512
# Latin, Greek and Cyrillic letters, none of which combines with an adjacent character.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
# A tokenizer is assumed to ignore whitespace if this text encodes the same whole and word by word.
_PROBE_TEXT = (
    " It's  a\ttest,\r\nisn't it?! Été.\x0b12.5% (a+b)\x0c--ΟΔΟΣ snake_case end. "
)


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_file: str | Path,
    max_length: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and return ``doc_id, piece, start, length, ids``.

    Only documents longer than ``max_length`` ids are split, into pieces of that length plus a
    remainder. ``piece`` is zero-based, ``start`` is the piece's token offset in the document, and
    ``ids`` holds little-endian 32-bit integers. Null or empty text yields just ``eos_id``. Rows
    with a null or duplicate ``doc_id`` are processed like any other. No shuffle is required.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core, and each extra tokenizer thread would retain its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for rows in (
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
        ):
            encoder = encoder or TextEncoder(tokenizer_json)
            ids, doc_bounds = encoder.encode(rows["text"])
            ids = np.insert(ids, doc_bounds[1:], eos_id)
            doc_lengths = np.diff(doc_bounds) + 1
            doc_bounds = sizes_to_bounds(-(-doc_lengths // max_length))
            doc_indices = segment_ids(doc_bounds)
            piece_indices = np.arange(len(doc_indices)) - doc_bounds[doc_indices]
            piece_lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_length,
                    "length": piece_lengths,
                    "ids": split_bytes(
                        ids, sizes_to_bounds(piece_lengths) * ID_TYPE.itemsize
                    ).cast(pa.binary()),
                }
            )

    use_small_batches(documents)
    return documents.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        tokenize, _PIECE_SCHEMA
    )


class TextEncoder:
    """Tokenizer wrapper that caches encodings per word if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if isinstance(self._tokenizer.model, BPE):
            # Disable the BPE word cache: it outlives the model, so a worker would leak one per task.
            self._tokenizer.model._resize_cache(0)
        self._plain = _PlainWordEncoder(self._tokenizer)
        self._memo = WordCache()
        added_token_chars = "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self._ends_word = np.isin(
            np.arange(256), [ord(c) for c in punctuation if c not in added_token_chars]
        )
        (probe_ids,) = _encode(self._tokenizer, [_PROBE_TEXT])
        self._by_word = np.array_equal(
            self._encode_by_word(pa.array([_PROBE_TEXT]))[0], probe_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._by_word:
            return self._encode_by_word(texts)
        ids_per_text = _encode(
            self._tokenizer, [raw.decode(errors="replace") for raw in as_bytes(texts)]
        )
        return np.concatenate(ids_per_text), sizes_to_bounds(
            [len(ids) for ids in ids_per_text]
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts, breaks=self._before_punctuation)
        encoded = pa.array(
            self._memo.get(words.vocabulary, self._encode_words), pa.large_binary()
        )
        data, word_bounds = join_bytes(encoded.take(words.ids))
        return data.view(ID_TYPE), word_bounds[words.bounds] // ID_TYPE.itemsize

    def _before_punctuation(self, data: np.ndarray) -> np.ndarray:
        """Return the offsets where punctuation follows an ASCII letter.

        Splitting there keeps trailing punctuation from creating another distinct word.
        """
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        offsets = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & (data[1:] != 0x20)) + 1
        )
        return offsets[self._ends_word[data[offsets]]]

    def _encode_words(self, raw_words: list[bytes]) -> list[bytes]:
        words = (
            b" ".join(raw_words).decode(errors="replace").split(" ")
            if raw_words
            else []
        )
        plain_mask = list(map(self._plain.letters.issuperset, words))
        plain_ids = self._plain.encode(list(compress(words, plain_mask)))
        other_ids = map(
            bytes,
            _encode(self._tokenizer, list(compress(words, map(not_, plain_mask)))),
        )
        return [next(plain_ids if is_plain else other_ids) for is_plain in plain_mask]


class _PlainWordEncoder:
    """Fast path that skips normalization and pre-tokenization for words made up of ``letters``.

    The result of those steps is precomputed for each letter. ``letters`` is empty unless the model
    has an end-of-word suffix, which is needed to split a batch of token ids back into words.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        self._spellings: dict[int, str] = {}
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if suffix and tokenizer.normalizer and tokenizer.pre_tokenizer:
            tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
            self._is_last = np.array([token.endswith(suffix) for token in tokens])
            for letter in _LETTERS:
                normalized = tokenizer.normalizer.normalize_str(f"a{letter}a")
                (pretoken, _), *extra_pretokens = (
                    tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
                )
                if not extra_pretokens:
                    self._spellings[ord(letter)] = pretoken[1:-1]
        self.letters = frozenset(map(chr, self._spellings))

    def encode(self, words: list[str]) -> Iterator[bytes]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            normalized = " ".join(words[start : start + _WORDS_PER_CALL]).translate(
                self._spellings
            )
            (ids,) = _encode(self._bare, [normalized])
            bounds = np.append(0, np.flatnonzero(self._is_last[ids]) + 1)
            yield from as_bytes(split_bytes(ids, bounds * ID_TYPE.itemsize))


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
