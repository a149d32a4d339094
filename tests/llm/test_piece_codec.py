"""Tests for encoding and decoding against SentencePiece and a naive BPE implementation."""

import random
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from kinpath.llm import merge_rounds
from kinpath.llm.piece_codec import PieceDecoder, PieceEncoder, decode_ids, encode_texts
from kinpath.llm.piece_model import PieceModel
from kinpath.llm.queries import PIECE_MODEL, piece_round_trip
from kinpath.llm.sources import DOCUMENTS, resolve_vocabulary_file
from kinpath.llm.words import sizes_to_bounds
from tests.llm.support import make_documents, make_text, with_conflicting_columns
from tests.support import make_table, collect_sorted_rows

hypothesis_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
TEXT_FRAGMENTS = st.sampled_from(
    [" ", "  ", " " * 17, "▁", "\n", "the", "ing", "<s>", "<0x41>", "=="]
)
TEXTS = st.lists(TEXT_FRAGMENTS | st.text(max_size=6), max_size=12).map("".join)
TOKEN_IDS = st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=12)


@pytest.fixture(scope="module")
def model():
    return PieceModel.read(resolve_vocabulary_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(resolve_vocabulary_file(PIECE_MODEL)))


@pytest.fixture(scope="module")
def encode(model):
    encoder = PieceEncoder(model)

    def encode_batch(texts: list) -> list[list[int]]:
        ids, bounds = encoder.encode(pa.array(texts, pa.binary()))
        return [part.tolist() for part in np.split(ids, bounds[1:-1])]

    return encode_batch


@pytest.fixture(scope="module")
def decoder(model):
    return PieceDecoder(model)


@hypothesis_settings
@given(
    texts=st.lists(
        TEXTS.map(str.encode) | st.binary(max_size=9), min_size=1, max_size=5
    )
)
def test_encoding_matches_sentencepiece(encode, library, texts):
    assert encode(texts) == [library.encode(text) for text in texts]


@hypothesis_settings
@given(lists=st.lists(TOKEN_IDS, max_size=4))
def test_decoding_matches_sentencepiece(decoder, library, lists):
    # Include the two UTF-8 bytes of an accented letter, with and without an EOS token between them.
    lists = [*lists, [198, 172], [198, 2, 172], [1, 28705, 264]]
    assert decoder.decode(pa.array(lists)) == [
        library.decode(ids) if ids else "" for ids in lists
    ]


def test_encodes_very_long_words(encode, library):
    rng = random.Random(3)
    texts = [
        " " * 200_001,
        "a" * 200_001,
        "=" * 5003 + "-" * 777,
        "the" * 9999,
        "の世界" * 9999,
    ]
    texts += [
        "".join(rng.choices("acgt", k=30_000)),
        make_text(1, 300).replace(" ", "").lower(),
    ]
    assert encode([text.encode() for text in texts]) == library.encode(texts)


@pytest.mark.parametrize("seed", range(20))
def test_chunked_merges_match_naive_bpe_for_random_ranks(monkeypatch, seed):
    monkeypatch.setattr(merge_rounds, "PART_SYMBOLS", 5 + seed)
    rng = random.Random(seed)
    candidates = [
        "".join(letters) for n in range(2, 6) for letters in product("ab", repeat=n)
    ]
    pieces = ["a", "b", *rng.sample(candidates, 40)]
    ids = {piece: n for n, piece in enumerate(pieces)}
    scores = rng.choices(range(9), k=len(pieces))

    def apply_naive_bpe(word: list[str]) -> list[int]:
        pairs = [a + b for a, b in zip(word, word[1:])]
        if ranked := [
            (-scores[ids[pair]], pos) for pos, pair in enumerate(pairs) if pair in ids
        ]:
            _, pos = min(ranked)
            return apply_naive_bpe([*word[:pos], pairs[pos], *word[pos + 2 :]])
        return [ids[piece] for piece in word]

    words = [
        rng.choices("ab", [1, rng.choice([1, 30])], k=rng.randint(1, 120))
        for _ in range(12)
    ]
    symbols = np.array([ids[letter] for word in words for letter in word], np.int32)
    merges = merge_rounds.BpeMerges(ids, scores)
    merged, bounds = merges.apply(symbols, sizes_to_bounds(list(map(len, words))))
    assert [p.tolist() for p in np.split(merged, bounds[1:-1])] == list(
        map(apply_naive_bpe, words)
    )


def test_round_trip_preserves_text_and_other_columns(spark, model, library):
    texts = [None, "", " ", "  Two\r\n\tlines 🌳 ", make_text(1), make_text(1)]
    documents = with_conflicting_columns(make_documents(spark, texts)).withColumn(
        "ids", lit("mine")
    )
    encoded = encode_texts(documents, model, add_begin=True, add_end=False)
    rows = sorted(decode_ids(encoded, model).collect())
    assert [row.ids for row in rows] == library.encode(
        [text or "" for text in texts], add_bos=True
    )
    assert [(row.text, row.decoded) for row in rows] == [
        (text, text or "") for text in texts
    ]
    assert rows[0]["key"] == {"key": 1}


def test_decodes_null_empty_and_out_of_range_ids(spark, model):
    lists = [None, [], [None, -1, 2**40]]
    df = make_table(spark, list(enumerate(lists)), "n INT, ids ARRAY<BIGINT>")
    assert [row.decoded for row in sorted(decode_ids(df, model).collect())] == [
        "",
        "",
        " ⁇ " * 3,
    ]


@pytest.mark.parametrize(
    "tables", ["sample_tables", "odd_corpus_tables", "empty_corpus_tables"]
)
def test_round_trip_query_matches_sentencepiece(spark, request, library, tables):
    def hash_text(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    data_dir = request.getfixturevalue(tables)
    expected = []
    for row in DOCUMENTS.load(spark, data_dir).collect():
        ids = library.encode(row.text or "", add_eos=True)
        digests = hash_text(" ".join(map(str, ids))), hash_text(library.decode(ids))
        expected.append((row.doc_id, len(ids), *digests))
    assert collect_sorted_rows(piece_round_trip(spark, data_dir)) == sorted(
        expected, key=repr
    )


def test_rejects_non_bpe_model(tmp_path):
    # Append a synthetic trainer spec that sets the model type to unigram.
    unigram_model = (
        resolve_vocabulary_file(PIECE_MODEL).read_bytes() + b"\x12\x02\x18\x01"
    )
    (tmp_path / "model").write_bytes(unigram_model)
    with pytest.raises(ValueError, match="is not BPE"):
        PieceModel.read(tmp_path / "model")
