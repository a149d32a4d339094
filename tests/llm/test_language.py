"""Test lattice scores against brute-force enumeration and predictions against held-out labels."""

import zlib

import numpy as np
import pytest

from kinpath.llm.language import LanguageModel, fit_language_model, identify_languages
from kinpath.llm.lattice import Lattice, PieceTrie
from kinpath.llm.queries import document_languages
from kinpath.llm.sources import DOCUMENTS
from tests.llm.support import make_documents, with_conflicting_columns
from tests.support import collect_as_dict, make_table

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"aba",
    b"ba",
    b"bb",
    b"abab\0",
    b" a",
]
WORDS = [b"a", b"ababab", b"bbb\0ab", b"abab", b"\xff\xfe", b"", b"abaxbbbaaba"]


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    prefixes = [(n, piece) for n, piece in enumerate(PIECES) if word.startswith(piece)]
    paths = [
        [n, *rest]
        for n, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]
    return paths if word else [[]]


def test_forward_algorithm_sums_over_all_segmentations():
    scores = np.log(np.random.default_rng(0).random((len(PIECES), 3)))
    sums = [
        sum(np.exp(scores[path].sum(axis=0)) for path in enumerate_segmentations(word))
        for word in WORDS
    ]
    assert Lattice(PieceTrie(PIECES), WORDS).log_likelihoods(scores) == pytest.approx(
        np.log(sums)
    )


def test_expected_counts_are_weighted_by_segmentation_probability():
    scores = np.log(np.random.default_rng(1).random(len(PIECES)))
    weights = np.arange(len(WORDS)) + 1
    expected = np.zeros(len(PIECES))
    for word, weight in zip(WORDS, weights):
        path_probs = [
            (path, np.exp(scores[path].sum())) for path in enumerate_segmentations(word)
        ]
        for path, prob in path_probs:
            np.add.at(expected, path, weight * prob / sum(p for _, p in path_probs))
    counts = Lattice(PieceTrie(PIECES), WORDS).expected_counts(scores, weights)
    assert counts == pytest.approx(expected)


def test_megabyte_word_likelihood_is_product_of_part_likelihoods():
    scores = np.log(np.random.default_rng(2).random(len(PIECES)))
    part = b"ababbbabax"
    part_score = np.log(
        sum(np.exp(scores[path].sum()) for path in enumerate_segmentations(part))
    )
    lattice = Lattice(PieceTrie(PIECES), [part * 100_000, part])
    assert lattice.log_likelihoods(scores) == pytest.approx(
        [100_000 * part_score, part_score]
    )


def test_predictions_and_scores_match_enumerated_posterior(spark):
    rng = np.random.default_rng(3)
    languages = ["x", "y", "z"]
    model = LanguageModel.from_counts(
        PieceTrie(PIECES), languages, rng.random((len(PIECES), 3))
    )
    texts = ["".join(rng.choice([*"aabbé \n"], 10)) + "b" for _ in range(40)]
    rows = identify_languages(make_documents(spark, texts), model).collect()
    assert len(rows) == len(texts) and len({row.lang_pred for row in rows}) > 1
    for row in rows:
        paths = enumerate_segmentations(
            "".join(f" {word}" for word in row.text.split()).encode()
        )
        likelihoods = sum(
            np.exp(model.log_probabilities[path].sum(axis=0, dtype=float))
            for path in paths
        )
        assert row.lang_pred == languages[likelihoods.argmax()]
        assert row.score == pytest.approx(likelihoods.max() / likelihoods.sum())


def test_predicts_language_of_held_out_documents(spark, larger_tables):
    labels = collect_as_dict(DOCUMENTS.load(spark, larger_tables), "doc_id", "lang")
    rows = document_languages(spark, larger_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0.25 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark):
    examples = [
        ("aba abab", "a"),
        ("жук жил", "z"),
        ("жук жил", "zz"),
        ("x", None),
        (None, "n"),
    ]
    model = fit_language_model(
        make_table(spark, examples, "text STRING, lang STRING"), PIECES
    )
    texts = [None, "", "12 + 3 🌳", "abba", "aba " * 3000 + "жук " * 300_000]
    predictions = identify_languages(
        with_conflicting_columns(make_documents(spark, texts)), model
    )
    rows = predictions.sort("doc_id").select("lang_pred", "score").collect()
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "a", "z"]
    assert [row.score for row in rows] == pytest.approx([0, 0, 0, 1, 0.5], abs=0.01)
