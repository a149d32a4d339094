"""Tests for the line-level quality CRF against exhaustive enumeration and held-out labels."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from kinpath.llm.line_crf import ChainCrf
from kinpath.llm.quality import (
    _PRIOR_WEIGHTS,
    drop_low_quality,
    fit_line_model,
    evaluate_quality,
)
from kinpath.llm.sources import DOCUMENTS, LABELS
from tests.llm.support import (
    make_documents,
    make_text,
    make_sentence,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

CRF = ChainCrf((0.7, -1.1), ((0.4, -0.3), (-0.9, 0.8)))


def sufficient_statistics(features: np.ndarray, labels) -> np.ndarray:
    """Return the feature sums and transition counts that the CRF weights to score a labelling."""
    transitions = [2 * prev_label + label for prev_label, label in pairwise(labels)]
    return np.concatenate(
        [np.dot(labels, features), [transitions.count(i) for i in range(4)]]
    )


def score_all_labellings(features: np.ndarray) -> tuple[list, np.ndarray, np.ndarray]:
    labellings = list(product([0, 1], repeat=len(features)))
    counts = np.array(
        [sufficient_statistics(features, labels) for labels in labellings]
    )
    return labellings, counts, counts @ [*CRF.weights, *np.ravel(CRF.transitions)]


def test_viterbi_finds_the_best_labelling_of_each_chain():
    bounds = np.cumsum([0, 1, 0, 2, *[7] * 20])
    features = np.random.default_rng(0).normal(size=(bounds[-1], 2))
    expected = []
    for start, stop in pairwise(bounds):
        labellings, _, scores = score_all_labellings(features[start:stop])
        expected += labellings[scores.argmax()]
    assert CRF.decode(features, bounds).tolist() == expected


def test_gradient_equals_observed_minus_expected_counts():
    features = np.random.default_rng(1).normal(size=(6, 2))
    labels = np.array([1, 1, 0, 0, 0, 1])
    _, counts, scores = score_all_labellings(features)
    expected = (
        sufficient_statistics(features, labels)
        - np.exp(scores) @ counts / np.exp(scores).sum()
    )
    assert CRF.gradient(features[:, None], labels[:, None]) == pytest.approx(expected)


@pytest.fixture(scope="module")
def model(spark, larger_tables):
    labels = LABELS.load(spark, larger_tables).where("doc_id % 2 = 0")
    return fit_line_model(DOCUMENTS.load(spark, larger_tables), labels)


def test_predicts_held_out_labels(spark, larger_tables, model):
    held_out = LABELS.load(spark, larger_tables).where("doc_id % 2 = 1")
    predictions = evaluate_quality(
        DOCUMENTS.load(spark, larger_tables).join(held_out, "doc_id"), model
    )
    rows = [row for row in predictions.collect() if not row.base_failed]
    for quality in (0, 1):
        assert (
            np.mean([row.kept == quality for row in rows if row.quality == quality])
            >= 0.95
        )


def test_filters_documents_by_content_share(spark, model):
    menus = [" | ".join(make_text(n, 2).split()) for n in range(20, 28)]
    paragraphs = [make_text(n, 4) for n in range(6)]
    texts = [
        "\n".join([*menus[:3], "", *paragraphs]),
        "\n".join([paragraphs[0], *menus]),
        None,
    ]
    documents = with_conflicting_columns(make_documents(spark, texts))
    article, index_page, null_doc = (
        evaluate_quality(documents, model).sort("doc_id").collect()
    )
    assert article.kept and article.boilerplate_lines == [0, 1, 2]
    assert (
        not index_page.kept
        and not index_page.base_failed
        and index_page.content_share < 0.3
    )
    assert (null_doc.kept, null_doc.n_words, null_doc.content_share) == (False, 0, 0)
    assert collect_sorted_rows(drop_low_quality(documents)) == collect_sorted_rows(
        documents.where("doc_id = 0")
    )


def test_predictions_match_brute_force_best_labelling(spark):
    """Use integer scores and equal-length lines to force ties in labellings and content shares."""
    weights = tuple(
        {"bias": -1.0, "ends_sentence": 2.0}.get(name, 0.0) for name in _PRIOR_WEIGHTS
    )
    rng, texts, expected = random.Random(0), [], []
    for doc_id, endings in enumerate(product(".,", repeat=6)):
        lines = (
            " ".join(word[:2] + word[-2:] for word in make_sentence(rng, 9).split())
            for _ in endings
        )
        texts.append("\n".join(line + end for line, end in zip(lines, endings)))

        def rank(labels: tuple[int, ...]) -> tuple:
            emission_score = sum(
                label * (1 if end == "." else -1) for label, end in zip(labels, endings)
            )
            return (
                emission_score - sum(left != right for left, right in pairwise(labels)),
                labels[::-1],
            )

        best = max(product([0, 1], repeat=6), key=rank)
        boilerplate = [i for i, label in enumerate(best) if not label]
        expected.append((doc_id, sum(best) >= 3, sum(best) / 6, boilerplate))
    model = ChainCrf(weights, ((0.0, -1.0), (-1.0, 0.0)))
    predictions = evaluate_quality(make_documents(spark, texts), model)
    actual = collect_sorted_rows(
        predictions, "doc_id", "kept", "content_share", "boilerplate_lines"
    )
    assert actual == sorted(expected, key=repr) and any(row[2] == 0.5 for row in actual)
