"""Tests for locating exact and edited license texts and distinguishing similar licenses."""

import random
import re

import pytest

from kinpath.llm.columns import WORD_PATTERN
from kinpath.llm.license_texts import LICENSE_NOTICES, LicenseTemplate
from kinpath.llm.licenses import scan_licenses
from tests.llm.support import make_documents, make_text, with_conflicting_columns
from tests.support import collect_as_dict

NOTICES = {notice.label: notice.text for notice in LICENSE_NOTICES}


def test_matches_edited_notices_but_not_reordered_fragments(spark):
    words = NOTICES["mit"].split()
    edited = [*words[:12], "as", "agreed", *words[12:30], *words[31:]]
    reordered = [
        word for i in reversed(range(0, len(words), 5)) for word in words[i : i + 5]
    ]
    texts = [
        *NOTICES.values(),
        " ".join(edited),
        " ".join(reordered),
        " ".join(words * 2),
    ]
    documents = make_documents(
        spark, [f"{make_text(0, 2)} {text.upper()} End." for text in texts]
    )
    scanned = scan_licenses(with_conflicting_columns(documents), LICENSE_NOTICES)
    *exact, (fuzzy,), unmatched, repeated = [
        row.matches for row in sorted(scanned.collect())
    ]
    assert [
        [(m.label, m.first_word, m.similarity) for m in matches] for matches in exact
    ] == [[(label, 18, 1.0)] for label in NOTICES]
    length = len(words) + 1
    assert (fuzzy.label, fuzzy.first_word, fuzzy.last_word) == ("mit", 18, 18 + length)
    assert fuzzy.similarity == pytest.approx(1 - 3 / length)
    assert unmatched == [] and [match.first_word for match in repeated] == [
        18,
        18 + length,
    ]


def test_finds_all_phrase_occurrences_including_overlaps(spark):
    documents = make_documents(
        spark, ["la la la la la la", "la la la x la la la", "la " * 20_000]
    )
    scanned = scan_licenses(documents, [LicenseTemplate("song", "la la la la")])
    starts = collect_as_dict(
        scanned.selectExpr("doc_id", "matches.first_word"), "doc_id", "first_word"
    )
    assert starts == {0: [0, 1, 2], 1: [], 2: list(range(19_997))}
    with pytest.raises(ValueError, match="gram_words"):
        scan_licenses(documents, [LicenseTemplate("short", "la la")])


def min_edit_distance(
    template: list[str], words: list[str], anywhere: bool = True
) -> int:
    """Return the edit distance from ``template`` to its best-matching span in ``words``.

    If ``anywhere`` is false, compare against the whole of ``words`` instead.
    """
    row = [0 if anywhere else n for n in range(len(words) + 1)]
    for template_word in template:
        prev_row, row = row, [row[0] + 1]
        for n, word in enumerate(words):
            row.append(
                min(
                    prev_row[n] + (word != template_word),
                    prev_row[n + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def test_similarity_matches_reference_edit_distance(spark, either_size):
    rng = random.Random(5)
    template = re.findall(WORD_PATTERN, NOTICES["mit"].lower())
    texts = []
    for n in range(240):
        words = list(template)
        for _ in range(n % 24):
            pos = rng.randrange(len(words))
            new_word = rng.choice(["other", rng.choice(template)])
            words[pos : pos + 1] = rng.choice([[], [new_word], [new_word, words[pos]]])
        texts.append(["before"] * (n % 5) * 7 + words + ["after"] * (n % 7) * 5)
    documents = make_documents(spark, [" ".join(words) for words in texts])
    notice = LicenseTemplate("mit", NOTICES["mit"], 0.7)
    for doc_id, _, matches in scan_licenses(
        documents.union(documents), [notice]
    ).collect():
        edits = min_edit_distance(template, texts[doc_id])
        best = 1 - edits / len(template)
        assert [match.similarity for match in matches] == pytest.approx(
            [best] * (best >= 0.7)
        )
        for match in matches:
            matched_words = texts[doc_id][match.first_word : match.last_word + 1]
            assert min_edit_distance(template, matched_words, anywhere=False) == edits


def test_keeps_all_overlapping_matches_tied_for_best_similarity(spark):
    suffixes = {"near": "h i x", "as-near": "h y j", "further": "h x y"}
    templates = [
        LicenseTemplate(label, f"a b c d e f g {suffix}", 0.8)
        for label, suffix in suffixes.items()
    ]
    (row,) = scan_licenses(
        make_documents(spark, ["a b c d e f g h i j"]), templates
    ).collect()
    assert {(m.label, m.similarity) for m in row.matches} == {
        ("near", 0.9),
        ("as-near", 0.9),
    }
