"""Tests for span deduplication against a brute-force search over all sentence spans."""

import random

from kinpath.llm.repeated_spans import SpanRule, remove_repeated_spans
from tests.llm.support import (
    make_documents,
    make_text,
    make_sentence,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, collect_sorted_rows


def deduplicate_sentences(
    documents: list[list[str]], rule: SpanRule
) -> list[list[str]]:
    seen, result = set(), []
    for sentences in documents:
        dropped = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                words = tuple(" ".join(sentences[start:stop]).split())
                is_long = (
                    stop - start >= rule.sentences and len(words) >= rule.min_words
                )
                if is_long or len(words) >= rule.enough_words:
                    dropped.update(range(start, stop) if words in seen else ())
                    seen.add(words)
        result.append([text for i, text in enumerate(sentences) if i not in dropped])
    return result


def test_removes_sentences_in_repeated_spans(spark, either_size):
    rng = random.Random(5)
    sentence_pool = [make_sentence(rng, n_words) for n_words in (1, 1, 2, 3, 4, 6, 13)]
    documents = [rng.choices(sentence_pool, k=rng.randint(0, 12)) for _ in range(60)]
    texts = [
        "".join(s + rng.choice([" ", "\n", " \t"]) for s in doc) for doc in documents
    ]
    rule = SpanRule(sentences=3, min_words=8, enough_words=14)
    actual = collect_as_dict(
        remove_repeated_spans(make_documents(spark, texts), rule), "doc_id", "text"
    )
    expected = deduplicate_sentences(documents, rule)
    assert [actual[n].split() for n in range(60)] == [
        " ".join(doc).split() for doc in expected
    ]


def test_removes_duplicate_passages_and_keeps_first_occurrence(spark):
    passage = make_text(1, 6)
    long_sentence = make_sentence(random.Random(2), 55)
    texts = [
        f"{passage}\n{long_sentence}",
        f"Été 🌳 here. {passage}\nNext line.",
        f"It breaks off and {long_sentence} then goes on.",
        f"Own words.\n{passage}",
        passage.replace(" ", "  "),
        "Yes. No. Maybe so.\nYes. No. Maybe so.",
    ]
    documents = make_documents(spark, texts).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    rows = sorted(remove_repeated_spans(documents).collect())
    assert [row.text for row in rows] == [
        texts[0],
        "Été 🌳 here.\nNext line.",
        "It breaks off and then goes on.",
        "Own words.",
        "",
        texts[5],
    ]
    assert all(row.n_chars == len(row.text) for row in rows)
    assert [texts[1][start:end] for start, end in rows[1].removed_spans] == [
        f"{passage}\n"
    ]


def test_deduplicates_sentences_without_spaces(spark):
    rng = random.Random(3)
    sentences = [
        "".join(rng.choices("山川日月水火のはをカ", k=12)) + "。" for _ in range(52)
    ]
    passage = "".join(sentences[2:])
    context = sentences[:2]
    texts = [passage, passage, passage.join(context), sentences[5] + context[0]]
    actual = collect_as_dict(
        remove_repeated_spans(make_documents(spark, texts)), "doc_id", "text"
    )
    assert actual == {0: passage, 1: "", 2: "".join(context), 3: texts[3]}


def test_keeps_distinct_texts_with_colliding_polynomial_hashes(spark):
    texts = [
        " ".join(pair[n.bit_count() % 2] for n in range(1024)) for pair in ("ab", "ba")
    ]
    actual = collect_as_dict(
        remove_repeated_spans(make_documents(spark, texts)), "doc_id", "text"
    )
    assert actual == dict(enumerate(texts))


def test_handles_edge_case_rows(spark):
    long_text = make_text(1, 5000)
    other_text = make_text(2)
    rows = [
        (3, long_text),
        (3, long_text),
        (3, f"Hi. {long_text}"),
        (None, long_text),
        (None, other_text),
    ]
    rows += [(1, None), (2, "")]
    deduplicated = remove_repeated_spans(
        with_conflicting_columns(make_documents(spark, rows))
    )
    rows[3] = (None, "")
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == sorted(rows, key=repr)
    assert deduplicated.first()["key"] == {"key": 1}
