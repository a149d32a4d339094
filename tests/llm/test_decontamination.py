"""Test that benchmark matching ignores case and punctuation and maps back to the original text."""

import random
from collections import defaultdict

import pytest

from kinpath.llm.decontamination import drop_contaminated, find_contamination
from kinpath.llm.sources import BENCHMARK, DOCUMENTS
from tests.llm.support import make_documents, with_conflicting_columns
from tests.support import make_table, collect_sorted_rows

# A synthetic question, its answer, and a partial quote with different case and punctuation.
BENCHMARK_ITEMS = [
    (1, "Which river runs through the old town of Zürich in winter?"),
    (12, "the Limmat"),
]
QUOTE = "WHICH river -- runs\nthrough the (old) town of Zürich, in"


def test_offsets_point_into_the_original_text(spark):
    texts = [f"🌳 É… so: {QUOTE} summer? The Limmat!", "the Limmats bathe limmat", None]
    documents = with_conflicting_columns(make_documents(spark, texts))
    benchmark = make_table(spark, BENCHMARK_ITEMS, BENCHMARK.schema)
    flagged, *clean = find_contamination(documents, benchmark).sort("doc_id").collect()
    assert [texts[0][span.start : span.end] for span in flagged.hit_spans] == [
        QUOTE,
        "The Limmat",
    ]
    assert (flagged.n_words, flagged.n_hit, flagged.item_ids) == (16, 12, ["1", "12"])
    assert [(row.n_words, row.n_hit, row.item_ids) for row in clean] == [
        (4, 0, []),
        (0, 0, []),
    ]
    decontaminated = drop_contaminated(documents, benchmark)
    assert collect_sorted_rows(decontaminated) == collect_sorted_rows(
        documents.where("doc_id > 0")
    )


def test_multiple_automata_match_single_automaton(spark, odd_corpus_tables):
    tables = DOCUMENTS.load(spark, odd_corpus_tables), BENCHMARK.load(
        spark, odd_corpus_tables
    )
    multi_pass = find_contamination(*tables, automaton_bytes=600)
    assert collect_sorted_rows(multi_pass) == collect_sorted_rows(
        find_contamination(*tables)
    )


def brute_force_matches(
    texts: list[list[str]], items: list[list[str]], window: int
) -> list[tuple]:
    """Return the matched word indices and the matching benchmark item ids for each text."""
    item_ids_by_ngram, results = defaultdict(set), []
    for item_id, item in enumerate(items):
        for start in range(max(1, len(item) - window + 1)):
            item_ids_by_ngram[tuple(item[start : start + window])].add(str(item_id))
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for words in texts:
        spans = [
            range(start, start + n)
            for n in ngram_sizes
            for start in range(len(words) - n + 1)
        ]
        hits = {
            span: item_ids_by_ngram.get(tuple(words[span.start : span.stop]))
            for span in spans
        }
        hit_indices = {n for span, ids in hits.items() if ids for n in span}
        results.append((hit_indices, sorted(set().union(*filter(None, hits.values())))))
    return results


def collect_matches(result) -> list[tuple]:
    return [
        (
            {s.first_word + n for s in row.hit_spans for n in range(s.n_words)},
            row.item_ids,
        )
        for row in sorted(result.collect())
    ]


def make_benchmark(spark, items: list[list[str]]):
    return make_table(spark, list(enumerate(map(" ".join, items))), BENCHMARK.schema)


@pytest.mark.parametrize("window", [1, 4, 10])
def test_nested_and_overlapping_windows_match_brute_force(spark, window):
    rng = random.Random(window)
    items = [rng.choices("ab", k=rng.randint(3, 16)) for _ in range(25)]
    texts = [
        rng.choices("abc", [9, 9, 1], k=rng.choice([0, 1, 9, 64, 300]))
        for _ in range(200)
    ]
    documents = make_documents(spark, list(map(" ".join, texts)))
    result = find_contamination(documents, make_benchmark(spark, items), window)
    assert collect_matches(result) == brute_force_matches(texts, items, window)


def test_million_word_benchmark_scans_documents_once(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(30_000)]
    items = [rng.choices(vocabulary, k=80) for _ in range(14_000)]
    texts = [
        rng.choices(vocabulary, k=50) + rng.choice(items)[7 : 7 + n % 20]
        for n in range(300)
    ]
    make_documents(spark, list(map(" ".join, texts))).write.parquet(f"{tmp_path}/texts")
    documents = spark.read.parquet(f"{tmp_path}/texts")
    result = find_contamination(documents, make_benchmark(spark, items))
    assert sorted(result.inputFiles()) == sorted(documents.inputFiles())
    assert collect_matches(result) == brute_force_matches(texts, items, 10)


def test_empty_benchmark_produces_no_matches(spark):
    result = find_contamination(
        make_documents(spark, ["a b", None]), make_benchmark(spark, [])
    )
    assert collect_sorted_rows(result, "n_words", "n_hit") == [(0, 0), (2, 0)]
