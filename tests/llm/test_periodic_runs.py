"""Tests for periodic run detection against a brute-force comparison of every word at every lag."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from kinpath.llm.periodic_runs import (
    RunRule,
    collapse_periodic_runs,
    find_runs,
    find_candidate_segments,
)
from kinpath.llm.words import sizes_to_bounds
from tests.llm.support import make_documents, make_text, with_conflicting_columns
from tests.support import collect_sorted_rows


def brute_force_runs(
    words: list, rule: RunRule = RunRule()
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for every run that satisfies ``rule``."""
    runs = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                run = words[start : i + period] if i - start >= period else []
                is_long = len(run) >= max(rule.min_words, rule.min_repeats * period)
                if is_long and all(run[lag:] != run[:-lag] for lag in range(1, period)):
                    runs.append((start, len(run), period))
                start = i + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def detect_runs(
    texts: list[list[int]], rule: RunRule = RunRule()
) -> list[tuple[int, int, int]]:
    ids = np.array([word for text in texts for word in text], np.int32)
    start, stop, period = find_runs(ids, sizes_to_bounds(list(map(len, texts))), rule)
    return list(zip(start.tolist(), (stop - start).tolist(), period.tolist()))


def fibonacci_word(length: int) -> list[int]:
    previous, word = [0], [0, 1]
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


PERIODIC_SEQUENCES = st.builds(
    list.__mul__, st.lists(st.integers(0, 6), max_size=7), st.integers(1, 5)
)
TEXTS = st.builds(
    lambda parts, n: sum(parts, []) * n,
    st.lists(PERIODIC_SEQUENCES, max_size=5),
    st.integers(1, 2),
)
RULES = st.builds(RunRule, st.integers(1, 14), st.integers(2, 3))


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4), rule=RULES)
def test_batched_detection_matches_per_text_brute_force(texts, rule):
    offsets = sizes_to_bounds(list(map(len, texts))).tolist()
    expected = [
        (offset + start, length, period)
        for offset, text in zip(offsets, texts)
        for start, length, period in brute_force_runs(text, rule)
    ]
    assert detect_runs(texts, rule) == expected


@pytest.mark.parametrize(
    "words",
    [
        fibonacci_word(700),
        [n.bit_count() % 2 for n in range(600)],
        ([0] * 90 + [1]) * 4,
        # Each split exposes only one new rare word at each end.
        [
            w
            for n in range(300)
            for w in ([n + 1, n] if n != 150 else [151, *[999] * 12, 150])
        ],
    ],
    ids=["nested", "only squares", "runs within a period", "splits without end"],
)
def test_adversarial_texts_match_brute_force(words):
    assert detect_runs([words]) == brute_force_runs(words) != []


def test_splits_segments_until_only_the_run_remains():
    filler, run = list(range(10, 30)), [1, 2, 3] * 4
    # Each filler word occurs twice in the text, but only once on each side of the unique word 99.
    words = np.array([*filler, 99, *filler[::2], *run, *filler[1::2]])
    segment_ids = find_candidate_segments(words, np.array([0, len(words)]), RunRule())
    assert words[segment_ids >= 0].tolist() == run


def test_long_texts_with_short_and_long_periods():
    pattern = random.Random(1).choices(range(5000), k=70_000)
    expected = [(0, 200_000, 1), (200_000, 210_000, 70_000)]
    assert detect_runs([[7] * 200_000, pattern * 3]) == expected


def test_collapse_removes_repeats_and_preserves_whitespace(spark):
    cases = {
        "Été:\n" + "ha ho\t" * 6 + "\n\nend ": "Été:\nha ho\t\n\nend ",
        " " + "🌳 " * 11 + "🌳": " 🌳",
        "x " * 11: "x " * 11,
        "a b c d e f g a b c d e f": "a b c d e f g a b c d e f",
        "a b c d e f\na b c d e f a b.": "a b c d e f b.",
        "x " * 12 + "x x X " + "y " * 12: "x x x X y ",
    }
    collapsed = sorted(
        collapse_periodic_runs(make_documents(spark, list(cases))).collect()
    )
    assert [row.text for row in collapsed] == list(cases.values())


def test_collapse_matches_brute_force_on_random_texts(spark):
    rng = random.Random(2)
    texts = [
        rng.choices("ab", [1, 4], k=rng.randrange(40)) * rng.randint(1, 3)
        for _ in range(200)
    ]
    rows = collapse_periodic_runs(
        make_documents(spark, list(map(" ".join, texts)))
    ).collect()
    for row, words in zip(sorted(rows), texts, strict=True):
        expected = remove_repeats(words, brute_force_runs(words))
        assert list(map(tuple, row.runs)) == brute_force_runs(words)
        assert (row.text.split(), row.n_words) == (
            expected,
            len(expected) + row.n_dropped_words,
        )


def test_handles_edge_case_rows(spark):
    long_text = make_text(1, 5000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "no " * 20),
        (4, f"{long_text} {long_text}"),
    ] * 2
    documents = with_conflicting_columns(make_documents(spark, rows)).withColumn(
        "runs", lit("mine")
    )
    collapsed = collapse_periodic_runs(documents)
    expected = [
        (1, None, 0),
        (2, "", 0),
        (3, " \n", 0),
        (None, "no ", 19),
        (4, long_text, 45_000),
    ] * 2
    assert collect_sorted_rows(
        collapsed, "doc_id", "text", "n_dropped_words"
    ) == sorted(expected, key=repr)
    assert collapsed.first()["found"] == {"found": 1}
    assert collapse_periodic_runs(documents.where("false")).collect() == []


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError):
        RunRule(min_repeats=1)
