"""Test hard negative mining against a brute-force search of each score window."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit

from kinpath.llm.hard_negatives import MiningRule, mine_hard_negatives
from kinpath.llm.score_grid import BLOCK_COMPONENTS, ScoreGrid
from tests.llm.support import with_conflicting_columns
from tests.support import make_table

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label STRING"


def brute_force_negatives(
    rows: list[tuple], anchor_step: int, rule: MiningRule
) -> list[tuple]:
    vectors = {n: [math.floor(rule.scale * x) for x in vector] for n, vector, _ in rows}
    labels = {n: label for n, _, label in rows}
    triplets = []
    for anchor in (n for n in vectors if n % anchor_step == 0):
        dot_products = {
            n: sum(map(math.prod, zip(vectors[anchor], vectors[n]))) for n in vectors
        }
        scores = {
            n: max(-(2**63), min(2**63 - 1, value)) for n, value in dot_products.items()
        }
        candidates = sorted(set(vectors) - {anchor}, key=lambda n: (-scores[n], n))
        for positive in [n for n in candidates if labels[n] == labels[anchor]][
            : rule.positives
        ]:
            low, high = (
                scores[positive] * p for p in (rule.lower_percent, rule.upper_percent)
            )
            negatives = [n for n in candidates if labels[n] != labels[anchor]]
            negatives = [n for n in negatives if low <= 100 * scores[n] <= high][
                : rule.negatives
            ]
            for rank, n in enumerate(negatives, start=1):
                triplets.append(
                    (anchor, positive, rank, n, scores[positive], scores[n])
                )
    return sorted(triplets)


def collect_mined_negatives(
    spark, rows: list[tuple], anchor_step: int, rule: MiningRule = MiningRule()
) -> list[tuple]:
    conflicting = {
        name: lit("other") for name in ("id", "vector", "is_anchor", "tile", "rank")
    }
    df = with_conflicting_columns(make_table(spark, rows, SCHEMA)).withColumns(
        conflicting
    )
    result = mine_hard_negatives(df, col("vec_id") % anchor_step == 0, rule)
    return sorted(map(tuple, result.collect()))


def random_rows(count: int, values: list[float], labels: str) -> list[tuple]:
    rng = random.Random(count)
    return [
        (n, rng.choices(values, k=4), rng.choice(labels)) for n in range(-20, count)
    ]


@pytest.mark.parametrize("block_components", [BLOCK_COMPONENTS.default, 120])
def test_overlapping_windows_with_single_or_multiple_tiles(
    spark, configure, block_components
):
    configure(BLOCK_COMPONENTS.name, block_components)
    rows = random_rows(230, [n / 17 for n in range(-9, 10)], "aaaaaaabbbbbcccd")
    rows += [
        (500, [0.5] * 4, "pair"),
        (501, [0.1] * 4, "pair"),
        (505, [0.3] * 4, "alone"),
    ]
    expected = brute_force_negatives(rows, 5, MiningRule())
    assert len(expected) > 500 and collect_mined_negatives(spark, rows, 5) == expected


@pytest.mark.parametrize(
    "rule",
    [
        MiningRule(),
        MiningRule(3, 7, 0, 95, scale=4),
        MiningRule(30, 1, 100, 100, scale=2),
    ],
)
def test_handles_ties_duplicate_vectors_and_non_positive_scores(spark, rule):
    rows = random_rows(200, [-0.5, 0.0, 0.5], "abcdefgh")
    rows += [(1000 + n, [0.5, 0.5, 0.0, 0.0], "aab"[n % 3]) for n in range(120)]
    assert (
        collect_mined_negatives(spark, rows, 10, rule)
        == brute_force_negatives(rows, 10, rule)
        != []
    )


def test_scores_stay_exact_beyond_float_precision(spark):
    rows = random_rows(60, [3.0, 70.0, 71.0], "abc")
    rows += [(100 + n, [2.0**21, n / 256, 1.0], "abc"[n % 3]) for n in range(30)]
    rows += [(200 + n, [1e300, (-1) ** n * 1e300], "abc"[n % 3]) for n in range(9)]
    assert collect_mined_negatives(spark, rows, 4) == brute_force_negatives(
        rows, 4, MiningRule()
    )
    assert collect_mined_negatives(spark, rows[:-9], 4) == brute_force_negatives(
        rows[:-9], 4, MiningRule()
    )


def test_handles_mixed_dimensions_invalid_rows_and_duplicates(spark):
    rows = random_rows(40, [0.1, 0.2, 0.25], "ab")
    rows += [(50, [], "a"), (51, [0.9], "b"), (52, [0.2] * 3000, "a")]
    high_scoring = [0.25] * 4
    invalid = [(None, high_scoring, "a"), (60, None, "a"), (62, high_scoring, None)]
    invalid += [
        (64 + n, [*high_scoring, x], "b")
        for n, x in enumerate([None, math.nan, -math.inf])
    ]
    duplicates = rows[:30] * 2 + [(0, high_scoring, "z")]
    assert collect_mined_negatives(
        spark, rows + invalid + duplicates, 2
    ) == brute_force_negatives(rows, 2, MiningRule())


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], "a")], [(n, [1.0], "a") for n in range(4)]]
)
def test_returns_empty_for_no_rows_no_anchors_or_single_label(spark, rows):
    assert collect_mined_negatives(spark, rows, 2) == []


def test_block_size_is_bounded_for_large_inputs(spark):
    grid = ScoreGrid.sized_for(
        spark.range(1), anchors=10**7, rows=10**9, dimensions=768
    )
    max_block_size = 768 * max(10**7 / grid.anchor_blocks, 10**9 / grid.row_blocks)
    assert max_block_size <= BLOCK_COMPONENTS.default


def test_mining_rule_rejects_invalid_options():
    for options in ({"negatives": 0}, {"lower_percent": 90, "upper_percent": 85}):
        with pytest.raises(ValueError):
            MiningRule(**options)
