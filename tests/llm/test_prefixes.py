"""Tests that prefix filtering retains every similar pair while pruning most candidate pairs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from math import ceil

import pyarrow as pa
from pyspark.sql.functions import expr

from kinpath.llm.prefixes import prefix_buckets
from kinpath.storage.scratch import materialize
from tests.llm.support import make_templated_texts


def collect_buckets(
    spark, sets: list[set[str]], block: int, budget: float = 1e18
) -> dict | None:
    """Return the buckets assigned to each set, or ``None`` if their cost exceeds ``budget``.

    A bucket costs one copy of each member per block in that bucket.
    """

    def estimate_costs(memberships):
        sizes = memberships.groupBy("bucket").count().where("count > 1")
        return sizes.withColumn("cost", expr(f"double(count * ceil(count / {block}))"))

    table = pa.table(
        {"node": range(len(sets)), "shingles": [list(shingles) for shingles in sets]}
    )
    nodes = materialize(spark.createDataFrame(table))
    node_shingles = nodes.selectExpr(
        "node", "node AS label", "explode(shingles) AS shingle"
    )
    assignments = prefix_buckets(
        nodes.selectExpr("node", "1 AS weight"),
        node_shingles,
        0.8,
        estimate_costs,
        budget,
    )
    if assignments is None:
        return None
    buckets = defaultdict(set)
    for node, bucket in zip(
        *assignments.select("node", "bucket").toArrow().to_pydict().values()
    ):
        buckets[node].add(bucket)
    return buckets


def make_shingle_sets(texts: list[str]) -> list[set[str]]:
    return [set(map(" ".join, pairwise(text.split()))) for text in texts]


def test_every_similar_pair_shares_a_bucket(spark):
    rng = random.Random(2)
    sets = make_shingle_sets(make_templated_texts(400, values=9))
    # Add sets of varying sizes, sets with unique shingles, and pairs exactly at the threshold.
    sets += [
        set(rng.sample(sorted(shingles), rng.randint(92, 119)))
        for shingles in sets[:20]
    ]
    sets += [
        shingles | {f"own {n} {k}" for k in range(n)}
        for n, shingles in enumerate(sets[:32])
    ]
    sets += [
        set("abcd"),
        set("abcde"),
        set("abcdf"),
        set("klmnopqrs"),
        set("klmnopqrt"),
        {"z"},
    ]
    buckets = collect_buckets(spark, sets, block=1)
    similar_pairs = [
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if 9 * len(sets[left] & sets[right]) >= 4 * (len(sets[left]) + len(sets[right]))
    ]
    assert len(similar_pairs) > 100
    assert [
        pair for pair in similar_pairs if not buckets[pair[0]] & buckets[pair[1]]
    ] == []


def test_cost_scales_roughly_linearly_for_templated_texts(spark):
    def compute_cost(n_texts: int) -> int:
        buckets = collect_buckets(
            spark, make_shingle_sets(make_templated_texts(n_texts, values=20)), block=16
        )
        sizes = Counter(
            bucket for node_buckets in buckets.values() for bucket in node_buckets
        ).values()
        return sum(size * ceil(size / 16) for size in sizes)

    small_cost = compute_cost(2000)
    large_cost = compute_cost(4000)
    assert large_cost < 2.5 * small_cost and large_cost < 4000**2 / 16 / 8


def test_returns_none_when_cost_exceeds_budget(spark):
    assert (
        collect_buckets(
            spark,
            make_shingle_sets(make_templated_texts(100, values=2)),
            block=1,
            budget=100**2,
        )
        is None
    )
