"""Exact bucketing for texts that MinHash bands cannot separate, such as variants of one template.

With shingles sorted by ascending frequency, the first shingle shared by two near duplicates must
appear early in both lists, or too few would remain to reach the threshold (the prefix and positional
filters of Xiao et al., WWW 2008). The same holds for the second shared shingle, and so on. A bucket
represents the first few shingles its pairs share, and is split on the next while that reduces cost.

Shingles that occur in exactly the same nodes are merged into one *token*, since splitting on more
than one of them would have no effect.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from kinpath.operators.joins import skew_join
from kinpath.storage.scratch import materialize, materialize_with_metrics

CostFunction = Callable[[DataFrame], DataFrame]
"""Maps memberships to ``bucket, cost`` for buckets with pairs to compare, in units of weight."""


def prefix_buckets(
    nodes: DataFrame,
    held: DataFrame,
    threshold: float,
    price: CostFunction,
    budget: float,
) -> DataFrame | None:
    """Return one row per node and ``bucket``, or None if the total cost is not below ``budget``.

    ``nodes`` has ``node, weight`` and any columns required by the cost function ``price``. ``held``
    lists each node's shingles as ``node, label, shingle``. Any two nodes with different labels and a
    similarity of at least ``threshold`` are guaranteed to share a bucket.
    """
    token_lists = materialize(
        _build_token_lists(skew_join(held, nodes.select("node"), "node", "left_semi"))
    )
    memberships = nodes.join(token_lists.select("node", "size"), "node").selectExpr(
        "*",
        "0L AS bucket",
        "0L AS passed",
        "0L AS matched",
        f"double({budget}) AS cost",
    )
    leaf_memberships = []
    while True:
        memberships = materialize(memberships)
        buckets_to_split, children = _split_buckets(
            memberships, token_lists, threshold, price
        )
        if buckets_to_split.isEmpty():
            break
        leaf_memberships.append(
            skew_join(memberships, buckets_to_split, "bucket", "left_anti")
        )
        memberships = skew_join(
            children, buckets_to_split.toDF("whole"), "whole", "left_semi"
        ).drop("whole")
    if not leaf_memberships:
        return None
    return reduce(DataFrame.unionByName, leaf_memberships, memberships).select(
        *nodes.columns, "bucket"
    )


def _build_token_lists(held: DataFrame) -> DataFrame:
    """Return ``node, size, tokens``, with a ``shingles`` count and ``before`` offset per token.

    Shingles unique to one label sort first and produce no token. Every list ends with the same
    sentinel token, which keeps pairs together if they already overlap enough but share nothing else.
    """
    shingle_stats = held.groupBy("shingle").agg(
        F.expr("min(label) < max(label) AS is_shared"),
        F.expr("count(*) AS holders"),
        F.expr("bit_xor(xxhash64(node)) AS token"),
    )
    window_spec = "PARTITION BY node ORDER BY holders NULLS FIRST, token"
    tokens_expr = (
        "collect_list(struct(token, shingles, before)) FILTER (WHERE token IS NOT NULL)"
    )
    sentinel_expr = "struct(0L AS token, 1L AS shingles, size AS before)"
    return (
        skew_join(
            held, materialize(shingle_stats.where("is_shared")), "shingle", "left"
        )
        .groupBy("node", "holders", "token")
        .agg(F.expr("count(*) AS shingles"))
        .selectExpr("*", f"sum(shingles) OVER ({window_spec}) - shingles AS before")
        .groupBy("node")
        .agg(F.expr("sum(shingles) AS size"), F.expr(f"{tokens_expr} AS tokens"))
        .selectExpr("node", "size", f"tokens || array({sentinel_expr}) AS tokens")
    )


def _split_buckets(
    memberships: DataFrame,
    token_lists: DataFrame,
    threshold: float,
    price: CostFunction,
) -> tuple[DataFrame, DataFrame]:
    """Return the buckets that are cheaper when split, and child memberships with parent ``whole``.

    Child buckets are generated only if enumerating them costs less than the parent bucket.
    """
    with_next_tokens = _with_next_tokens(memberships, token_lists, threshold)
    split_candidates = materialize(
        with_next_tokens.groupBy("bucket", "cost")
        .agg(F.expr("sum(size(next) * double(weight)) AS copies"))
        .where("copies > 0 AND copies < cost")
        .drop("copies")
    )
    child_exprs = {
        "whole": "bucket",
        "bucket": "xxhash64(bucket, next.token)",
        "passed": "next.before + next.shingles",
        "matched": "matched + next.shingles",
    }
    children = materialize(
        skew_join(
            with_next_tokens,
            split_candidates.select("bucket"),
            "bucket",
            "left_semi",
            like=memberships,
        )
        .withColumn("next", explode("next"))
        .withColumns({name: F.expr(expr) for name, expr in child_exprs.items()})
        .drop("next", "cost")
    )
    children = materialize(
        skew_join(children, price(children).select("bucket", "cost"), "bucket")
    )
    split_costs = (
        children.select("whole", "bucket", "cost")
        .distinct()
        .groupBy("whole")
        .sum("cost")
    )
    cost_comparison = split_candidates.join(
        split_costs.toDF("bucket", "total"), "bucket", "left"
    )
    return (
        materialize(
            cost_comparison.where("coalesce(total, 0) < cost").select("bucket")
        ),
        children,
    )


def _with_next_tokens(
    memberships: DataFrame, token_lists: DataFrame, threshold: float
) -> DataFrame:
    """Add ``next``, the tokens that could be a node's next match with a near duplicate in its bucket.

    ``passed`` counts the node's shingles consumed so far, and ``matched`` counts those that are in
    the bucket's shared prefix.
    """
    min_sizes = memberships.groupBy("bucket").agg(F.min("size").alias("smallest"))
    # The epsilon prevents rounding errors from excluding a pair that is exactly at the threshold.
    overlap_ratio = threshold / (1 + threshold) - 1e-9
    min_overlap_expr = (
        f"{overlap_ratio}D * (size + greatest(smallest, {threshold}D * size))"
    )
    positional_filter = f"it -> it.before >= passed AND matched + size - it.before >= {min_overlap_expr}"
    with_tokens = skew_join(memberships, min_sizes, "bucket").join(
        token_lists.select("node", "tokens"), "node"
    )
    return with_tokens.selectExpr(
        *memberships.columns, f"filter(tokens, {positional_filter}) AS next"
    )
