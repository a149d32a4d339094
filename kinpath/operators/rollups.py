"""Roll up page views through the hierarchy.

Views are pre-aggregated per category and then per parent, and only those partial aggregates are
propagated upward. Nodes that do not reach a top-level node and views of unknown node ids are
excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinpath.operators.gather import (
    make_combiner,
    aggregate_subtrees,
    materialize_tree_nodes,
)

# 2**13 HyperLogLog registers give a standard error of about 1.15%.
_HLL_LG_CONFIG_K = 13


def _aggregate_direct_views(views: DataFrame) -> DataFrame:
    deduplicated = views.selectExpr(
        "view_id", "category_id AS id", "dwell_ms"
    ).distinct()
    return deduplicated.groupBy("id").agg(
        expr("count(*) AS own_views"), expr("sum(dwell_ms) AS own_dwell_ms")
    )


def roll_up_views(nodes: DataFrame, views: DataFrame) -> DataFrame:
    """Return ``id, own_views, total_views, total_dwell_ms`` per node, including unviewed nodes."""
    tree_nodes = materialize_tree_nodes(
        nodes.join(_aggregate_direct_views(views), "id", "left"),
        "own_views",
        "own_dwell_ms",
    )
    viewed_nodes = tree_nodes.where("above IS NOT NULL AND own_views > 0")
    descendant_totals = aggregate_subtrees(
        tree_nodes,
        viewed_nodes.selectExpr(
            "above AS ancestor_id", "own_views AS views", "own_dwell_ms AS dwell_ms"
        ),
        make_combiner(views="sum", dwell_ms="sum"),
    )
    return tree_nodes.join(
        descendant_totals.withColumnRenamed("ancestor_id", "id"), "id", "left"
    ).selectExpr(
        "id",
        "coalesce(own_views, 0) AS own_views",
        "coalesce(own_views, 0) + coalesce(views, 0) AS total_views",
        "coalesce(own_dwell_ms, 0) + coalesce(dwell_ms, 0) AS total_dwell_ms",
    )


def rank_descendants_by_views(
    nodes: DataFrame, views: DataFrame, top_n: int
) -> DataFrame:
    """Return ``ancestor_id, rank_no, id, own_views`` for each node's most viewed descendants.

    Spark also applies the rank limit in each task before the shuffle, so an ancestor with many
    descendants receives at most ``top_n`` rows per task.
    """

    def select_top_n(df: DataFrame) -> DataFrame:
        rank_expr = (
            "row_number() OVER (PARTITION BY ancestor_id ORDER BY own_views DESC, id)"
        )
        ranked = df.selectExpr(
            "ancestor_id", f"{rank_expr} AS rank_no", "id", "own_views"
        )
        return ranked.where(f"rank_no <= {top_n}")

    tree_nodes = materialize_tree_nodes(
        nodes.join(_aggregate_direct_views(views), "id", "left"), "own_views"
    )
    viewed_nodes = tree_nodes.where("above IS NOT NULL AND own_views > 0")
    return aggregate_subtrees(
        tree_nodes, viewed_nodes.withColumnRenamed("above", "ancestor_id"), select_top_n
    )


def estimate_visitors(nodes: DataFrame, views: DataFrame) -> DataFrame:
    """Return ``id, visitors``: the approximate distinct visitors of each node and its descendants.

    Distinct counts are not additive, but HyperLogLog sketches can be merged. Sibling sketches are
    merged before being propagated upward.
    """
    sketches = (
        views.where("visitor_id IS NOT NULL")
        .groupBy(expr("category_id AS id"))
        .agg(expr(f"hll_sketch_agg(visitor_id, {_HLL_LG_CONFIG_K}) AS sketch"))
    )
    tree_nodes = materialize_tree_nodes(nodes.join(sketches, "id", "left"), "sketch")
    viewed_nodes = tree_nodes.where("sketch IS NOT NULL")
    child_sketches = viewed_nodes.where("above IS NOT NULL").selectExpr(
        "above AS ancestor_id", "sketch"
    )
    return (
        aggregate_subtrees(
            tree_nodes, child_sketches, make_combiner(sketch="hll_union_agg")
        )
        .withColumnRenamed("ancestor_id", "id")
        .unionByName(viewed_nodes.selectExpr("id", "sketch"))
        .groupBy("id")
        .agg(expr("hll_sketch_estimate(hll_union_agg(sketch)) AS visitors"))
    )
