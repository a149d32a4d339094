"""Tree statistics and encodings. Nodes with no path to a top-level node are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from kinpath.functions.ids import UNDEFINED, top_level_reason
from kinpath.operators.climb import joined, summed, topmost
from kinpath.operators.gather import (
    make_combiner,
    aggregate_subtrees,
    materialize_tree_nodes,
)
from kinpath.operators.lineage import (
    ANCESTORS,
    IS_ROOTED,
    TOP_ID,
    fold_to_top,
    with_ancestors,
)
from kinpath.operators.ordered import OrderedRows, sum_before
from kinpath.storage.scratch import materialize


def build_ancestor_closure(nodes: DataFrame) -> DataFrame:
    """Build the closure table ``ancestor_id, descendant_id, distance``, including self-pairs."""
    explode_path_expr = (
        "posexplode(array_append(ancestors, id)) AS (level, ancestor_id)"
    )
    pairs = with_ancestors(nodes).selectExpr("id", "depth", explode_path_expr)
    return pairs.selectExpr(
        "ancestor_id", "id AS descendant_id", "depth - level AS distance"
    )


def compute_subtree_sizes(nodes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``id, depth, child_count, descendant_count, leaf_count, height`` for each node.

    Siblings are pre-aggregated into one row before the rollup. A group of n siblings adds n - 1
    to the leaf count, because its parent is no longer a leaf.
    """
    tree_nodes = materialize_tree_nodes(nodes, *passthrough_cols)
    sibling_groups = (
        tree_nodes.where("above IS NOT NULL")
        .groupBy(expr("above AS ancestor_id"))
        .agg(expr("count(*) AS members"), expr("max(depth) AS deepest"))
    )
    totals = aggregate_subtrees(
        tree_nodes,
        sibling_groups.withColumn("more_leaves", col("members") - 1),
        make_combiner(members="sum", deepest="max", more_leaves="sum"),
    )
    subtree_stats = totals.join(
        sibling_groups.selectExpr("ancestor_id", "members AS children"), "ancestor_id"
    )
    return tree_nodes.join(
        subtree_stats.withColumnRenamed("ancestor_id", "id"), "id", "left"
    ).selectExpr(
        "id",
        *passthrough_cols,
        "depth",
        "coalesce(children, 0) AS child_count",
        "coalesce(members, 0) AS descendant_count",
        "coalesce(more_leaves, 0) + 1 AS leaf_count",
        "coalesce(deepest - depth, 0) AS height",
    )


def profile_trees(nodes: DataFrame) -> DataFrame:
    """Compute each tree's origin, size, depth and width statistics without building paths."""
    tree_nodes = fold_to_top(
        nodes.withColumn("origin", top_level_reason()),
        "parent_id",
        top_id=TOP_ID,
        origin=(topmost, "origin"),
    )
    sibling_groups = tree_nodes.groupBy(
        "top_id", "origin", "depth", "parent_id"
    ).count()
    level_stats = sibling_groups.groupBy("top_id", "origin", "depth").agg(
        expr("sum(count) AS width"),
        expr("count_if(depth > 0) AS parents"),
        expr("max(IF(depth > 0, count, 0)) AS largest_family"),
    )
    return level_stats.groupBy("top_id", "origin").agg(
        expr("sum(width) AS node_count"),
        expr("sum(width - parents) AS leaf_count"),
        expr("max(depth) AS max_depth"),
        expr("max_by(depth, struct(width, -depth)) AS widest_depth"),
        expr("max(largest_family) AS max_children"),
    )


def flatten_to_level_columns(nodes: DataFrame, num_levels: int) -> DataFrame:
    """Flatten each top-down path into ``level_1`` to ``level_n``, with the rest in ``deeper``."""
    tree_nodes = fold_to_top(
        nodes, "up AS above", ancestors=ANCESTORS, is_rooted=IS_ROOTED
    )
    parents = (
        tree_nodes.selectExpr("above AS id", "true AS has_children").dropna().distinct()
    )
    return (
        tree_nodes.join(parents, "id", "left")
        .withColumn("path", expr("array_append(ancestors, id)"))
        .selectExpr(
            "id",
            *(
                f"get(path, {level}) AS level_{level + 1}"
                for level in range(num_levels)
            ),
            f"slice(path, {num_levels + 1}, size(path)) AS deeper",
            "is_rooted",
            "has_children IS NULL AS is_leaf",
        )
    )


def build_nested_sets(nodes: DataFrame) -> DataFrame:
    """Build the nested set model ``id, top_id, left_no, right_no``, ordering siblings by id.

    The depth-first numbering is computed arithmetically. A node's ``left_no`` is its parent's plus
    one, plus two per node in its preceding siblings' subtrees. These offsets are summed along the
    node's path.
    """
    subtree_sizes = materialize(
        compute_subtree_sizes(nodes, "parent_id").selectExpr(
            "id",
            "parent_id",
            "depth = 0 AS is_top",
            "child_count > 0 AS is_parent",
            "2 * (descendant_count + 1) AS numbers",
        )
    )
    siblings = OrderedRows.by(subtree_sizes.where("NOT is_top"), ["parent_id"], "id")
    offsets = siblings.scan(taken=sum_before("numbers")).rows.unionByName(
        subtree_sizes.where("is_top").withColumn("taken", lit(0))
    )
    numbered = fold_to_top(
        offsets, "numbers", top_id=TOP_ID, left_no=(summed, "taken + 1")
    )
    return numbered.selectExpr(
        "id", "top_id", "left_no", "left_no + numbers - 1 AS right_no"
    )


def extract_subtrees(nodes: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return ``start_id, id, path`` for each ``id`` in ``start_nodes`` and all its descendants."""
    start_ids = start_nodes.selectExpr("id", "true AS is_start").distinct()
    tree_nodes = fold_to_top(
        nodes.join(start_ids, "id", "left"),
        ancestors=ANCESTORS,
        start_flags=(joined, "array(is_start IS NOT NULL)"),
    )
    return (
        tree_nodes.where("array_contains(start_flags, true)")
        .selectExpr("id", "array_append(ancestors, id) AS path", "start_flags")
        .selectExpr("id", "path", "posexplode(start_flags) AS (level, is_start)")
        .where("is_start")
        .selectExpr(
            "path[level] AS start_id",
            "id",
            "slice(path, level + 1, size(path)) AS path",
        )
    )


def count_descendant_changes(lineage_diffs: DataFrame) -> DataFrame:
    """Compare old and new lineages to count descendant changes as ``id, gained, lost``."""
    old, new = (f"coalesce({side}_lineage, array())" for side in ("old", "new"))
    return (
        lineage_diffs.selectExpr(
            f"""stack(2, true, array_except({new}, {old}), false, array_except({old}, {new}))
                AS (is_gain, ancestors)"""
        )
        .selectExpr("is_gain", "explode(ancestors) AS id")
        .where(f"id != '{UNDEFINED}'")
        .groupBy("id")
        .agg(expr("count_if(is_gain) AS gained"), expr("count_if(NOT is_gain) AS lost"))
    )
