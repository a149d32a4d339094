"""Evaluate proposed moves: ``request_id, child_id, parent_id`` rows that have not been applied."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kinpath.functions.ids import ROOT, is_valid_edge, parent_or_root
from kinpath.operators.climb import topmost
from kinpath.operators.cycles import cycle_members, break_cycles
from kinpath.operators.forks import find_lowest_common_ancestors
from kinpath.operators.gather import materialize_tree_nodes
from kinpath.operators.joins import skew_join
from kinpath.operators.lineage import IS_ROOTED, fold_to_top
from kinpath.operators.timeline import compare_states
from kinpath.sources.edge_log import get_accepted_updates
from kinpath.storage.scratch import materialize


def _with_common_ancestor(
    df: DataFrame, tree_nodes: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add ``common_id, child_steps, parent_steps`` to rows derived from ``requests``."""
    join_keys = ["child_id", "parent_id"]
    common_ancestors = find_lowest_common_ancestors(
        tree_nodes, requests.select(join_keys).toDF("a", "b")
    )
    renamed = common_ancestors.toDF(
        *join_keys, "common_id", "child_steps", "parent_steps"
    )
    return skew_join(df, renamed, join_keys, "left", like=requests)


def validate_moves(nodes: DataFrame, requests: DataFrame) -> DataFrame:
    """Validate each request independently against the current hierarchy.

    Returns ``request_id, verdict``. The ancestor path from the requested parent either ends at a
    top-level node or enters a cycle. The move creates a cycle if the child is on that path or
    anywhere on the cycle it enters.
    """
    nodes = materialize(nodes)
    cycle_nodes = cycle_members(nodes)
    requests = requests.withColumns(
        {"is_valid": is_valid_edge(), "parent_id": parent_or_root()}
    )
    acyclic_nodes = break_cycles(nodes, cycle_nodes)
    cycle_fold = (topmost, "cycle_id")
    paths = fold_to_top(
        acyclic_nodes, "up AS above", is_rooted=IS_ROOTED, cycle_above=cycle_fold
    )
    paths = materialize(paths)
    parents = paths.selectExpr("id AS parent_id", "is_rooted", "cycle_above")
    children = nodes.join(cycle_nodes, "id", "left").selectExpr(
        "id AS child_id", "parent_id AS current_parent_id", "cycle_id"
    )
    enriched = _with_common_ancestor(
        skew_join(requests, children, "child_id", "left"), paths, requests
    )
    return skew_join(enriched, parents, "parent_id", "left", like=requests).selectExpr(
        "request_id",
        f"""CASE WHEN NOT is_valid THEN 'invalid'
                 WHEN parent_id = child_id THEN 'self_parent'
                 WHEN parent_id = current_parent_id THEN 'no_change'
                 WHEN common_id = child_id OR cycle_above = cycle_id THEN 'cycle'
                 WHEN parent_id = '{ROOT}' OR is_rooted THEN 'ok'
                 ELSE 'unrooted' END AS verdict""",
    )


def preview_moves(updates: DataFrame, requests: DataFrame) -> DataFrame:
    """Preview the result of appending all valid requests to the log in order.

    Returns ``id, is_new, old_lineage, new_lineage``.
    """
    logged = updates.selectExpr("seq", "child_id", "parent_id", "true AS is_logged")
    proposed = get_accepted_updates(requests).selectExpr(
        "request_id", "child_id", "parent_id", "false"
    )
    combined = logged.union(proposed)
    return compare_states(combined, col("is_logged"), later_wins=True).drop("has_moved")


def find_common_ancestors(nodes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the lowest common ancestor of each request's endpoints and their distances to it.

    The ancestor may be one of the endpoints.
    """
    enriched = _with_common_ancestor(requests, materialize_tree_nodes(nodes), requests)
    return enriched.select("request_id", "common_id", "child_steps", "parent_steps")
