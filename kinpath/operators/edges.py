"""Derive the current edges, nodes and top-level nodes from an update log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import collate, expr, regexp_replace

from kinpath.functions.ids import ROOT, UNDEFINED, is_self_parent, top_level_reason
from kinpath.functions.lineages import lineage_segment
from kinpath.operators.latest import aggregate_cogrouped, get_latest_records


def split_self_parents(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split updates into those that make a child its own parent and all the others."""
    return updates.where(is_self_parent()), updates.where(~is_self_parent())


def get_current_edges(updates: DataFrame) -> DataFrame:
    """Return ``child_id, parent_id, seq`` from the latest update for each child."""
    return get_latest_records(
        updates.selectExpr("child_id", "parent_id", "seq"), ["child_id"], "seq"
    )


def aggregate_by_node(
    updates: DataFrame, as_child: Mapping[str, str], as_parent: Mapping[str, str]
) -> DataFrame:
    """Compute SQL aggregates per ``id`` over the updates that reference it as child and parent."""
    children = updates.selectExpr("child_id AS id", "*")
    parents = updates.where(f"parent_id != '{ROOT}'").selectExpr("parent_id AS id", "*")
    return aggregate_cogrouped(["id"], (children, as_child), (parents, as_parent))


def get_current_nodes(updates: DataFrame) -> DataFrame:
    """Return the nodes referenced in ``updates``, with their current parents."""
    return aggregate_by_node(
        updates, {"parent_id": "max_by(parent_id, seq)"}, {"is_parent": "any(true)"}
    )


def get_lineage_seeds(nodes: DataFrame) -> DataFrame:
    """Return ``id, origin, lineage`` for top-level nodes, which depend on no other node."""
    seeds = nodes.select(
        "id", top_level_reason().alias("origin"), lineage_segment().alias("lineage")
    )
    return seeds.where("origin IS NOT NULL")


def find_missing_parents(updates: DataFrame) -> DataFrame:
    """Return ids referenced as a parent but never as a child, with their current child counts."""
    edges = get_current_edges(updates)
    parent_refs = updates.selectExpr("parent_id AS id", "seq AS named_seq")
    endpoints = edges.selectExpr(
        "stack(2, child_id, true, parent_id, false) AS (id, is_declared)"
    )
    return (
        parent_refs.unionByName(endpoints, allowMissingColumns=True)
        .where(f"id != '{ROOT}'")
        .groupBy("id")
        .agg(
            expr("min(named_seq) AS first_seq"),
            expr("count_if(NOT is_declared) AS child_count"),
            expr("count_if(is_declared) AS declarations"),
        )
        .where("declarations = 0")
        .selectExpr(
            "id", f"array('{UNDEFINED}') AS lineage", "first_seq", "child_count"
        )
    )


def fuzzy_match_missing_parents(nodes: DataFrame) -> DataFrame:
    """``id, lookalike_id, lookalike_count`` for missing parents that resemble a placed node.

    Ids look alike if they differ only in case, Unicode form or outer blanks. Where several placed
    nodes do, the least of them is named.
    """
    trimmed_id = regexp_replace("id", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    normalized = nodes.withColumn("looks", collate(trimmed_id, "UNICODE_CI"))
    declared = (
        normalized.where("parent_id IS NOT NULL")
        .groupBy("looks")
        .agg(expr("min(id) AS lookalike_id"), expr("count(*) AS lookalike_count"))
    )
    missing = normalized.where("parent_id IS NULL").selectExpr("id", "looks")
    return missing.join(declared, "looks").drop("looks")


def classify_merge_outcomes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify the outcome of upserting ``incoming`` edges into ``stored``, for every child."""
    old = stored.selectExpr("child_id", "parent_id AS old_parent_id")
    new = incoming.selectExpr("child_id", "parent_id AS new_parent_id")
    return old.join(new, "child_id", "full").selectExpr(
        "child_id",
        "coalesce(new_parent_id, old_parent_id) AS parent_id",
        "old_parent_id",
        """CASE WHEN old_parent_id IS NULL THEN 'inserted'
                WHEN new_parent_id IS NULL THEN 'untouched'
                WHEN new_parent_id = old_parent_id THEN 'confirmed'
                ELSE 'moved' END AS outcome""",
    )
