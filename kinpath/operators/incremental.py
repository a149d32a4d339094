"""Incrementally update stored lineages after a batch, without recomputing unaffected ones.

A batch affects four kinds of node, and each gets a different link for lineage resolution:

- a *moved* node points to its new parent;
- a *descendant* of a moved node points directly to its nearest moved ancestor and keeps its stored
  lineage from there down, so that a subtree of any depth is updated in one join;
- an *unresolved* node, in or below a cycle, has no lineage to search and points to its parent.
  It can only be resolved when another such node moves, so it is skipped otherwise;
- any other parent *referenced* by the batch is treated as a top-level node, with its stored
  lineage or a placeholder.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from kinpath.functions.ids import ROOT, UNDEFINED, effective_parent_id
from kinpath.functions.lineages import lineage_parent, lineage_segment
from kinpath.operators.joins import prefilter_by_keys, join_lookup_table
from kinpath.operators.latest import aggregate_by, aggregate_sorted
from kinpath.operators.lineage import resolve_lineages


def explode_ancestors(versions: DataFrame) -> DataFrame:
    """Explode each version's lineage into ``id, batch_id, level, ancestor`` rows."""
    return versions.selectExpr(
        "id", "batch_id", "posexplode(lineage) AS (level, ancestor)"
    )


def filter_null_lineages(versions: DataFrame) -> DataFrame:
    """Return ``id, batch_id`` for the versions in or below a cycle."""
    return versions.where("status = 'cycle'").select("id", "batch_id")


def find_affected_nodes(
    ancestors: DataFrame, unresolved: DataFrame, moved: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return rows that flag each ``id`` the ``updates`` batch may affect, and the reason.

    ``ancestors`` has ``id, batch_id, ancestor, level`` for at least the stored versions that
    contain a moved node, and ``unresolved`` has ``id, batch_id`` for those with a null lineage.
    ``moved`` is a materialized table of each ``child_id`` that got a different or first parent.
    """
    moved_ids = moved.selectExpr("child_id AS id")
    descendants = join_lookup_table(
        ancestors, moved_ids.toDF("ancestor"), "ancestor", "left_semi"
    )
    to_retry = unresolved.where(
        join_lookup_table(
            moved_ids, unresolved.select("id"), "id", "left_semi"
        ).exists()
    )
    return _union_by_name(
        descendants.selectExpr("id", "batch_id AS carried_in", "level"),
        to_retry.selectExpr("id", "batch_id AS reopened_in"),
        moved_ids.selectExpr("id", "true AS is_moved"),
        updates.where(f"parent_id != '{ROOT}'").selectExpr(
            "parent_id AS id", "true AS is_named"
        ),
    )


def find_affected_parents(updates: DataFrame, merged: DataFrame) -> DataFrame:
    """Return each ``parent_id`` in ``updates`` that gains a child or may be a new node.

    ``merged`` has ``parent_id, old_parent_id`` for the edges upserted by the batch. Many updates
    only repeat an existing edge, and those parents need no lineage lookup.
    """
    parent_flags = _union_by_name(
        updates.select("parent_id"),
        merged.selectExpr("old_parent_id AS parent_id", "true AS is_known"),
        merged.where("NOT parent_id <=> old_parent_id").selectExpr(
            "parent_id", "true AS gains"
        ),
    )
    is_affected = expr("count(gains) > 0 OR count(is_known) = 0 AS matters")
    return (
        parent_flags.groupBy("parent_id")
        .agg(is_affected)
        .where("matters")
        .drop("matters")
    )


def changed_lineages(
    affected: DataFrame, lineage_versions: DataFrame, edge_versions: DataFrame
) -> DataFrame:
    """Return ``id, lineage`` for the nodes from ``find_affected_nodes`` that are new or changed.

    For at least the affected nodes, ``lineage_versions`` has ``id, lineage, batch_id`` from before
    the batch and ``edge_versions`` has ``child_id, parent_id, seq`` from after it. Both may contain
    superseded rows, so they can be scanned without deduplicating them first.
    """
    relinked_ids = affected.where("is_moved OR reopened_in IS NOT NULL").selectExpr(
        "id AS child_id"
    )
    edges = prefilter_by_keys(edge_versions, relinked_ids, ["child_id"])
    node_states = aggregate_sorted(
        _union_with_stored(affected, lineage_versions, edges),
        ["id"],
        parent_id="max_by(parent_id, seq)",
        old_lineage="max_by(lineage, batch_id)",
        is_new="max(batch_id) IS NULL",
        follows_parent="any(is_moved) OR max(reopened_in) = max(batch_id)",
        mover_at="IF(max(carried_in) = max(batch_id), max(struct(carried_in, level)).level, NULL)",
        is_named="any(is_named)",
    )
    links = _links(
        node_states.where("follows_parent OR mover_at IS NOT NULL OR is_named")
    )
    resolved = resolve_lineages(links).where("differs IS NOT FALSE")
    return resolved.where("differs OR NOT lineage <=> old_lineage").selectExpr(
        "id", "lineage"
    )


def with_current_parent(
    nodes: DataFrame, lineage_versions: DataFrame, edge_versions: DataFrame
) -> DataFrame:
    """Return ``id, parent_id`` for nodes covered by the versions passed to ``changed_lineages``.

    A node that only moved with an ancestor needs no edge: its old lineage still ends in its parent.
    """
    latest = aggregate_by(
        _union_with_stored(
            nodes.selectExpr("id", "true AS is_wanted"), lineage_versions, edge_versions
        ),
        ["id"],
        parent_id="max_by(parent_id, seq)",
        lineage="max_by(lineage, batch_id)",
        is_wanted="any(is_wanted)",
    )
    parent = coalesce("parent_id", lineage_parent())
    return latest.where("is_wanted").select("id", parent.alias("parent_id"))


def _union_with_stored(
    node_flags: DataFrame, lineages: DataFrame, edges: DataFrame
) -> DataFrame:
    return _union_by_name(
        node_flags,
        lineages.selectExpr("id", "batch_id", "lineage"),
        edges.selectExpr("child_id AS id", "seq", "parent_id"),
    )


def _links(node_states: DataFrame) -> DataFrame:
    follows_parent = col("follows_parent")
    stored_suffix = expr(
        f"""coalesce(slice(old_lineage, coalesce(mover_at, 0) + 1, size(old_lineage)),
                     array('{UNDEFINED}'))"""
    )
    # A referenced parent that stays unresolved points to itself, so its descendants never resolve.
    stored_pointer = expr(
        "IF(old_lineage IS NULL AND NOT is_new, id, old_lineage[mover_at])"
    )
    # A move changes every lineage that passes through it, unless a placeholder has become its own
    # parent. Only in that case and for cycles is ``differs`` null and the old lineage retained.
    differs = expr(f"""CASE WHEN is_new THEN true
                 WHEN follows_parent IS NOT TRUE AND mover_at IS NULL THEN false
                 WHEN old_lineage IS NULL THEN NULL
                 WHEN IF(follows_parent, size(old_lineage), mover_at) != 1 THEN true
                 WHEN get(old_lineage, 0) != '{UNDEFINED}' THEN true END""")
    return node_states.select(
        "id",
        differs.alias("differs"),
        when(differs.isNull(), col("old_lineage")).alias("old_lineage"),
        when(follows_parent, effective_parent_id())
        .otherwise(stored_pointer)
        .alias("up"),
        when(follows_parent, lineage_segment())
        .otherwise(stored_suffix)
        .alias("lineage"),
    )


def _union_by_name(*parts: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
