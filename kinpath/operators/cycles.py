"""Detection and repair of cycles: two or more nodes whose parent links form a loop.

Paths around a cycle are never materialized, so the cost is O(n log n) in the cycle length.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from kinpath.functions.ids import ROOT, UNDEFINED, effective_parent_id
from kinpath.operators.climb import (
    build_fold_exprs,
    least,
    nearest,
    parent_flag_columns,
    prune_leaves,
    get_span_folds,
    get_step_columns,
    topmost,
)
from kinpath.operators.joins import skew_join, join_lookup_table
from kinpath.operators.lineage import ANCESTORS, TOP_ID, fold_to_top
from kinpath.operators.strong_groups import prune_acyclic_edges
from kinpath.operators.timeline import build_parent_spans, span_end
from kinpath.operators.transitions import parent_changes, get_incremental_parent_changes
from kinpath.storage.scratch import materialize, materialize_with_metrics


def _detect_cycles(nodes: DataFrame) -> DataFrame:
    """Return ``id, up, cycle_id`` for all cycle members and some descendants; ``up`` is a member.

    Uses pointer jumping, with each link tracking the minimum id it has visited. Links that reach a
    top-level node are dropped. A link that visits the same minimum id twice has traversed a full
    cycle, and that id becomes the ``cycle_id``. Jumping permutes the members of a cycle, so each
    member is the ``up`` of some link.
    """
    links = nodes.withColumn("up", effective_parent_id()).where("up IS NOT NULL")
    folds = {**get_span_folds(links), "least_id": least}
    if parent_flag_columns(links):
        links = links.where("is_parent")
    table = materialize(links.selectExpr("id", "up", *get_span_folds(links)))
    pruned = prune_leaves(
        table.selectExpr("*", "id AS least_id", "string(NULL) AS cycle_id")
    )
    is_skewed = pruned.is_crowded()
    while True:
        joined, hops = pruned.jump(is_skewed, how="inner")
        # Skip the first hops, which may visit smaller ids before entering the cycle.
        visited = get_step_columns("least_id", hops)[hops // 3 :]
        visit_count = " + ".join(
            f"int({column} = {least(visited)})" for column in visited
        )
        cycle_id_sql = nearest(
            [
                *get_step_columns("cycle_id", hops),
                f"IF({visit_count} > 1, {least(visited)}, NULL)",
            ]
        )
        table, metrics = materialize_with_metrics(
            joined.selectExpr(
                "id_0 AS id",
                *build_fold_exprs(folds, hops),
                f"{cycle_id_sql} AS cycle_id",
            ),
            undecided="count_if(cycle_id IS NULL)",
        )
        if not metrics["undecided"]:
            return table
        pruned = prune_leaves(table)


def cycle_members(nodes: DataFrame) -> DataFrame:
    """Return ``id, cycle_id`` for nodes in cycles. ``cycle_id`` is the minimum member id."""
    return _detect_cycles(nodes).selectExpr("up AS id", "cycle_id").distinct()


def get_updates_for_nodes(nodes: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the distinct updates whose child is an ``id`` in the materialized ``nodes``."""
    children = nodes.selectExpr("id AS child_id").distinct()
    node_updates = join_lookup_table(updates, children, "child_id", "left_semi")
    return node_updates.selectExpr("seq", "child_id", "parent_id").distinct()


def summarize_cycles(members: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``cycle_id, closing_id, cycle_length``. The closing member is the last one to move."""
    changes = parent_changes(materialize(get_updates_for_nodes(members, updates)))
    last_moves = changes.groupBy(expr("child_id AS id")).agg(
        expr("max(seq) AS moved_seq")
    )
    return (
        members.join(last_moves, "id")
        .groupBy("cycle_id")
        .agg(
            expr("max_by(id, moved_seq) AS closing_id"),
            expr("count(*) AS cycle_length"),
        )
    )


def report_cycles(nodes: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``id, closing_id, cycle_length`` for nodes in cycles."""
    members = cycle_members(nodes)
    return skew_join(members, summarize_cycles(members, updates), "cycle_id").drop(
        "cycle_id"
    )


def find_new_cycles(
    nodes: DataFrame, prior_updates: DataFrame, batch: DataFrame
) -> DataFrame:
    """Return ``closing_id, seq, members, affected_count`` for cycles where a batch moved a member.

    ``nodes`` is a materialized table with at least the cycle members and their descendants after
    the batch, and ``prior_updates`` has at least their latest updates before it. The member that
    changed last closed the cycle. ``members`` is ordered top-down from that member, and
    ``affected_count`` includes the members' descendants.
    """
    members = materialize(cycle_members(nodes))

    def get_member_updates(updates: DataFrame) -> DataFrame:
        # Treat a self-parent update as a regular parent change here.
        parent = expr(f"IF(parent_id = child_id, '{UNDEFINED}', parent_id)")
        return get_updates_for_nodes(members, updates).withColumn("parent_id", parent)

    changes = get_incremental_parent_changes(
        get_member_updates(prior_updates), get_member_updates(batch)
    )
    closing_nodes = (
        changes.groupBy(expr("child_id AS id"))
        .agg(expr("max(seq) AS seq"))
        .join(members, "id")
        .groupBy("cycle_id")
        .agg(expr("max_by(id, seq) AS id"), expr("max(seq) AS seq"))
    )
    flagged = nodes.join(members.selectExpr("id", "true AS is_member"), "id", "left")
    cut_nodes = break_cycles(flagged, closing_nodes)
    resolved = fold_to_top(
        cut_nodes, "is_member", closing_id=TOP_ID, seq=(topmost, "seq")
    )
    sorted_members_sql = (
        "sort_array(collect_list(struct(depth, id)) FILTER (WHERE is_member))"
    )
    return (
        resolved.where("seq IS NOT NULL")
        .groupBy("closing_id", "seq")
        .agg(
            expr(f"{sorted_members_sql}.id AS members"),
            expr("count(*) AS affected_count"),
        )
    )


def break_cycles(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Make each of ``members`` a top-level node, with ``cycle_id`` set only on those nodes."""
    flagged = nodes.join(members, "id", "left")
    return flagged.withColumn("parent_id", expr("IF(cycle_id IS NULL, parent_id, id)"))


def find_cycle_descendants(nodes: DataFrame) -> DataFrame:
    """Return ``id, entry_id, distance, cycle_id`` for non-members that descend from a cycle."""
    nodes = materialize(nodes)
    acyclic_nodes = break_cycles(nodes, cycle_members(nodes))
    return (
        fold_to_top(acyclic_nodes, entry_id=TOP_ID, cycle_id=(topmost, "cycle_id"))
        .where("cycle_id IS NOT NULL AND depth > 0")
        .selectExpr("id", "entry_id", "depth AS distance", "cycle_id")
    )


def get_cycle_cuts(nodes: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``child_id, parent_id`` rows that break cycles by making closing members roots."""
    cycles = summarize_cycles(cycle_members(nodes), updates)
    return cycles.selectExpr("closing_id AS child_id", f"'{ROOT}' AS parent_id")


def build_repaired_lineages(nodes: DataFrame, cuts: DataFrame) -> DataFrame:
    """Return ``id, was_cut, lineage`` for the nodes that ``get_cycle_cuts`` makes resolvable."""
    flagged = nodes.join(
        cuts.selectExpr("child_id AS id", "parent_id AS cut_to"), "id", "left"
    )
    repaired = flagged.withColumns(
        {
            "parent_id": coalesce("cut_to", "parent_id"),
            "was_cut": expr("cut_to IS NOT NULL"),
        }
    )
    resolved = fold_to_top(
        repaired, "was_cut", lineage=ANCESTORS, is_freed=(topmost, "was_cut")
    )
    return resolved.where("is_freed").selectExpr("id", "was_cut", "lineage")


def get_historical_edges(updates: DataFrame) -> DataFrame:
    """Return every child-parent edge ever set as ``a, b``, excluding root edges and self-loops."""
    edges = updates.where(f"parent_id NOT IN ('{ROOT}', child_id)")
    return edges.selectExpr("child_id AS a", "parent_id AS b").distinct()


def find_cycle_episodes(updates: DataFrame) -> DataFrame:
    """Return ``start_seq, closing_id, cycle_length, end_seq`` for every cycle that ever existed.

    A link that has traversed a cycle is valid for as long as all of the cycle's edges are. Links
    from descendants may have shorter validity, so the episode is taken from the member whose id is
    the ``cycle_id``.
    """
    candidates = prune_acyclic_edges(get_historical_edges(updates)).selectExpr(
        "a AS id"
    )
    updates = materialize(get_updates_for_nodes(candidates, updates))
    episodes = (
        _detect_cycles(build_parent_spans(updates, "seq"))
        .groupBy("cycle_id", expr("valid_from AS start_seq"))
        .agg(
            expr("count(DISTINCT up) AS cycle_length"),
            expr("max(valid_to) FILTER (WHERE id = cycle_id) AS valid_to"),
        )
        .where("valid_to IS NOT NULL")
    )
    closing_nodes = updates.selectExpr("seq AS start_seq", "child_id AS closing_id")
    return episodes.join(closing_nodes, "start_seq").select(
        "start_seq", "closing_id", "cycle_length", span_end().alias("end_seq")
    )
