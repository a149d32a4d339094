"""Replay a log, refusing every update that would create a cycle.

Each decision depends on earlier ones, but only within a group: a strongly connected component of
the graph of all proposed edges. All other updates are accepted without replay, and the groups are
replayed in parallel.

A group with too many updates for one task is split into two periods, and the second starts from
the final edges of the first. Each period has fewer moving nodes and fewer connected edges, so it
decomposes into smaller groups, or has no cycles and is accepted in bulk.

A *move* is an update with an ``anchor``: the nearest node at or above the parent that can also
move, or null if no such node is relevant. ``is_open`` is true unless an earlier period accepted it.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from kinpath.functions.ids import ROOT
from kinpath.operators import link_cut
from kinpath.operators.climb import fold_ancestors, nearest
from kinpath.operators.joins import skew_join, join_lookup_table
from kinpath.operators.latest import get_latest_records
from kinpath.operators.link_cut import ForestNode
from kinpath.operators.ordered import OrderedRows, lead_scan, lag_scan
from kinpath.operators.strong_groups import find_strongly_connected_components
from kinpath.settings import REPLAY_ROWS
from kinpath.storage.scratch import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)

# Serialize ForestNode with the tasks so executors do not need this package installed.
cloudpickle.register_pickle_by_value(link_cut)

_UPDATE_COLUMNS = ["seq", "child_id", "parent_id"]
_MOVE_COLUMNS = [*_UPDATE_COLUMNS, "anchor", "is_open"]
_REFUSAL_SCHEMA = "seq BIGINT, child_id STRING, parent_id STRING, kept_parent_id STRING"


def find_refused_updates(updates: DataFrame) -> DataFrame:
    """Return ``seq, child_id, parent_id, kept_parent_id`` for updates a strict replay refuses."""
    anchor_expr = f"IF(parent_id IN ('{ROOT}', child_id), NULL, parent_id) AS anchor"
    return _find_refusals(
        _select_moves_to_replay(
            updates.selectExpr(*_UPDATE_COLUMNS, anchor_expr, "true AS is_open")
        )
    )


def _find_refusals(moves: DataFrame) -> DataFrame:
    """Find the refused updates in ``moves``, which must be materialized and have a ``group_id``."""
    split_points = _find_group_split_points(moves)
    if split_points is None:
        return _replay(moves)
    moves_with_split = materialize(
        join_lookup_table(moves, split_points, "group_id", "left")
    )
    earlier, later = (
        moves_with_split.where(f"seq {op} middle").drop("middle") for op in ("<=", ">")
    )
    refused_earlier = _find_refusals_in_period(earlier)
    accepted = join_lookup_table(
        earlier, refused_earlier.select("seq"), "seq", "left_anti"
    )
    latest_accepted = get_latest_records(accepted, ["child_id"], "seq").withColumn(
        "is_open", lit(False)
    )
    refused_later = _find_refusals_in_period(later.unionByName(latest_accepted))
    return (
        _replay(moves_with_split.where("middle IS NULL"))
        .union(refused_earlier)
        .union(refused_later)
    )


@keeps_only_result
def _find_refusals_in_period(moves: DataFrame) -> DataFrame:
    moves = _bypass_static_nodes(materialize(moves))
    if _find_group_split_points(moves) is None:
        return _replay(moves)
    return _find_refusals(_select_moves_to_replay(moves))


def _find_group_split_points(moves: DataFrame) -> DataFrame | None:
    """Return ``group_id, middle`` for oversized groups, or None if there are none.

    Each split point has open moves on both sides.
    """
    agg_exprs = (
        "count(*) n",
        "min(seq) first",
        "max(seq) last",
        "percentile_approx(seq, 0.5) median",
    )
    group_stats = moves.where("is_open").groupBy("group_id").agg(*map(expr, agg_exprs))
    oversized = group_stats.where(col("n") > REPLAY_ROWS.get(moves.sparkSession))
    # The median is computed on doubles, which cannot distinguish very large adjacent seq values.
    midpoint = "(first & last) + shiftright(first ^ last, 1)"
    split_expr = f"IF(median > first AND median < last, median, {midpoint}) AS middle"
    split_points, metrics = materialize_with_metrics(
        oversized.selectExpr("group_id", split_expr), groups="count(*)"
    )
    return split_points if metrics["groups"] else None


def _bypass_static_nodes(moves: DataFrame) -> DataFrame:
    """Drop static nodes (those with no open move) and re-anchor the remaining moves past them."""
    active_nodes = moves.where("is_open").select("child_id").distinct()
    static_moves = moves.where("NOT is_open").join(
        active_nodes, "child_id", "left_anti"
    )
    static_nodes, metrics = materialize_with_metrics(
        static_moves.select("child_id", "anchor"), nodes="count(*)"
    )
    if not metrics["nodes"]:
        return moves
    links = skew_join(
        static_nodes,
        static_nodes.selectExpr("child_id anchor", "child_id up"),
        "anchor",
        "left",
    )
    links = links.selectExpr(
        "child_id AS id", "up", "IF(up IS NULL, anchor, NULL) AS beyond"
    )
    anchor_lookup = fold_ancestors(links, {"beyond": nearest}).selectExpr(
        "id anchor", "beyond", "true is_still"
    )
    active_moves = join_lookup_table(
        moves, static_nodes.select("child_id"), "child_id", "left_anti"
    )
    return materialize(
        join_lookup_table(active_moves, materialize(anchor_lookup), "anchor", "left")
        .withColumn("anchor", expr("IF(is_still, beyond, anchor)"))
        .select(moves.columns)
    )


def _select_moves_to_replay(moves: DataFrame) -> DataFrame:
    """Select the moves to replay, adding ``group_id`` and nulling anchors outside the group.

    When consecutive moves of a child point outside its group, only the first and last matter: the
    first detaches it, and the last sets the parent it keeps if the next move is refused.
    """
    proposed_edges = moves.where("anchor IS NOT NULL").selectExpr(
        "child_id AS a", "anchor AS b"
    )
    components = materialize(
        find_strongly_connected_components(proposed_edges.distinct())
    )
    component_moves = join_lookup_table(
        moves.select(_MOVE_COLUMNS), components.toDF("child_id", "group_id"), "child_id"
    )
    scoped_moves = materialize(
        join_lookup_table(
            component_moves,
            components.toDF("anchor", "anchor_group_id"),
            "anchor",
            "left",
        )
        .withColumn("anchor", expr("IF(group_id = anchor_group_id, anchor, NULL)"))
        .drop("anchor_group_id")
    )
    return materialize(
        OrderedRows.by(scoped_moves, ["child_id"], "seq")
        .scan(last_anchor=lag_scan("anchor"), next_anchor=lead_scan("anchor"))
        .where("coalesce(anchor, last_anchor, next_anchor) IS NOT NULL")
        .rows.select(scoped_moves.columns)
    )


def _replay(moves: DataFrame) -> DataFrame:
    """Replay each group as a stream, keeping only that group's nodes in memory."""

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = None
        for batch in batches:
            refused_indices, kept_parent_ids = [], []
            columns = ("group_id", "child_id", "parent_id", "anchor")
            rows = zip(*(batch[column].to_pylist() for column in columns))
            for index, (group, child, parent, anchor) in enumerate(rows):
                if group != current_group:
                    current_group = group
                    parents = {}
                    nodes = defaultdict(ForestNode)
                anchor_node = None if anchor is None else nodes[anchor]
                if anchor == child or (
                    anchor_node and anchor_node.is_below(nodes[child])
                ):
                    refused_indices.append(index)
                    kept_parent_ids.append(parents.get(child))
                else:
                    parents[child] = parent
                    nodes[child].move_under(anchor_node)
            refusals = batch.select(_UPDATE_COLUMNS).take(
                pa.array(refused_indices, pa.int64())
            )
            yield refusals.append_column(
                "kept_parent_id", pa.array(kept_parent_ids, batch["parent_id"].type)
            )

    partitioned = moves.repartition("group_id").sortWithinPartitions("group_id", "seq")
    return partitioned.mapInArrow(replay_partition, _REFUSAL_SCHEMA)
