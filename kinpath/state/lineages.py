"""Persisted edges and lineages, updated incrementally with each batch."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kinpath.operators.hot_keys import estimate_size_bytes
from kinpath.operators.incremental import (
    changed_lineages,
    find_affected_nodes,
    explode_ancestors,
    find_affected_parents,
    with_current_parent,
    filter_null_lineages,
)
from kinpath.operators.joins import has_common_key, is_small, prefilter_by_keys, sifted
from kinpath.operators.lineage import build_lineages, with_status
from kinpath.parallel import run_concurrently
from kinpath.state.edges import EdgeTable, filter_changed_edges
from kinpath.state.keyed import KeyedTable
from kinpath.state.snapshots import Snapshots
from kinpath.storage.retention import ExpiredFolder, apply_retention
from kinpath.storage.scratch import materialize, materialize_with_metrics
from kinpath.storage.tables import BATCH_ID

LINEAGE_SCHEMA = "id STRING, lineage ARRAY<STRING>, status STRING"

_VERSION_SCHEMA = f"id STRING, {BATCH_ID} BIGINT"

# Indexing by ancestor pays off once the lineages are this many times the size of the moved ids.
_WORTH_INDEXING = 64


class LineageStore:
    """A persisted hierarchy. ``lineages.changes`` is the change feed for downstream readers.

    Each lineage snapshot has two indexes: one of nodes with a null lineage, and one by ancestor,
    which lets a batch read only the subtrees it moves. The ancestor index is larger than the
    snapshot, so after the initial load it is built lazily, when a batch moves few nodes.
    """

    def __init__(
        self, spark: SparkSession, path: str, seq_type: str = "BIGINT"
    ) -> None:
        self._spark = spark
        self.edges = EdgeTable(spark, f"{path}/edges", seq_type)
        self.lineages = KeyedTable(spark, f"{path}/lineages", LINEAGE_SCHEMA, ["id"])
        index_schema = f"{_VERSION_SCHEMA}, level INT, ancestor STRING"
        self._by_ancestor = Snapshots(
            spark, f"{path}/by_ancestor", index_schema, ["ancestor", "id"]
        )
        self._stuck = Snapshots(spark, f"{path}/stuck", _VERSION_SCHEMA, ["id"])

    def apply(self, batch_id: int, updates_df: DataFrame) -> LineageBatch:
        """Merge a batch of updates and publish the resolved lineages that are new or changed."""
        batch = LineageBatch(self, batch_id, updates_df)
        if self.lineages.changes.has(batch_id) and self.edges.changes.has(batch_id):
            return batch
        if self.lineages.is_unwritten(batch_id):
            run_concurrently(
                self._spark,
                lambda: self.edges.merge(batch_id, updates_df),
                lambda: self.lineages.upsert(batch_id, build_lineages(updates_df)),
            )
            self._index_ancestors(self.lineages.snapshots.newest())
        else:
            self.lineages.upsert(batch_id, with_status(batch.changed_lineages()))
        self._index_stuck(self.lineages.snapshots.newest())
        return batch

    def changes_in(self, batch_id: int) -> DataFrame:
        """Return ``id, is_new, old_lineage, lineage`` for the nodes a batch inserted or updated."""
        changed_df = self.lineages.changes.batch(batch_id)
        previous_df = self.lineages.lookup(
            changed_df.select("id"), before=batch_id
        ).selectExpr("id", "lineage AS old_lineage", "true AS was_node")
        return changed_df.join(previous_df, "id", "left").selectExpr(
            "id", "was_node IS NULL AS is_new", "old_lineage", "lineage"
        )

    def below(self, nodes: DataFrame, before: int) -> DataFrame:
        """Return ``explode_ancestors`` rows for at least the stored versions under ``nodes``."""
        snapshot_id, batch_ids = self.lineages.layers(before)
        nodes = nodes.toDF("ancestor")
        exploded_df = explode_ancestors(self.lineages.changes.read(batch_ids))
        if snapshot_id is not None:
            exploded_df = exploded_df.unionByName(self._listed_in(snapshot_id, nodes))
        # A join against many nodes first scans these rows for hot keys, so they are read twice.
        return (
            exploded_df
            if is_small(nodes)
            else materialize(sifted(exploded_df, nodes, ["ancestor"]))
        )

    def stuck_with(self, nodes: DataFrame, before: int) -> DataFrame:
        """Return all stored null-lineage versions; may be empty if none belongs to ``nodes``."""
        snapshot_id, batch_ids = self.lineages.layers(before)
        recent_df = filter_null_lineages(self.lineages.changes.read(batch_ids))
        if snapshot_id is None:
            return recent_df
        self._index_stuck(snapshot_id)
        nodes = nodes.toDF("id")
        if not has_common_key(
            nodes, recent_df.union(self._stuck.near(snapshot_id, nodes)), "id"
        ):
            return recent_df.where("false")
        return materialize(recent_df.union(self._stuck.read(snapshot_id)))

    def retain(self, needed_from: int) -> list[ExpiredFolder]:
        expired = apply_retention(self._spark, needed_from, self.edges, self.lineages)
        base_id = self.lineages.snapshots.newest(self.lineages.changes.kept_from())
        return (
            expired
            + self._by_ancestor.older_than(base_id)
            + self._stuck.older_than(base_id)
        )

    def _listed_in(self, snapshot_id: int, ancestors: DataFrame) -> DataFrame:
        snapshots = self.lineages.snapshots
        if _WORTH_INDEXING * estimate_size_bytes(ancestors) < snapshots.expected_bytes(
            snapshot_id
        ):
            self._index_ancestors(snapshot_id)
        if self._by_ancestor.has(snapshot_id):
            return self._by_ancestor.near(snapshot_id, ancestors)
        return explode_ancestors(snapshots.read(snapshot_id))

    def _index_ancestors(self, snapshot_id: int | None) -> None:
        if snapshot_id is not None and not self._by_ancestor.has(snapshot_id):
            snapshots = self.lineages.snapshots
            exploded_df = explode_ancestors(snapshots.read(snapshot_id))
            self._by_ancestor.write(
                snapshot_id, exploded_df, snapshots.expected_bytes(snapshot_id)
            )

    def _index_stuck(self, snapshot_id: int | None) -> None:
        if snapshot_id is not None and not self._stuck.has(snapshot_id):
            versions_df = self.lineages.snapshots.read(snapshot_id)
            unresolved_df, metrics = materialize_with_metrics(
                filter_null_lineages(versions_df), bytes="sum(octet_length(id) + 8)"
            )
            self._stuck.write(snapshot_id, unresolved_df, metrics["bytes"] or 0)


class LineageBatch:
    """A batch of updates together with the store's state prior to that batch.

    Each stored table is looked up lazily, once, and the result is shared by all steps: first the
    edges of the batch's children, then the descendants of the moved nodes, then their lineages.
    """

    def __init__(
        self, store: LineageStore, batch_id: int, updates_df: DataFrame
    ) -> None:
        self._store = store
        self._batch_id = batch_id
        self._updates = updates_df
        self._children = updates_df.select("child_id")

    @cached_property
    def old_edges(self) -> DataFrame:
        """A superset of the previous edges of the batch's children and the nodes it may resolve."""
        nodes = self._children.union(self._stuck.select("id"))
        return self._store.edges.fetch(nodes, self._batch_id)

    def changed_lineages(self) -> DataFrame:
        """Merge the edges and return ``id, lineage`` for new or changed nodes."""
        return changed_lineages(self._marks, self._old_lineages, self._edges)

    def cycle_suspects(self) -> DataFrame | None:
        """Return ``id, parent_id`` for at least the nodes on or below cycles the batch affected.

        Return None if no child in the batch was or is on or below a cycle. The batch must already
        have been applied.
        """
        unresolved_df = self._store.lineages.changes.batch(self._batch_id).where(
            "lineage IS NULL"
        )
        candidates_df = materialize(
            self._stuck.select("id").union(unresolved_df.select("id"))
        )
        if not has_common_key(self._children.toDF("id"), candidates_df, "id"):
            return None
        lineages_df = prefilter_by_keys(self._old_lineages, candidates_df, ["id"])
        edges_df = prefilter_by_keys(
            self._edges, candidates_df.toDF("child_id"), ["child_id"]
        )
        return materialize(with_current_parent(candidates_df, lineages_df, edges_df))

    @cached_property
    def _stuck(self) -> DataFrame:
        return self._store.stuck_with(self._children, self._batch_id)

    @cached_property
    def _new_edges(self) -> DataFrame:
        return self._store.edges.merge(self._batch_id, self._updates, self.old_edges)

    @property
    def _edges(self) -> DataFrame:
        return self.old_edges.drop(BATCH_ID).unionByName(self._new_edges)

    @cached_property
    def _marks(self) -> DataFrame:
        moved_df = filter_changed_edges(self._new_edges)
        descendants_df = self._store.below(moved_df.select("child_id"), self._batch_id)
        if self._store.lineages.is_small(self._batch_id):
            return find_affected_nodes(
                descendants_df, self._stuck, moved_df, self._updates
            )
        parents_df = find_affected_parents(self._updates, self._new_edges)
        return materialize(
            find_affected_nodes(descendants_df, self._stuck, moved_df, parents_df)
        )

    @cached_property
    def _old_lineages(self) -> DataFrame:
        return self._store.lineages.fetch(self._marks, self._batch_id)
