"""State tables for each child's latest parent and the log of accepted updates."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kinpath.operators.hot_keys import estimate_size_bytes
from kinpath.operators.joins import sifted
from kinpath.state.compacted import CompactedLog
from kinpath.state.keyed import LOOKUP_COST, KeyedTable
from kinpath.storage.scratch import materialize, materialize_with_metrics

_MAX_LEVELS = 32


class EdgeTable(KeyedTable):
    """A table of ``child_id, parent_id, seq`` rows, keyed by child.

    ``old_parent_id`` holds the child's parent before the batch that wrote the row.
    """

    def __init__(
        self, spark: SparkSession, path: str, seq_type: str = "BIGINT"
    ) -> None:
        schema = (
            f"child_id STRING, parent_id STRING, seq {seq_type}, old_parent_id STRING"
        )
        super().__init__(spark, path, schema, ["child_id"])

    def merge(
        self, batch_id: int, updates: DataFrame, existing: DataFrame | None = None
    ) -> DataFrame:
        """Upsert and return each child's latest update, unless the stored row is newer.

        Pass ``existing`` to skip the lookup if these children's versions are already fetched.
        """
        incoming = updates.selectExpr("child_id", "parent_id", "seq")
        existing = self.near(incoming, batch_id) if existing is None else existing
        newer = self.newer_than(existing, incoming, "seq")
        return self.upsert(
            batch_id, newer.withColumn("old_parent_id", expr("stored.parent_id"))
        )

    def ways_up(self, start_nodes: DataFrame, before: int | None = None) -> DataFrame:
        """Return ``child_id, parent_id`` edges covering the ancestor paths of ``start_nodes``.

        The result may include extra edges. For a small set of nodes, edges are looked up level by
        level. With many nodes or long paths, it is cheaper to return the edges of the start nodes
        and all internal nodes for a pointer-jumping operator to resolve.
        """
        if self.is_small(before):
            return self.read(before).select("child_id", "parent_id")
        start_nodes = start_nodes.toDF("child_id")
        versions = self.versions(before)
        is_lookup_cheaper = _MAX_LEVELS * LOOKUP_COST * estimate_size_bytes(
            start_nodes
        ) < estimate_size_bytes(versions)
        if (
            is_lookup_cheaper
            and (ancestor_edges := self._walk_up(start_nodes, before)) is not None
        ):
            return ancestor_edges
        candidate_versions = sifted(
            versions, start_nodes.union(versions.select("parent_id")), self.key
        )
        return self._current(candidate_versions).select("child_id", "parent_id")

    def _walk_up(self, frontier: DataFrame, before: int | None) -> DataFrame | None:
        levels = []
        for _ in range(_MAX_LEVELS):
            levels.append(
                materialize(self.lookup(frontier, before)["child_id", "parent_id"])
            )
            edges = reduce(DataFrame.union, levels)
            unvisited_parents = (
                levels[-1].select("parent_id").subtract(edges.select("child_id"))
            )
            frontier, metrics = materialize_with_metrics(
                unvisited_parents.toDF("child_id"), nodes="count(*)"
            )
            if not metrics["nodes"]:
                return edges
        return None


def filter_changed_edges(merged: DataFrame) -> DataFrame:
    """Filter ``EdgeTable.merge`` output to rows that set a child's first parent or change it."""
    return merged.where("NOT parent_id <=> old_parent_id")


def source_log(spark: SparkSession, store_path: str) -> CompactedLog:
    """Open the per-batch log of accepted updates. Retention keeps the latest update per child."""
    schema = "seq BIGINT, child_id STRING, parent_id STRING"
    return CompactedLog(spark, f"{store_path}/source", schema, "child_id")
