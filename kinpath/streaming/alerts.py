"""Standing jobs that watch the deliveries for missing parents and for cycles."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kinpath.functions.ids import ROOT
from kinpath.operators.cycles import cycle_members
from kinpath.sources.edge_log import get_accepted_updates
from kinpath.state.edges import EdgeTable, filter_changed_edges
from kinpath.state.keyed import KeyedTable
from kinpath.storage.retention import ExpiredFolder, apply_retention
from kinpath.storage.scratch import materialize
from kinpath.streaming.base import DeliveryJob, Source


class MissingParentMonitor(DeliveryJob):
    """Opens an alert when a referenced parent has no edge yet, and resolves it when one arrives."""

    def __init__(
        self, spark: SparkSession, source: Source, output: str, **options: Any
    ) -> None:
        super().__init__(spark, source, output, **options)
        self._sightings = KeyedTable(
            spark,
            f"{output}/sightings",
            "id STRING, seen_in INT, placed_in INT",
            ["id"],
        )
        alert_schema = "id STRING, opened_batch_no INT, resolved_batch_no INT"
        self.alerts = KeyedTable(spark, f"{output}/alerts", alert_schema, ["id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        unpivot_expr = (
            "stack(2, child_id, batch_no, parent_id, NULL) AS (id, placed_in)"
        )
        node_refs = get_accepted_updates(batch, self.null_parent).selectExpr(
            "batch_no AS seen_in", unpivot_expr
        )
        non_root_refs = node_refs.where(f"id != '{ROOT}'")
        previous_refs = self._sightings.near(non_root_refs, batch_id).drop("batch_id")
        first_seen = (
            non_root_refs.unionByName(previous_refs)
            .groupBy("id")
            .agg(expr("min(seen_in) AS seen_in"), expr("min(placed_in) AS placed_in"))
        )
        changed_nodes = self._sightings.upsert(
            batch_id, first_seen.where(f"{batch_id} IN (seen_in, placed_in)")
        )
        alerts = changed_nodes.where("NOT placed_in <=> seen_in").selectExpr(
            "id", "seen_in AS opened_batch_no", "placed_in AS resolved_batch_no"
        )
        self.alerts.upsert(batch_id, alerts)

    def retain(self, needed_from: int) -> list[ExpiredFolder]:
        """Expire earlier deliveries, keeping the latest state of each alert, even if resolved."""
        return apply_retention(
            self.spark, needed_from, self._received, self._sightings, self.alerts
        )


class CycleMonitor(DeliveryJob):
    """Logs an alert whenever a delivery causes a node to enter or leave a cycle.

    Its only state is the edges and the alerts. Any cycle that a delivery creates or breaks includes
    a reparented node, so it lies on the ancestor paths of that node's old and new parents.
    """

    def __init__(
        self, spark: SparkSession, source: Source, output: str, **options: Any
    ) -> None:
        super().__init__(spark, source, output, **options)
        self._edges = EdgeTable(spark, f"{output}/edges")
        self._alerts = KeyedTable(
            spark, f"{output}/alerts", "id STRING, alert STRING", ["id"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._alerts.changes.has(batch_id):
            return
        changed_edges = filter_changed_edges(
            self._edges.merge(batch_id, get_accepted_updates(batch, self.null_parent))
        )
        parents = changed_edges.select("parent_id").union(
            changed_edges.select("old_parent_id")
        )
        candidate_edges = materialize(
            self._edges.ways_up(parents, batch_id + 1).toDF("id", "parent_id")
        )
        previous_alerts = self._alerts.lookup(candidate_edges.select("id"), batch_id)
        cycle_membership = (
            cycle_members(candidate_edges)
            .unionByName(previous_alerts, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                expr("count(cycle_id) > 0 AS is_on"),
                expr("any(alert = 'entered') IS TRUE AS was_on"),
            )
        )
        changed_nodes = cycle_membership.where("is_on != was_on")
        alerts = changed_nodes.selectExpr("id", "IF(is_on, 'entered', 'left') AS alert")
        self._alerts.upsert(batch_id, alerts)

    def alerts(self) -> DataFrame:
        """Return ``batch_no, id, alert`` for every retained alert."""
        return self._alerts.log().selectExpr("int(batch_id) AS batch_no", "id", "alert")

    def retain(self, needed_from: int) -> list[ExpiredFolder]:
        """Expire earlier deliveries, keeping each node's edge and latest alert."""
        return apply_retention(
            self.spark, needed_from, self._received, self._edges, self._alerts
        )
