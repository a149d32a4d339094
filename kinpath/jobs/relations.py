"""Batch jobs that publish hierarchy relations as datasets for downstream teams."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kinpath.operators.child_sets import memberships, set_sizes
from kinpath.operators.edges import get_current_edges, split_self_parents
from kinpath.operators.joins import skew_join
from kinpath.operators.latest import get_latest_records
from kinpath.operators.lineage import build_lineages
from kinpath.operators.transitions import child_transitions, parent_changes
from kinpath.parallel import run_concurrently
from kinpath.sources.catalog import EDGE_LOG
from kinpath.sources.edge_log import get_accepted_updates
from kinpath.state.keyed import KeyedTable
from kinpath.state.lineages import LINEAGE_SCHEMA
from kinpath.state.transitions import CHILD_TRANSITION_SCHEMA, PARENT_CHANGE_SCHEMA
from kinpath.storage.retention import ExpiredFolder, apply_retention
from kinpath.storage.scratch import cleans_up, materialize
from kinpath.storage.tables import BatchLog, VersionedTable

_EDGE_SCHEMA = "child_id STRING, parent_id STRING, seq BIGINT"
_CHILD_SET_SCHEMA = "parent_id STRING, child_id STRING, is_member BOOLEAN"


def route_updates(
    spark: SparkSession, log_path: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return self-parent updates and all other updates as two deduplicated datasets."""
    updates = get_accepted_updates(EDGE_LOG.read(spark, log_path))
    self_parents, other_updates = split_self_parents(
        updates.selectExpr("seq", "child_id", "parent_id")
    )
    stored_self_parents, stored_other_updates = run_concurrently(
        spark,
        lambda: VersionedTable(spark, f"{output}/self").replace(
            self_parents.distinct()
        ),
        lambda: VersionedTable(spark, f"{output}/other").replace(
            other_updates.distinct()
        ),
    )
    return stored_self_parents, stored_other_updates


class RelationPaths(NamedTuple):
    """Storage paths of the five relations. Missing paths are created on first use."""

    edges: str
    parent_changes: str
    child_transitions: str
    child_sets: str
    lineages: str

    @classmethod
    def under(cls, base_path: str) -> "RelationPaths":
        return cls(*(f"{base_path}/{name}" for name in cls._fields))


class Relations:
    """Four tables holding the latest value per key, plus the append-only child transition log."""

    def __init__(self, spark: SparkSession, paths: RelationPaths) -> None:
        self._spark = spark
        self.edges = KeyedTable(spark, paths.edges, _EDGE_SCHEMA, ["child_id"])
        self.parent_changes = KeyedTable(
            spark, paths.parent_changes, PARENT_CHANGE_SCHEMA, ["child_id"]
        )
        self.child_transitions = BatchLog(
            spark, paths.child_transitions, CHILD_TRANSITION_SCHEMA
        )
        self.child_sets = KeyedTable(
            spark, paths.child_sets, _CHILD_SET_SCHEMA, ["parent_id", "child_id"]
        )
        self.lineages = KeyedTable(spark, paths.lineages, LINEAGE_SCHEMA, ["id"])
        self._expired = KeyedTable(
            spark,
            f"{paths.parent_changes}/expired",
            "child_id STRING, seq BIGINT",
            ["child_id"],
        )

    def publish(self, updates: DataFrame) -> None:
        """Derive all five relations from the full log and write new or changed rows.

        Every dataset uses the same batch id, which identifies the publication.
        """
        keyed_tables = (self.edges, self.parent_changes, self.child_sets, self.lineages)
        batch_id = max(
            dataset.next_batch_id()
            for dataset in (*keyed_tables, self.child_transitions)
        )

        def publish_changes() -> None:
            changes = materialize(parent_changes(updates))
            transitions = child_transitions(changes)
            run_concurrently(
                self._spark,
                lambda: self.parent_changes.sync(
                    get_latest_records(changes, ["child_id"], "seq"), batch_id
                ),
                lambda: self.child_transitions.sync(
                    self._unexpired(transitions), batch_id
                ),
                lambda: self.child_sets.sync(memberships(transitions, "seq"), batch_id),
            )

        run_concurrently(
            self._spark,
            publish_changes,
            lambda: self.edges.sync(get_current_edges(updates), batch_id),
            lambda: self.lineages.sync(build_lineages(updates), batch_id),
        )

    def retain(self, needed_from: int) -> list[ExpiredFolder]:
        log = self.child_transitions
        if expiring_batch_ids := list(log.newest_ids(log.mark_for(needed_from))):
            latest_expired = self._expired.newer(
                log.read(expiring_batch_ids).select("child_id", "seq"), "seq"
            )
            self._expired.upsert(self._expired.next_batch_id(), latest_expired)
        keyed_tables = (self.edges, self.parent_changes, self.child_sets, self.lineages)
        expired_metadata_folders = self._expired.retain(self._expired.next_batch_id())
        return expired_metadata_folders + apply_retention(
            self._spark, needed_from, log, *keyed_tables
        )

    def _unexpired(self, transitions: DataFrame) -> DataFrame:
        """Drop each child's transitions up to its last expired one to avoid republishing them."""
        if self._expired.is_unwritten():
            return transitions
        expired = self._expired.read().withColumnRenamed("seq", "expired_seq")
        return skew_join(
            transitions, expired, "child_id", "left_anti", where="seq <= expired_seq"
        )

    def by_node(self) -> DataFrame:
        """Join the stored datasets into one summary row per node."""
        transitions_by_parent = self.child_transitions.read().groupBy(
            expr("parent_id AS id")
        )
        nodes = self.lineages.read()
        for node_attributes in (
            self.edges.read().selectExpr("child_id AS id", "parent_id"),
            self.parent_changes.read().selectExpr("child_id AS id", "old_parent_id"),
            transitions_by_parent.agg(expr("count(*) AS transition_count")),
            set_sizes(self.child_sets.read()).withColumnRenamed("parent_id", "id"),
        ):
            nodes = nodes.join(node_attributes, "id", "left")
        return nodes.selectExpr(
            "id",
            "parent_id",
            "old_parent_id",
            "coalesce(transition_count, 0) AS transition_count",
            "coalesce(child_count, 0) AS child_count",
            "lineage",
        )


@cleans_up
def publish_relations(
    spark: SparkSession, log_path: str, output: str | RelationPaths
) -> DataFrame:
    """Publish the five relations derived from an edge log and return a summary per node.

    ``output`` is either a base directory or an explicit path for each relation.
    """
    relations = Relations(
        spark, RelationPaths.under(output) if isinstance(output, str) else output
    )
    relations.publish(get_accepted_updates(EDGE_LOG.read(spark, log_path)))
    return relations.by_node()
