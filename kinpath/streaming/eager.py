"""Level-by-level lineage publishing, for consumers that prefer low latency to consistent results."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from kinpath.functions.ids import ROOT, UNDEFINED, effective_parent_id
from kinpath.functions.lineages import lineage_segment
from kinpath.operators.hot_keys import estimate_size_bytes
from kinpath.operators.joins import BROADCAST_ROW_OVERHEAD, skew_join, join_lookup_table
from kinpath.operators.lineage import with_status
from kinpath.settings import SMALL_TABLE_BYTES
from kinpath.state.edges import EdgeTable, filter_changed_edges
from kinpath.state.keyed import KeyedTable
from kinpath.storage.retention import ExpiredFolder, apply_retention
from kinpath.storage.scratch import materialize, materialize_with_metrics
from kinpath.streaming.base import Source
from kinpath.streaming.lineages import RecordJob

# Wave w of micro-batch b is batch b * WAVES_PER_BATCH + w of the lineage table.
WAVES_PER_BATCH = 10**9

# Look up edges by key once the stored edges are this many times the size of the batch's changes.
_LOOKUP_THRESHOLD = 64

_WAVE_SCHEMA = (
    "id STRING, lineage ARRAY<STRING>, status STRING, cause STRING, blocked_id STRING"
)
_CHILDREN_SCHEMA = "parent_id STRING, id STRING, is_member BOOLEAN"

# Estimated in-memory size of a parent row. Lineages compress well, so file size is a poor proxy.
_BROADCAST_BYTES_EXPR = f"""octet_length(concat_ws('', id, blocked_id, lineage))
    + {BROADCAST_ROW_OVERHEAD} * (1 + coalesce(size(lineage), 0))"""

ChildLookup = Callable[[DataFrame], DataFrame]
"""Maps a table of ``parent_id`` to ``id, parent_id`` of their children, possibly with extra rows."""


class EagerLineagePublisher(RecordJob):
    """Appends each level (wave) of a change to ``lineages`` as soon as it is computed.

    The first wave of a micro-batch contains the nodes it ``placed`` and re-emits every ``sibling``
    in a child set it changed. Each later wave contains the children of the previous one, with their
    ``inherited`` lineages. Readers may therefore see a partially moved subtree and intermediate
    versions that a later wave corrects, but every lineage is consistent after the last wave.

    A change that enters a cycle propagates until a node appears in its own lineage. From that node,
    the ``blocked_id``, null lineages are published until propagation reaches it again.
    """

    def __init__(
        self, spark: SparkSession, source: Source, output: str, **options: Any
    ) -> None:
        super().__init__(spark, source, output, **options)
        self.edges = EdgeTable(spark, f"{output}/edges")
        self.lineages = KeyedTable(spark, f"{output}/lineages", _WAVE_SCHEMA, ["id"])
        # Secondary index of the edges by parent, so a wave reads only the edges of its own nodes.
        self._by_parent = KeyedTable(
            spark, f"{output}/children", _CHILDREN_SCHEMA, ["parent_id", "id"]
        )

    def apply(self, batch_id: int, updates: DataFrame) -> None:
        changed_edges = filter_changed_edges(
            self.edges.merge(batch_id, updates)
        ).withColumnRenamed("child_id", "id")
        get_children = self._children_after(batch_id, changed_edges)
        first_wave_id = batch_id * WAVES_PER_BATCH
        next_wave_id = self._cascade(
            first_wave_id,
            self._first_wave(first_wave_id, updates, changed_edges, get_children),
            get_children,
        )

        # A cycle of new nodes has no ancestor with a published lineage, so no wave has visited it.
        visited_nodes = self.lineages.changes.read(range(first_wave_id, next_wave_id))
        unvisited_nodes = materialize(
            changed_edges.select("id").join(visited_nodes, "id", "left_anti")
        )
        null_lineages = unvisited_nodes.selectExpr(
            "id",
            "CAST(NULL AS ARRAY<STRING>) AS lineage",
            "'placed' AS cause",
            "id AS blocked_id",
        )

        def get_remaining_children(parents: DataFrame) -> DataFrame:
            return join_lookup_table(
                get_children(parents), unvisited_nodes, "id", "left_anti"
            )

        self._cascade(next_wave_id, null_lineages, get_remaining_children)
        self.lineages.compact_if_due()

    def published(self) -> DataFrame:
        """Return every retained version with its ``batch_id``, ``wave`` and ``is_final`` flag."""
        return self.lineages.log().selectExpr(
            f"batch_id DIV {WAVES_PER_BATCH} AS batch_id",
            f"batch_id % {WAVES_PER_BATCH} AS wave",
            "id",
            "lineage",
            "status",
            "cause",
            "batch_id = max(batch_id) OVER (PARTITION BY id) AS is_final",
        )

    def retain(self, needed_from: int) -> list[ExpiredFolder]:
        """Expire earlier micro-batches, keeping each node's last version and the latest batch's waves."""
        latest_batch_id = next(self.lineages.changes.newest_ids(), 0) // WAVES_PER_BATCH
        expired_folders = self.lineages.retain(
            min(needed_from, latest_batch_id) * WAVES_PER_BATCH
        )
        return expired_folders + apply_retention(
            self.spark, needed_from, self.edges, self._by_parent
        )

    def _children_after(self, batch_id: int, changed_edges: DataFrame) -> ChildLookup:
        unpivot_expr = (
            "stack(2, old_parent_id, false, parent_id, true) AS (parent_id, is_member)"
        )
        membership_changes = changed_edges.selectExpr("id", unpivot_expr).where(
            f"parent_id NOT IN ('{ROOT}', id)"
        )
        upserted_edges = self._by_parent.upsert(batch_id, membership_changes)
        stored_edges = self._by_parent.versions(batch_id + 1)
        if estimate_size_bytes(stored_edges) < _LOOKUP_THRESHOLD * estimate_size_bytes(
            upserted_edges
        ):
            # Materialize once, as each wave would otherwise read most buckets and re-merge the layers.
            current_edges = self._by_parent.read(batch_id + 1).where("is_member")
            all_children = materialize(current_edges.select("id", "parent_id"))
            return lambda parents: all_children
        lookup_edges = self._by_parent.finder(batch_id + 1)
        return (
            lambda parents: lookup_edges(parents)
            .where("is_member")
            .select("id", "parent_id")
        )

    def _first_wave(
        self,
        wave_id: int,
        updates: DataFrame,
        changed_edges: DataFrame,
        get_children: ChildLookup,
    ) -> DataFrame:
        referenced_parents = (
            updates.where(f"parent_id != '{ROOT}'")
            .selectExpr("parent_id AS id")
            .distinct()
        )
        placeholders = (
            referenced_parents.join(
                self.lineages.lookup(referenced_parents, before=wave_id),
                "id",
                "left_anti",
            )
            .join(changed_edges, "id", "left_anti")
            .selectExpr("id", f"array('{UNDEFINED}') AS lineage")
        )
        top_level_nodes = changed_edges.where(effective_parent_id().isNull()).select(
            "id", lineage_segment().alias("lineage")
        )
        seed_nodes = top_level_nodes.unionByName(placeholders).withColumn(
            "cause", lit("placed")
        )

        affected_parents = changed_edges.selectExpr(
            "explode(array(parent_id, old_parent_id)) AS id"
        ).distinct()
        parent_lineages = self.lineages.lookup(affected_parents, before=wave_id)
        parent_lineages, metrics = materialize_with_metrics(
            parent_lineages.selectExpr("id", "lineage", "string(NULL) AS blocked_id"),
            bytes=f"coalesce(sum({_BROADCAST_BYTES_EXPR}), 0)",
        )
        child_lineages = (
            _propagate_to_children(parent_lineages, metrics["bytes"], get_children)
            .join(changed_edges.selectExpr("id", "'placed' AS cause"), "id", "left")
            .fillna({"cause": "sibling"})
        )
        return child_lineages.unionByName(seed_nodes, allowMissingColumns=True)

    def _cascade(self, wave_id: int, wave: DataFrame, get_children: ChildLookup) -> int:
        """Publish a wave and propagate it to all descendants; return the next unused wave id."""
        propagation_filter = "cause != 'sibling'"
        while True:
            metrics = self.lineages.changes.append_measured(
                wave_id,
                with_status(wave),
                bytes=f"sum(IF({propagation_filter}, {_BROADCAST_BYTES_EXPR}, 0))",
            )
            if not metrics["bytes"]:
                return wave_id + 1
            parent_lineages = self.lineages.changes.batch(wave_id).where(
                propagation_filter
            )
            child_lineages = _propagate_to_children(
                parent_lineages, metrics["bytes"], get_children
            )
            wave_id = wave_id + 1
            wave = child_lineages.withColumn("cause", lit("inherited"))


def _propagate_to_children(
    parents: DataFrame, broadcast_bytes: int, get_children: ChildLookup
) -> DataFrame:
    """Return ``id, lineage, blocked_id`` for the children of the materialized ``parents`` table."""
    inherited_lineages = parents.selectExpr(
        "id AS parent_id", "array_append(lineage, id) AS offer", "blocked_id"
    )
    children = get_children(inherited_lineages.select("parent_id"))
    if broadcast_bytes <= SMALL_TABLE_BYTES.get(parents.sparkSession):
        joined_df = children.join(broadcast(inherited_lineages), "parent_id")
    else:
        # Hint a sort-merge join, or Spark would choose the join strategy based on file size.
        joined_df = skew_join(children, inherited_lineages.hint("merge"), "parent_id")
    is_blocked = "offer IS NULL OR array_contains(offer, id)"
    return joined_df.where("NOT id <=> blocked_id").selectExpr(
        "id",
        f"IF({is_blocked}, NULL, offer) AS lineage",
        f"IF({is_blocked}, coalesce(blocked_id, id), NULL) AS blocked_id",
    )
