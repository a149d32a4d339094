"""Incrementally compute one delivery of the lineage history from previously stored versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from kinpath.operators.incremental import (
    changed_lineages,
    find_affected_nodes,
    explode_ancestors,
    filter_null_lineages,
)
from kinpath.operators.joins import matching
from kinpath.operators.latest import aggregate_by
from kinpath.operators.lineage import with_status
from kinpath.storage.scratch import materialize


def build_delivery_versions(
    history: DataFrame, updates: DataFrame, batch_no: int
) -> DataFrame:
    """Return ``id, batch_no, lineage, status`` for the nodes that one delivery added or changed.

    Resolution starts from the lineages in ``history`` for earlier deliveries, and only recomputes
    the subtrees of moved nodes. Earlier ``updates`` are scanned once, to find the edges that this
    delivery may overwrite.
    """
    prior_versions = history.where(f"batch_no < {batch_no}").withColumn(
        "batch_id", col("batch_no")
    )
    batch = updates.where(f"batch_no = {batch_no}")
    unresolved = filter_null_lineages(prior_versions)
    candidate_ids = batch.select("child_id").union(unresolved.select("id"))
    edges = aggregate_by(
        matching(updates.where(f"batch_no <= {batch_no}"), candidate_ids, ["child_id"]),
        ["child_id"],
        parent_id="max_by(parent_id, seq)",
        old_parent_id=f"max_by(parent_id, seq) FILTER (WHERE batch_no < {batch_no})",
        seq="max(seq)",
    )
    edges = materialize(edges)
    moved = edges.where("NOT parent_id <=> old_parent_id")
    affected = find_affected_nodes(
        explode_ancestors(prior_versions), unresolved, moved, batch
    )
    affected = materialize(affected.distinct())
    changed = changed_lineages(
        affected, matching(prior_versions, affected, ["id"]), edges
    )
    return with_status(changed).withColumn("batch_no", lit(batch_no))


def with_next_batch_no(versions: DataFrame) -> DataFrame:
    """Recompute ``next_batch_no`` and set ``is_relinked`` on the rows where it changes.

    ``versions`` must contain every version of the nodes it includes.
    """
    next_batch_sql = "lead(batch_no) OVER (PARTITION BY id ORDER BY batch_no)"
    return versions.withColumns(
        {
            "is_relinked": expr(f"NOT next_batch_no <=> {next_batch_sql}"),
            "next_batch_no": expr(next_batch_sql),
        }
    )
