"""Batch jobs that repair and prevent cycles."""

from pyspark.sql import DataFrame, SparkSession

from kinpath.operators.cycles import get_cycle_cuts, build_repaired_lineages
from kinpath.operators.edges import get_current_edges, get_current_nodes
from kinpath.operators.joins import join_lookup_table
from kinpath.operators.refusals import find_refused_updates
from kinpath.sources.catalog import EDGE_LOG
from kinpath.sources.edge_log import get_accepted_updates
from kinpath.storage.scratch import cleans_up, materialize
from kinpath.storage.tables import VersionedTable


def repair_cycles(spark: SparkSession, log_path: str, output: str) -> DataFrame:
    """Write the updates that would break all cycles, and return the lineages they would restore."""
    updates = get_accepted_updates(EDGE_LOG.read(spark, log_path))
    nodes = materialize(get_current_nodes(updates))
    return build_repaired_lineages(
        nodes, VersionedTable(spark, output).replace(get_cycle_cuts(nodes, updates))
    )


@cleans_up
def replay_refusing_cycles(
    spark: SparkSession, log_path: str, output: str
) -> DataFrame:
    """Replay an edge log, refusing updates that would create a cycle.

    Writes the final ``edges`` and the ``refused`` updates, and returns the refused updates.
    """
    updates = get_accepted_updates(EDGE_LOG.read(spark, log_path))
    refused = VersionedTable(spark, f"{output}/refused").replace(
        find_refused_updates(updates)
    )
    accepted = join_lookup_table(updates, refused.select("seq"), "seq", "left_anti")
    VersionedTable(spark, f"{output}/edges").replace(get_current_edges(accepted))
    return refused
