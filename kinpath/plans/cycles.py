"""Queries that detect, diagnose, prevent and repair cycles."""

from pyspark.sql import DataFrame, SparkSession

from kinpath.jobs.cycles import repair_cycles, replay_refusing_cycles
from kinpath.operators import cycles
from kinpath.operators.edges import get_current_nodes
from kinpath.sources.catalog import EDGE_LOG
from kinpath.sources.edge_log import load_updates
from kinpath.storage.scratch import new_scratch_path


def cycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes in each cycle, with its length and the node whose move created it."""
    updates = load_updates(spark, data_dir)
    return cycles.report_cycles(get_current_nodes(updates), updates)


def cycle_fallout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nodes that have no lineage because they descend from a cycle, with the cycle's id."""
    return cycles.find_cycle_descendants(
        get_current_nodes(load_updates(spark, data_dir))
    )


def cycle_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each cycle by making its closing node a root, and return the restored lineages."""
    return repair_cycles(
        spark, EDGE_LOG.path_in(data_dir), new_scratch_path(spark, "cuts")
    )


def cycle_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every past or current cycle, with the updates that created and broke it."""
    return cycles.find_cycle_episodes(load_updates(spark, data_dir))


def cycle_refusing_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log and return the updates rejected because they would create a cycle."""
    return replay_refusing_cycles(
        spark, EDGE_LOG.path_in(data_dir), new_scratch_path(spark, "replay")
    )
