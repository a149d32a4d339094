"""Queries on the structure of the hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from kinpath.jobs.dimensions import write_bridge, write_levels
from kinpath.operators import components, trees
from kinpath.operators.edges import get_current_nodes
from kinpath.sources.catalog import EDGE_LOG
from kinpath.sources.edge_log import load_updates
from kinpath.storage.scratch import new_scratch_path


def ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table of all ancestor-descendant pairs and their distances."""
    return write_bridge(
        spark, EDGE_LOG.path_in(data_dir), new_scratch_path(spark, "bridge")
    )


def level_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the ragged hierarchy into a dimension table with one column per level."""
    return write_levels(
        spark, EDGE_LOG.path_in(data_dir), new_scratch_path(spark, "levels")
    )


def subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's subtree size, which is the number of lineages rewritten if it moves."""
    return trees.compute_subtree_sizes(get_current_nodes(load_updates(spark, data_dir)))


def tree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each tree so that the largest detached trees can be fixed first."""
    return trees.profile_trees(get_current_nodes(load_updates(spark, data_dir)))


def nested_set_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign nested set numbers depth-first within each tree, so each subtree is a single range."""
    return trees.build_nested_sets(get_current_nodes(load_updates(spark, data_dir)))


def linked_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components over all historical edges; each can be migrated independently."""
    return components.find_linked_groups(load_updates(spark, data_dir))
