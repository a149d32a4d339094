"""Dimension tables that let reporting tools query the hierarchy without recursion."""

from pyspark.sql import DataFrame, SparkSession

from kinpath.operators.edges import get_current_nodes
from kinpath.operators.trees import build_ancestor_closure, flatten_to_level_columns
from kinpath.sources.catalog import EDGE_LOG
from kinpath.sources.edge_log import get_accepted_updates
from kinpath.storage.scratch import cleans_up
from kinpath.storage.tables import VersionedTable


@cleans_up
def write_bridge(spark: SparkSession, log_path: str, output: str) -> DataFrame:
    """Write a bridge table of node-ancestor pairs for single-join subtree filters and rollups."""
    nodes = get_current_nodes(get_accepted_updates(EDGE_LOG.read(spark, log_path)))
    return VersionedTable(spark, output).replace(build_ancestor_closure(nodes))


@cleans_up
def write_levels(
    spark: SparkSession, log_path: str, output: str, levels: int = 5
) -> DataFrame:
    """Write a flattened hierarchy with one row per node and a column per level, up to ``levels``."""
    nodes = get_current_nodes(get_accepted_updates(EDGE_LOG.read(spark, log_path)))
    return VersionedTable(spark, output).replace(
        flatten_to_level_columns(nodes, levels)
    )
