"""Queries on the move requests submitted by editors."""

from pyspark.sql import DataFrame, SparkSession

from kinpath.operators import moves
from kinpath.operators.edges import get_current_nodes
from kinpath.operators.trees import extract_subtrees
from kinpath.sources.catalog import MOVE_REQUESTS
from kinpath.sources.edge_log import load_updates


def move_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each proposed move independently before it is sent."""
    nodes = get_current_nodes(load_updates(spark, data_dir))
    return moves.validate_moves(nodes, MOVE_REQUESTS.load(spark, data_dir))


def move_plan_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineages that would change if all proposed moves were applied together."""
    return moves.preview_moves(
        load_updates(spark, data_dir), MOVE_REQUESTS.load(spark, data_dir)
    )


def common_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest common ancestor of each request's child and parent, with both distances."""
    nodes = get_current_nodes(load_updates(spark, data_dir))
    return moves.find_common_ancestors(nodes, MOVE_REQUESTS.load(spark, data_dir))


def subtree_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full subtree of each node with a move request."""
    subtree_roots = MOVE_REQUESTS.load(spark, data_dir).selectExpr("child_id AS id")
    return extract_subtrees(
        get_current_nodes(load_updates(spark, data_dir)), subtree_roots
    )
