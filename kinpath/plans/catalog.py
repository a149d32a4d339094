"""Queries that join the hierarchy with category details and page views."""

from pyspark.sql import DataFrame, SparkSession

from kinpath.operators import attributes, rollups
from kinpath.operators.edges import get_current_nodes
from kinpath.sources.catalog import CATEGORY_DETAILS, CATEGORY_VIEWS
from kinpath.sources.edge_log import load_updates


def breadcrumbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's path as a breadcrumb of display names."""
    nodes = get_current_nodes(load_updates(spark, data_dir))
    return attributes.build_breadcrumbs(nodes, CATEGORY_DETAILS.load(spark, data_dir))


def inherited_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's owner team, falling back to the nearest ancestor that has one."""
    nodes = get_current_nodes(load_updates(spark, data_dir))
    return attributes.inherited_owners(nodes, CATEGORY_DETAILS.load(spark, data_dir))


def visible_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer-facing hierarchy, with hidden categories removed from every path."""
    nodes = get_current_nodes(load_updates(spark, data_dir))
    return attributes.visible_hierarchy(nodes, CATEGORY_DETAILS.load(spark, data_dir))


def view_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views and dwell time over each category and its descendants."""
    nodes = get_current_nodes(load_updates(spark, data_dir))
    return rollups.roll_up_views(nodes, CATEGORY_VIEWS.load(spark, data_dir))


def most_viewed_descendants(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top ``count`` descendants of each category by views."""
    nodes = get_current_nodes(load_updates(spark, data_dir))
    return rollups.rank_descendants_by_views(
        nodes, CATEGORY_VIEWS.load(spark, data_dir), count
    )


def approx_subtree_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct visitor count of each subtree."""
    nodes = get_current_nodes(load_updates(spark, data_dir))
    return rollups.estimate_visitors(nodes, CATEGORY_VIEWS.load(spark, data_dir))
