"""Non-recursive queries on the update log: edges, parent changes and update activity."""

from pyspark.sql import DataFrame, SparkSession

from kinpath.jobs.relations import route_updates
from kinpath.operators import activity, edges, transitions
from kinpath.operators.similarity import find_similar_parents
from kinpath.sources.catalog import EDGE_LOG
from kinpath.sources.edge_log import load_updates
from kinpath.storage.scratch import materialize, new_scratch_path


def parent_or_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated valid updates, with null parents replaced by the root id."""
    return (
        load_updates(spark, data_dir)
        .selectExpr("seq", "child_id", "parent_id")
        .distinct()
    )


def self_parent_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each update with a branch: ``self`` for self-parent updates, otherwise ``other``."""
    self_updates, other_updates = route_updates(
        spark, EDGE_LOG.path_in(data_dir), new_scratch_path(spark, "branches")
    )
    return self_updates.selectExpr("*", "'self' AS branch").union(
        other_updates.selectExpr("*", "'other' AS branch")
    )


def current_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest parent of each child."""
    return edges.get_current_edges(load_updates(spark, data_dir))


def prior_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each update with the child's previous parent."""
    return transitions.get_prior_parents(load_updates(spark, data_dir))


def parent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that change a child's parent, with the old and new parent ids."""
    return transitions.parent_changes(load_updates(spark, data_dir))


def child_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each parent change into a removal from one child set and an addition to another."""
    return transitions.child_transitions(parent_changes(spark, data_dir))


def parent_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each child's parent history as an SCD Type 2 table, one row per validity interval."""
    return transitions.build_parent_intervals(load_updates(spark, data_dir))


def missing_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parents that are referenced but never declared, with current child counts."""
    return edges.find_missing_parents(load_updates(spark, data_dir))


def missing_parent_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The missing parents that are probably a mistyped id, each with the id that was meant."""
    nodes = materialize(edges.get_current_nodes(load_updates(spark, data_dir)))
    return edges.fuzzy_match_missing_parents(nodes)


def late_parent_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between each late-arriving parent's first reference and its declaration."""
    return activity.late_parent_waits(load_updates(spark, data_dir))


def flapping_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find children that flap between parents, causing unnecessary republishing."""
    return activity.flapping_children(load_updates(spark, data_dir))


def daily_update_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily updates by kind: new node, move, repeat, self-parent or rejected."""
    return activity.daily_profile(EDGE_LOG.load(spark, data_dir))


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, rejected and late-arriving rows in each batch."""
    return activity.delivery_health(EDGE_LOG.load(spark, data_dir))


def approx_hot_parents(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find parents estimated to account for at least ``min_share`` of all updates."""
    return activity.hot_parents(load_updates(spark, data_dir), min_share)


def approx_tenure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the time moved children spent under their previous parent."""
    return activity.tenure_quantiles(load_updates(spark, data_dir))


def approx_similar_parents(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, min_children: int = 3
) -> DataFrame:
    """Find parents with similar historical child sets, such as a category that got a new id."""
    return find_similar_parents(load_updates(spark, data_dir), threshold, min_children)
