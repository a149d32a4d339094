"""Queries on the child and lineage feeds published by another site."""

from pyspark.sql import DataFrame, SparkSession

from kinpath.jobs.feeds import dump_all, dump_latest, validate_parents, repair_feed
from kinpath.operators import child_sets as sets
from kinpath.operators import feed, lag, propagation
from kinpath.sources.catalog import CHILD_FEED, LINEAGE_FEED
from kinpath.storage.scratch import new_scratch_path


def _load_published_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.get_published_lineages(LINEAGE_FEED.load(spark, data_dir))


def child_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per parent and direct child, plus one row per parent with no children left."""
    return sets.child_sets(CHILD_FEED.load(spark, data_dir))


def child_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parent's child count after every addition or removal that changed it."""
    return sets.child_count_history(CHILD_FEED.load(spark, data_dir))


def children_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each parent's children with its published lineage for propagation."""
    child_feed = CHILD_FEED.load(spark, data_dir)
    return propagation.join_children_with_lineage(
        child_feed, _load_published_lineages(spark, data_dir)
    )


def cycle_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which parents can propagate their lineage, blocking any that are their own ancestor."""
    feed_paths = CHILD_FEED.path_in(data_dir), LINEAGE_FEED.path_in(data_dir)
    return validate_parents(spark, *feed_paths, new_scratch_path(spark, "warnings"))


def lineage_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate published lineages one level down and flag the children whose lineage changes."""
    return propagation.propagate_lineages(
        CHILD_FEED.load(spark, data_dir), _load_published_lineages(spark, data_dir)
    )


def lineage_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the latest published lineage of each node."""
    return dump_latest(
        spark, LINEAGE_FEED.path_in(data_dir), new_scratch_path(spark, "dump")
    )


def lineage_dump_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump every retained lineage version."""
    return dump_all(
        spark, LINEAGE_FEED.path_in(data_dir), new_scratch_path(spark, "dump")
    )


def lineage_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lineage change with its previous version, dropping consecutive duplicates."""
    return feed.get_feed_changes(LINEAGE_FEED.load(spark, data_dir))


def lineage_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit published lineages for partially propagated subtree moves, cycles and gaps."""
    return feed.audit_lineages(LINEAGE_FEED.load(spark, data_dir))


def lineage_feed_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corrections for the published lineages without using the source update log."""
    return repair_feed(
        spark, LINEAGE_FEED.path_in(data_dir), new_scratch_path(spark, "repair")
    )


def lineage_propagation_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a node lagged its parent, so consumers saw a partially moved subtree."""
    return lag.find_lag_periods(LINEAGE_FEED.load(spark, data_dir))


def membership_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find children on which the feeds disagree, such as those duplicated by concurrent moves."""
    return feed.audit_memberships(
        CHILD_FEED.load(spark, data_dir), _load_published_lineages(spark, data_dir)
    )
