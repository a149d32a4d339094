"""Point-in-time and change history queries on the hierarchy."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kinpath.functions.lineages import lineage_status
from kinpath.functions.times import sent_before
from kinpath.jobs.lineages import backfill_history
from kinpath.operators import timeline
from kinpath.operators.activity import republish_costs
from kinpath.operators.lineage import build_lineages
from kinpath.operators.trees import count_descendant_changes
from kinpath.sources.catalog import CATEGORY_VIEWS, EDGE_LOG
from kinpath.sources.edge_log import (
    get_accepted_updates,
    load_updates,
    get_latest_batch_no,
)
from kinpath.storage.scratch import materialize, new_scratch_path

DEFAULT_INSTANT = datetime(2025, 3, 16, tzinfo=timezone.utc)
DEFAULT_DIFF_FROM = datetime(2025, 3, 11, tzinfo=timezone.utc)
DEFAULT_DIFF_TO = datetime(2025, 3, 21, tzinfo=timezone.utc)


def lineage_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = DEFAULT_INSTANT
) -> DataFrame:
    """Build all lineages from the updates sent before ``instant``."""
    return build_lineages(load_updates(spark, data_dir).where(sent_before(instant)))


def lineage_diff(
    spark: SparkSession,
    data_dir: str,
    old: datetime = DEFAULT_DIFF_FROM,
    new: datetime = DEFAULT_DIFF_TO,
) -> DataFrame:
    """Return nodes that were added, moved or inherited a lineage change between two timestamps."""
    updates = load_updates(spark, data_dir).where(sent_before(new))
    return timeline.compare_states(updates, sent_before(old)).selectExpr(
        "id",
        "CASE WHEN is_new THEN 'new' WHEN has_moved THEN 'moved' ELSE 'inherited' END AS cause",
        "old_lineage",
        "new_lineage",
    )


def lineage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill lineage history from the edge log, with a row per node and batch that changed it."""
    return backfill_history(
        spark, EDGE_LOG.path_in(data_dir), new_scratch_path(spark, "history")
    )


def lineage_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each node's lineage, with the update that caused it."""
    return timeline.build_lineage_versions(load_updates(spark, data_dir))


def republish_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lineage versions caused by each child's updates to find sources of consumer load."""
    return republish_costs(lineage_versions(spark, data_dir))


def subtree_gains_and_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subtrees whose membership changed in the latest batch, leaving their totals stale."""
    edge_log = EDGE_LOG.load(spark, data_dir)
    is_earlier_batch = col("batch_no") < get_latest_batch_no(edge_log)
    return count_descendant_changes(
        timeline.compare_states(get_accepted_updates(edge_log), is_earlier_batch)
    )


def views_with_past_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join views to category lineages as of view time, so later moves do not change reports."""
    views = CATEGORY_VIEWS.load(spark, data_dir).selectExpr(
        "view_id", "category_id", "unix_micros(viewed_at) AS viewed_micros"
    )
    views_with_lineage = timeline.with_lineage_at(
        materialize(views.distinct()),
        "category_id",
        "viewed_micros",
        load_updates(spark, data_dir),
        "unix_micros(sent_at)",
    )
    status = when(col("is_node"), lineage_status()).otherwise("unknown")
    return views_with_lineage.select(
        "view_id", "category_id", "lineage", status.alias("status")
    )
