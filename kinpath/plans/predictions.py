"""Machine learning queries on the hierarchy."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from kinpath.jobs.predictions import score_move_risk, train_move_risk
from kinpath.models.orphan_parents import suggest_parents
from kinpath.operators.edges import get_current_nodes
from kinpath.sources.catalog import CATEGORY_DETAILS, EDGE_LOG
from kinpath.sources.edge_log import load_updates
from kinpath.storage.scratch import new_scratch_path

DEFAULT_CUTOFF = datetime(2025, 3, 26, tzinfo=timezone.utc)
DEFAULT_HORIZON = timedelta(days=5)


def move_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    horizon: timedelta = DEFAULT_HORIZON,
) -> DataFrame:
    """Score each child's move risk within ``horizon`` after ``cutoff``, with the actual outcome."""
    log_path = EDGE_LOG.path_in(data_dir)
    model_path = new_scratch_path(spark, "model")
    train_move_risk(spark, log_path, model_path, cutoff, horizon)
    return score_move_risk(spark, log_path, model_path, cutoff, horizon)


def orphan_parent_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely rooted parent category for each orphaned subtree."""
    nodes = get_current_nodes(load_updates(spark, data_dir))
    return suggest_parents(nodes, CATEGORY_DETAILS.load(spark, data_dir))
