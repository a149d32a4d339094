"""Batch jobs that train, save and apply the move risk model."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from kinpath.models import move_risk
from kinpath.sources.catalog import EDGE_LOG
from kinpath.sources.edge_log import get_accepted_updates


def train_move_risk(
    spark: SparkSession,
    log_path: str,
    model_path: str,
    cutoff: datetime,
    horizon: timedelta,
) -> None:
    """Train on the updates sent before ``cutoff`` and save the model to a new path."""
    updates = get_accepted_updates(EDGE_LOG.read(spark, log_path))
    move_risk.train(updates, cutoff, horizon).save(spark, model_path)


def score_move_risk(
    spark: SparkSession,
    log_path: str,
    model_path: str,
    cutoff: datetime,
    horizon: timedelta,
) -> DataFrame:
    """Score every child known at ``cutoff`` with a saved model."""
    updates = get_accepted_updates(EDGE_LOG.read(spark, log_path))
    return move_risk.score(
        move_risk.RiskModel.load(spark, model_path), updates, cutoff, horizon
    )
