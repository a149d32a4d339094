"""Validate a log of ``child_id``, ``parent_id`` rows."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from kinpath.functions.ids import is_valid_edge, parent_or_root, reject_reason
from kinpath.sources.catalog import EDGE_LOG
from kinpath.sources.text_records import FAULT_COLUMN

NullParentPolicy = Literal["root", "ignore"]


def get_accepted_updates(
    log: DataFrame, null_parent: NullParentPolicy = "root"
) -> DataFrame:
    """Return valid updates. ``null_parent`` maps null parents to the root or drops those rows."""
    return apply_null_parent_policy(log.where(is_valid_edge()), null_parent)


def apply_null_parent_policy(df: DataFrame, null_parent: NullParentPolicy) -> DataFrame:
    if null_parent == "ignore":
        return df.where("parent_id IS NOT NULL")
    if null_parent == "root":
        return df.withColumn("parent_id", parent_or_root())
    raise ValueError(f"null_parent must be 'root' or 'ignore', not {null_parent!r}")


def get_rejected_updates(log: DataFrame) -> DataFrame:
    """Return rows with a null child or a misused reserved id, with the rejection ``reason``.

    Malformed CSV or JSON lines also have a null child, and use their parse error as the reason.
    """
    reason = (
        coalesce(FAULT_COLUMN, reject_reason())
        if FAULT_COLUMN in log.columns
        else reject_reason()
    )
    return log.where(~is_valid_edge()).withColumn("reason", reason)


def load_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edge log from ``data_dir`` and return its accepted updates."""
    return get_accepted_updates(EDGE_LOG.load(spark, data_dir))


def get_latest_batch_no(log: DataFrame) -> int:
    """Return the highest ``batch_no``, including rejected rows, or 0 if the log is empty."""
    return log.selectExpr("coalesce(max(batch_no), 0)").first()[0]
