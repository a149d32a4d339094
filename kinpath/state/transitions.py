"""Stored logs of parent changes and of the child transitions that they amount to."""

from pyspark.sql import DataFrame, SparkSession

from kinpath.operators.edges import split_self_parents
from kinpath.operators.transitions import (
    child_transitions,
    get_incremental_parent_changes,
)
from kinpath.parallel import run_concurrently
from kinpath.state.compacted import CompactedLog
from kinpath.state.edges import EdgeTable
from kinpath.storage.retention import ExpiredFolder, apply_retention
from kinpath.storage.tables import BatchLog

PARENT_CHANGE_SCHEMA = (
    "seq BIGINT, child_id STRING, old_parent_id STRING, new_parent_id STRING"
)
CHILD_TRANSITION_SCHEMA = (
    "seq BIGINT, parent_id STRING, child_id STRING, is_add BOOLEAN"
)


class TransitionLogs:
    """Two append-only logs. Retention keeps each child's latest change but no old transitions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.parent_changes = CompactedLog(
            spark, f"{path}/parent_changes", PARENT_CHANGE_SCHEMA, "child_id"
        )
        self.child_transitions = BatchLog(
            spark, f"{path}/child_transitions", CHILD_TRANSITION_SCHEMA
        )

    def extend(
        self, batch_id: int, existing_df: DataFrame, updates_df: DataFrame
    ) -> None:
        """Log a batch's changes. ``existing_df`` must include each child's last applied update."""
        self.parent_changes.append(
            batch_id, get_incremental_parent_changes(existing_df, updates_df)
        )
        changes_df = self.parent_changes.batch(batch_id)
        self.child_transitions.append(batch_id, child_transitions(changes_df))

    def retain(self, needed_from: int) -> list[ExpiredFolder]:
        return apply_retention(
            self._spark, needed_from, self.parent_changes, self.child_transitions
        )


class TransitionStore(TransitionLogs):
    """Transition logs plus each child's last applied update, used to extend them incrementally."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._last_taken = EdgeTable(spark, f"{path}/last_taken")

    def apply(self, batch_id: int, updates_df: DataFrame) -> DataFrame:
        """Log the changes in a batch, skipping late updates, and return its child transitions."""
        _, valid_df = split_self_parents(updates_df)
        existing_df = self._last_taken.fetch(valid_df, batch_id)
        run_concurrently(
            self._spark,
            lambda: self.extend(batch_id, existing_df, valid_df),
            lambda: self._last_taken.merge(batch_id, valid_df, existing_df),
        )
        return self.child_transitions.batch(batch_id)

    def retain(self, needed_from: int) -> list[ExpiredFolder]:
        return apply_retention(self._spark, needed_from, super(), self._last_taken)
