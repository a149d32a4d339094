"""A streaming job that tracks each child's latest parent in Spark's state store.

The state belongs to a streaming aggregation over two inputs. The first is the job's own log of
staged updates, which writes to the state. The second is the child ids of the incoming rows, which
leave the state unchanged but make Spark emit the stored values for those keys. Each micro-batch
therefore gets its input rows plus the latest parents of only those children, via point lookups.

Partial aggregation runs before the shuffle, so a hot key reaches the store as one row per task.
The input rows bypass the aggregation and are ordered by an operator that splits hot keys.
"""

import json
from functools import partial, reduce
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import DataStreamWriter

from kinpath.operators.edges import get_current_edges, split_self_parents
from kinpath.operators.joins import prefilter_by_keys
from kinpath.operators.latest import aggregate_by
from kinpath.parallel import run_concurrently
from kinpath.sources.edge_log import get_accepted_updates
from kinpath.sources.text_records import FAULT_COLUMN
from kinpath.state.transitions import TransitionLogs
from kinpath.storage.retention import ReaderOffsets, ExpiredFolder
from kinpath.storage.scratch import (
    SNAPPY_OPTIONS,
    observe_metrics,
    new_scratch_path,
    scratch_scope,
)
from kinpath.storage.tables import BatchLog
from kinpath.streaming.base import DeliveryJob, Source

_EDGE = ("child_id", "parent_id", "seq")


class StagedUpdateLog(BatchLog):
    """Stages each child's latest update per delivery for the state store.

    The state store is the only reader. Retention keeps any batch it has not yet committed.
    """

    def __init__(self, spark: SparkSession, store_path: str) -> None:
        schema = "child_id STRING, parent_id STRING, seq BIGINT, taken_in BIGINT"
        super().__init__(spark, f"{store_path}/taken", schema)
        self._readers = ReaderOffsets(spark, f"{store_path}/taken")
        self._unstored_from = self._readers.position("next-batch")

    def note_stored(self, first_delivery: int, last_delivery: int) -> None:
        """Record the deliveries the current micro-batch stores, which a retry would store again."""
        self._readers.advance("retry", first_delivery)
        self._readers.advance("next-batch", last_delivery + 1)
        self._unstored_from = last_delivery + 1

    def unstored(self, before: int) -> DataFrame:
        """Return rows not yet in the state store, e.g. when several deliveries arrive together."""
        return self.read(
            takewhile(lambda n: n >= self._unstored_from, self.newest_ids(before))
        )

    def retain(self, needed_from: int) -> list[ExpiredFolder]:
        cutoff = min(needed_from, self._readers.position("retry"))
        return super().retain(cutoff) + self._readers.outdated_notes()


class ParentChangeTracker(DeliveryJob):
    """Logs each parent change and the corresponding child removal and addition."""

    def __init__(
        self, spark: SparkSession, source: Source, output: str, **options: Any
    ) -> None:
        super().__init__(spark, source, output, **options)
        self.transitions = TransitionLogs(spark, output)
        self._taken = StagedUpdateLog(spark, output)
        # Edges read from the state store for the children in the current micro-batch.
        self._recalled: DataFrame | None = None
        self._arrived: list[int] = []

    def process(self, batch: DataFrame, batch_id: int) -> None:
        _, updates = split_self_parents(get_accepted_updates(batch, self.null_parent))
        pending = prefilter_by_keys(
            self._taken.unstored(batch_id), updates, ["child_id"]
        ).select(*_EDGE)
        latest_edges = get_current_edges(updates).withColumn("taken_in", lit(batch_id))
        run_concurrently(
            self.spark,
            lambda: self.transitions.extend(
                batch_id, self._recalled.union(pending), updates
            ),
            lambda: self._taken.append(batch_id, latest_edges),
        )

    def _writer(self) -> DataStreamWriter:
        staged = self._taken.follow()
        lookup_keys = self._stream.select("child_id")
        state = aggregate_by(
            staged.unionByName(lookup_keys, allowMissingColumns=True),
            ["child_id"],
            parent_id="max_by(parent_id, seq)",
            seq="max(seq)",
        )
        streams = [
            self._stream.select(struct("*").alias("row")),
            state.where("seq IS NOT NULL").select(struct(*_EDGE).alias("edge")),
            staged.select("taken_in"),
        ]
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), streams
        )
        return combined.writeStream.outputMode("update").foreachBatch(
            self._on_mixed_batch
        )

    def _deliveries_in(self, batch: DataFrame) -> list[int]:
        return self._arrived

    def _on_mixed_batch(self, combined: DataFrame, batch_id: int) -> None:
        is_valid = (
            f"row.{FAULT_COLUMN} IS NULL"
            if FAULT_COLUMN in self._stream.columns
            else "true"
        )
        observed, observation = observe_metrics(
            combined,
            first="min(taken_in)",
            last="max(taken_in)",
            rows="count(row)",
            arrived=f"to_json(collect_set(IF({is_valid}, row.batch_no, NULL)))",
        )
        with scratch_scope(self.spark):
            # Materialize the micro-batch. Otherwise every action would recompute the aggregation,
            # in a session with adaptive query execution disabled.
            df = observed.where("taken_in IS NULL")
            path = new_scratch_path(self.spark, "batch")
            df.write.options(**SNAPPY_OPTIONS).parquet(path)
            materialized = self.spark.read.schema(df.schema).parquet(path)
            metrics = observation.get
            if metrics["first"] is not None:
                self._taken.note_stored(metrics["first"], metrics["last"])
            if metrics["rows"]:
                self._arrived = json.loads(metrics["arrived"])
                self._recalled = materialized.where("edge IS NOT NULL").select("edge.*")
                self._on_batch(
                    materialized.where("row IS NOT NULL").select("row.*"), batch_id
                )
