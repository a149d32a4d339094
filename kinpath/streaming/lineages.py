"""Streaming jobs that derive edges, changes and lineages from updates."""

from abc import abstractmethod
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinpath.operators.cycles import find_new_cycles
from kinpath.parallel import run_concurrently
from kinpath.sources import kafka
from kinpath.sources.catalog import DELIVERED_RECORDS, EDGE_LOG, SOURCE_RECORDS
from kinpath.sources.edge_log import get_accepted_updates, get_rejected_updates
from kinpath.sources.records import (
    REJECTED_RECORDS_SCHEMA,
    records_to_updates,
    get_rejected_records,
)
from kinpath.state.child_sets import ChildSetStore
from kinpath.state.edges import EdgeTable, source_log
from kinpath.state.lineages import LineageBatch, LineageStore
from kinpath.state.transitions import TransitionStore
from kinpath.storage.tables import BATCH_ID, BatchLog
from kinpath.streaming.base import DeliveryJob, Source, UpdateJob
from kinpath.streaming.sinks import SOURCE_TOPIC, Topics, TopicSink

_WARNING_SCHEMA = "closing_id STRING, closing_offset BIGINT, members ARRAY<STRING>, affected_count BIGINT"


class RecordJob(UpdateJob):
    """Base job for raw keyed records. Invalid records are quarantined in ``rejected``."""

    reads = SOURCE_RECORDS

    def __init__(
        self, spark: SparkSession, source: Source, output: str, **options: Any
    ) -> None:
        super().__init__(spark, source, output, **options)
        self.rejected = BatchLog(spark, f"{output}/rejected", REJECTED_RECORDS_SCHEMA)

    @abstractmethod
    def apply(self, batch_id: int, updates: DataFrame) -> None:
        """Apply the accepted records of one micro-batch."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.apply(batch_id, records_to_updates(batch, self.null_parent)),
            lambda: self.rejected.append(batch_id, get_rejected_records(batch)),
        )


class EdgeMirror(RecordJob):
    """Mirrors the records into ``edges``, which always holds each child's latest parent."""

    def __init__(
        self, spark: SparkSession, source: Source, output: str, **options: Any
    ) -> None:
        super().__init__(spark, source, output, **options)
        self.edges = EdgeTable(spark, f"{output}/edges")

    def apply(self, batch_id: int, updates: DataFrame) -> None:
        self.edges.merge(batch_id, updates)


class LineageService(RecordJob):
    """Keeps edges, parent changes, child transitions, child sets and lineages current.

    With a ``sink``, each batch's changes to the last four are also sent to ``topics``. A cycle
    stops nothing and undoes no edge, but costs nodes their lineage, so ``warnings`` gets a row for
    each one that stands at the end of a batch in which a member changed its parent. With
    ``log_source``, the accepted updates are kept in ``source``, so that they can be replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        *,
        sink: TopicSink | None = None,
        topics: Topics = Topics(),
        warn_of_cycles: bool = True,
        log_source: bool = False,
        **options: Any,
    ) -> None:
        super().__init__(spark, source, output, **options)
        self._sink = sink
        self._topics = topics
        self._warns = warn_of_cycles
        self._logs_source = log_source
        self.source = source_log(spark, output)
        self.store = LineageStore(spark, output)
        self.transitions = TransitionStore(spark, output)
        self.child_sets = ChildSetStore(spark, output)
        self.warnings = BatchLog(spark, f"{output}/cycle_warnings", _WARNING_SCHEMA)

    def apply(self, batch_id: int, updates: DataFrame) -> None:
        def update_lineages() -> None:
            batch = self.store.apply(batch_id, updates)
            if self._warns and not self.warnings.has(batch_id):
                self._warn(batch_id, batch, updates)

        def update_child_sets() -> DataFrame:
            merge = (
                self.child_sets.apply_and_list if self._sink else self.child_sets.apply
            )
            return merge(batch_id, self.transitions.apply(batch_id, updates), "seq")

        def log_source() -> None:
            if self._logs_source:
                self.source.append(
                    batch_id, updates[self.source.schema.names].distinct()
                )

        _, sets, _ = run_concurrently(
            self.spark, update_lineages, update_child_sets, log_source
        )
        if self._sink:
            self._sink.send(batch_id, self._messages(batch_id, sets))

    def records(self) -> DataFrame:
        """Return ``topic, id, batch_id, seq, lineage`` for every record retained in the logs."""
        topics = self._topics
        transitions = self.transitions
        logs = [
            (SOURCE_TOPIC, self.source.read(), "child_id AS id", "seq"),
            (
                topics.parent_changes,
                transitions.parent_changes.read(),
                "child_id AS id",
                "seq",
            ),
            (
                topics.transitions,
                transitions.child_transitions.read(),
                "parent_id AS id",
                "seq",
            ),
            (topics.child_sets, self.child_sets.sizes.log(), "parent_id AS id"),
            (topics.lineages, self.store.lineages.log(), "id", "lineage"),
        ]
        tagged = (
            log.selectExpr(BATCH_ID, *columns).withColumn("topic", lit(topic))
            for topic, log, *columns in logs
        )
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged
        )
        return combined.select("topic", "id", BATCH_ID, "seq", "lineage")

    def _warn(self, batch_id: int, batch: LineageBatch, updates: DataFrame) -> None:
        candidates = batch.cycle_suspects()
        if candidates is not None:
            cycles = find_new_cycles(candidates, batch.old_edges, updates)
            self.warnings.append(
                batch_id, cycles.withColumnRenamed("seq", "closing_offset")
            )

    def _messages(self, batch_id: int, set_parts: DataFrame) -> DataFrame:
        """Build the ``topic, key, value`` messages for all changes in a batch."""
        by_topic = [
            kafka.lineages_to_topic(self.store.lineages.changes.batch(batch_id)),
            kafka.parent_changes_to_topic(
                self.transitions.parent_changes.batch(batch_id)
            ),
            kafka.child_transitions_to_topic(
                self.transitions.child_transitions.batch(batch_id)
            ),
            kafka.child_sets_to_topic(set_parts),
        ]
        tagged = (
            df.withColumn("topic", lit(topic))
            for topic, df in zip(self._topics, by_topic)
        )
        return reduce(DataFrame.union, tagged)


class DeliveredLineageService(DeliveryJob, LineageService):
    """A lineage service that processes each delivery of records as one batch."""

    reads = DELIVERED_RECORDS
    position = "record_offset"


class LineagePublisher(DeliveryJob):
    """Publishes the lineages changed by each delivery once they are fully resolved."""

    def __init__(
        self, spark: SparkSession, source: Source, output: str, **options: Any
    ) -> None:
        super().__init__(spark, source, output, **options)
        self.store = LineageStore(spark, output)
        self.rejected = BatchLog(
            spark, f"{output}/rejected", f"{EDGE_LOG.schema}, reason STRING"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.store.apply(
                batch_id, get_accepted_updates(batch, self.null_parent)
            ),
            lambda: self.rejected.append(batch_id, get_rejected_updates(batch)),
        )

    def published(self) -> DataFrame:
        """Return ``batch_no, id, lineage, status`` for every published change still retained."""
        log = self.store.lineages.log()
        return log.selectExpr("int(batch_id) AS batch_no", "id", "lineage", "status")
