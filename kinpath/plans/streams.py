"""Queries that replay full tables through the streaming jobs and return their stored output.

Each job is stopped after every batch and resumes from its checkpoint for the next one.
"""

from collections.abc import Callable
from functools import partial, reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kinpath.jobs.retention import retain_store
from kinpath.operators.edges import get_current_nodes
from kinpath.operators.lineage import with_ancestors
from kinpath.sources import kafka
from kinpath.sources.catalog import (
    CATEGORY_VIEWS,
    CHILD_FEED,
    EDGE_LOG,
    LINEAGE_FEED,
    PAIR_LINES,
    SOURCE_ARRIVALS,
    SOURCE_RECORDS,
    InputTable,
)
from kinpath.sources.edge_log import load_updates
from kinpath.sources.records import edge_log_to_records, with_batch_no
from kinpath.state.keyed import KeyedTable
from kinpath.storage.scratch import new_scratch_path
from kinpath.streaming.alerts import CycleMonitor, MissingParentMonitor
from kinpath.streaming.application import PairApplication
from kinpath.streaming.eager import EagerLineagePublisher
from kinpath.streaming.followers import (
    AncestorIndexer,
    ChildSetMaintainer,
    LineageConsumer,
    ChildSetLineageJoiner,
    ViewRollup,
)
from kinpath.streaming.lineages import (
    DeliveredLineageService,
    EdgeMirror,
    LineagePublisher,
    LineageService,
)
from kinpath.streaming.parent_changes import ParentChangeTracker
from kinpath.streaming.replay import Inbox, replay
from kinpath.streaming.sinks import FolderSink, Topics


def _make_offset_inbox(spark: SparkSession, data_dir: str, table: InputTable) -> Inbox:
    return Inbox.in_order(table.load(spark, data_dir), "record_offset")


def _make_delivery_inbox(spark: SparkSession, data_dir: str) -> Inbox:
    return Inbox(EDGE_LOG.load(spark, data_dir), col("batch_no"))


def stream_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage table that the streaming service maintains from the source records."""
    inbox = _make_offset_inbox(spark, data_dir, SOURCE_RECORDS)
    output_path = new_scratch_path(spark, "service")
    service = LineageService(spark, inbox.path, output_path, warn_of_cycles=False)
    replay(service.drain, inbox)
    return service.store.lineages.read()


def stream_cycle_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service's cycle warnings when each record is replayed in its arrival batch."""
    records, arrivals = (
        table.load(spark, data_dir) for table in (SOURCE_RECORDS, SOURCE_ARRIVALS)
    )
    inbox = Inbox(with_batch_no(records, arrivals), col("batch_no"))
    service = DeliveredLineageService(
        spark, inbox.path, new_scratch_path(spark, "service")
    )
    replay(service.drain, inbox)
    warnings = service.warnings
    return warnings.read().selectExpr(
        "int(batch_id) AS batch_no", *warnings.schema.names
    )


def stream_topic_publish(
    spark: SparkSession, data_dir: str, topics: Topics = Topics()
) -> DataFrame:
    """Return decoded records from the service's four topics, treating null parents as unknown."""
    inbox = _make_offset_inbox(spark, data_dir, SOURCE_RECORDS)
    sink = FolderSink(spark, new_scratch_path(spark, "topics"))
    output_path = new_scratch_path(spark, "service")
    options = {
        "sink": sink,
        "topics": topics,
        "null_parent": "ignore",
        "warn_of_cycles": False,
    }
    replay(LineageService(spark, inbox.path, output_path, **options).drain, inbox)

    def decode(
        topic: str, decoder: Callable[[DataFrame], DataFrame], *columns: str
    ) -> DataFrame:
        return (
            decoder(sink.read(topic))
            .selectExpr(*columns)
            .withColumn("topic", lit(topic))
        )

    parent_cols = "old_parent_id", "new_parent_id"
    transition_cols = "seq", "child_id", "is_add"
    decoded_topics = [
        decode(topics.lineages, kafka.lineages_from_topic, "id", "lineage"),
        decode(
            topics.parent_changes,
            kafka.parent_changes_from_topic,
            "child_id id",
            *parent_cols
        ),
        decode(
            topics.transitions,
            kafka.child_transitions_from_topic,
            "parent_id id",
            *transition_cols
        ),
        decode(
            topics.child_sets, kafka.child_sets_from_topic, "parent_id id", "child_id"
        ),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), decoded_topics
    )
    return combined.select("topic", "id", *transition_cols, *parent_cols, "lineage")


def stream_retention(
    spark: SparkSession, data_dir: str, whole_deliveries: int = 2
) -> DataFrame:
    """Return retained log records, keeping only the last ``whole_deliveries`` batches in full."""
    inbox = _make_delivery_inbox(spark, data_dir)
    store_path = new_scratch_path(spark, "service")
    records = edge_log_to_records(EDGE_LOG.stream(spark, inbox.path))
    service = DeliveredLineageService(
        spark, records, store_path, warn_of_cycles=False, log_source=True
    )
    removable_path = new_scratch_path(spark, "removable")

    def drain_and_apply_retention() -> None:
        service.drain()
        retain_store(
            spark,
            store_path,
            removable_path,
            min(islice(service.deliveries(), whole_deliveries)),
        )

    replay(drain_and_apply_retention, inbox)
    return service.records().selectExpr(
        "topic", "id", "int(batch_id) batch_no", "seq", "lineage"
    )


def stream_lineage_eager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return versions published level by level, including transient ones and re-sent siblings."""
    inbox = _make_offset_inbox(spark, data_dir, SOURCE_RECORDS)
    publisher = EagerLineagePublisher(
        spark, inbox.path, new_scratch_path(spark, "eager")
    )
    replay(publisher.drain, inbox)
    return publisher.published()


def stream_current_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each child's latest parent from the edge table that mirrors the source records."""
    inbox = _make_offset_inbox(spark, data_dir, SOURCE_RECORDS)
    mirror = EdgeMirror(spark, inbox.path, new_scratch_path(spark, "mirror"))
    replay(mirror.drain, inbox)
    return mirror.edges.read().selectExpr(
        "child_id", "parent_id", "seq AS record_offset"
    )


def stream_pairs_to_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pair lines through the application end to end and return the lineage dump."""
    inbox = Inbox.in_order(PAIR_LINES.load(spark, data_dir), "line_no")
    application = PairApplication(
        spark, inbox.path, new_scratch_path(spark, "application")
    )
    replay(application.drain, inbox)
    return application.dump()


def stream_lineage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net lineage changes published for each batch of the edge log."""
    inbox = _make_delivery_inbox(spark, data_dir)
    publisher = LineagePublisher(
        spark, inbox.path, new_scratch_path(spark, "publisher")
    )
    replay(publisher.drain, inbox)
    return publisher.published()


def stream_parent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent changes emitted as batches arrive, skipping late updates."""
    inbox = _make_delivery_inbox(spark, data_dir)
    tracker = ParentChangeTracker(spark, inbox.path, new_scratch_path(spark, "changes"))
    replay(tracker.drain, inbox)
    return tracker.transitions.parent_changes.read().drop("batch_id")


def stream_missing_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts on missing parents, with the deliveries that opened and resolved them."""
    inbox = _make_delivery_inbox(spark, data_dir)
    monitor = MissingParentMonitor(
        spark, inbox.path, new_scratch_path(spark, "missing")
    )
    replay(monitor.drain, inbox)
    return monitor.alerts.read()


def stream_cycle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised in each batch for nodes that enter or leave a cycle."""
    inbox = _make_delivery_inbox(spark, data_dir)
    monitor = CycleMonitor(spark, inbox.path, new_scratch_path(spark, "cycles"))
    replay(monitor.drain, inbox)
    return monitor.alerts()


def lineage_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated records that the lineage feed consumer delivers downstream."""
    inbox = _make_offset_inbox(spark, data_dir, LINEAGE_FEED)
    consumer = LineageConsumer(spark, inbox.path, new_scratch_path(spark, "tail"))
    replay(consumer.drain, inbox)
    return consumer.delivered.read().drop("batch_id")


def stream_child_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the child sets maintained from the stream of additions and removals."""
    inbox = _make_offset_inbox(spark, data_dir, CHILD_FEED)
    maintainer = ChildSetMaintainer(spark, inbox.path, new_scratch_path(spark, "sets"))
    replay(maintainer.drain, inbox)
    return maintainer.sets.read()


def stream_children_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parent's child count and lineage from a streaming join of the two feeds."""
    child_inbox = _make_offset_inbox(spark, data_dir, CHILD_FEED)
    lineage_inbox = _make_offset_inbox(spark, data_dir, LINEAGE_FEED)
    joiner = ChildSetLineageJoiner(
        spark, child_inbox.path, lineage_inbox.path, new_scratch_path(spark, "match")
    )
    replay(joiner.drain, child_inbox, lineage_inbox)
    return joiner.matches.read()


def stream_closure_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ancestor index synced from the lineage feed, without rows made stale by moves."""
    inbox = _make_offset_inbox(spark, data_dir, LINEAGE_FEED)
    indexer = AncestorIndexer(spark, inbox.path, new_scratch_path(spark, "index"))
    replay(indexer.drain, inbox)
    return indexer.index()


def stream_view_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up streamed views into daily totals for each category and its ancestors."""
    nodes_with_ancestors = with_ancestors(
        get_current_nodes(load_updates(spark, data_dir))
    )
    hierarchy = KeyedTable(
        spark, new_scratch_path(spark, "hierarchy"), nodes_with_ancestors.schema, ["id"]
    )
    hierarchy.sync(nodes_with_ancestors)
    inbox = Inbox.in_order(CATEGORY_VIEWS.load(spark, data_dir), "view_id")
    rollup = ViewRollup(spark, inbox.path, new_scratch_path(spark, "rollup"), hierarchy)
    replay(rollup.drain, inbox)
    return rollup.totals.read()
