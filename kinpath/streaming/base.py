"""Base classes for streaming jobs: a source, a checkpoint, and idempotent batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property, reduce
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kinpath.parallel import run_concurrently
from kinpath.sources.catalog import EDGE_LOG, InputTable
from kinpath.sources.edge_log import NullParentPolicy
from kinpath.sources.text_records import FAULT_COLUMN, ORIGINAL_COLUMN
from kinpath.storage.files import Folder
from kinpath.storage.scratch import materialize, scratch_scope
from kinpath.storage.tables import BatchLog

Source = str | DataFrame
"""A landing folder for Parquet files, or any streaming DataFrame with the same columns."""


def open_stream(spark: SparkSession, table: InputTable, source: Source) -> DataFrame:
    return table.stream(spark, source) if isinstance(source, str) else source


def start_query(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or uses ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``output`` and resumes from them.

    For CSV or JSON line sources, malformed records are written to ``malformed`` with their raw text
    and the reason, unless the job sets ``takes_broken_records`` to handle them itself.

    ``after_batch``, if set, is called after each micro-batch, while no other write is in progress.
    It receives the ascending ids of the stored batches that a retry of the micro-batch would read.
    """

    reads: ClassVar[InputTable]
    takes_broken_records: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, source: Source, output: str) -> None:
        self.spark = spark
        self.output = output
        self.after_batch: Callable[[list[int]], None] | None = None
        self._stream = (
            source
            if isinstance(source, DataFrame)
            else self.reads.stream(spark, source)
        )

    @cached_property
    def malformed(self) -> BatchLog:
        return BatchLog(
            self.spark,
            f"{self.output}/malformed",
            f"{ORIGINAL_COLUMN} STRING, reason STRING",
        )

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, as the batch is replayed after a failure."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger every ``interval`` (e.g. ``"1 minute"``), or run until caught up if omitted."""
        output = Folder(self.spark, self.output)
        checkpoint = output / "checkpoint"
        # A new checkpoint restarts batch ids at 0, which the tables would skip as already applied.
        if not checkpoint.exists() and output.has_files():
            raise FileExistsError(
                f"{self.output} holds data but no checkpoint to resume from"
            )
        return start_query(self._writer(), checkpoint.path, interval)

    @contextmanager
    def running(self, interval: str) -> Iterator[StreamingQuery]:
        """Trigger the query every ``interval``, and stop it when the block exits."""
        query = self.start(interval)
        try:
            yield query
        finally:
            query.stop()

    def drain(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()

    def _writer(self) -> DataStreamWriter:
        return self._stream.writeStream.foreachBatch(self._on_batch)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            if FAULT_COLUMN in batch.columns and not self.takes_broken_records:
                batch = materialize(batch)
                malformed_rows = batch.where(
                    f"{FAULT_COLUMN} IS NOT NULL"
                ).withColumnRenamed(FAULT_COLUMN, "reason")
                self.malformed.append(batch_id, malformed_rows)
                batch = batch.where(f"{FAULT_COLUMN} IS NULL").drop(
                    ORIGINAL_COLUMN, FAULT_COLUMN
                )
            stored_batch_ids = self._take(batch, batch_id)
        if stored_batch_ids and self.after_batch:
            self.after_batch(stored_batch_ids)

    def _take(self, batch: DataFrame, batch_id: int) -> list[int]:
        self.process(batch, batch_id)
        return [batch_id]


class UpdateJob(StreamJob):
    """Processes updates. ``null_parent`` sets whether a null parent means the root or is ignored."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        *,
        null_parent: NullParentPolicy = "root",
    ) -> None:
        super().__init__(spark, source, output)
        self.null_parent = null_parent


def received_log(
    spark: SparkSession, store_path: str, position: str = "seq"
) -> BatchLog:
    """Return the log that records the ``position`` of every row applied in each delivery."""
    return BatchLog(spark, f"{store_path}/received", f"{position} BIGINT")


class DeliveryJob(UpdateJob):
    """A job that processes each delivery, identified by ``batch_no``, as one batch.

    A delivery is applied with the rows present when it first arrives, so it should arrive
    atomically and in order, e.g. as a folder renamed into the source. Several may arrive at once.
    Duplicates of applied rows, identified by ``position``, are ignored whenever they arrive. Any
    other late-arriving row is written to ``late`` with the reason. So is every row of a delivery
    expired by retention, because its duplicates can no longer be detected.
    """

    reads = EDGE_LOG
    position: ClassVar[str] = "seq"

    def __init__(
        self, spark: SparkSession, source: Source, output: str, **options: Any
    ) -> None:
        super().__init__(spark, source, output, **options)
        self._received = received_log(spark, output, self.position)
        self.late = BatchLog(
            spark, f"{output}/late", f"{self.reads.schema}, reason STRING"
        )

    def deliveries(self) -> Iterator[int]:
        """Return the batch numbers of applied, unexpired deliveries, newest first."""
        return self._received.newest_ids()

    def _deliveries_in(self, batch: DataFrame) -> list[int]:
        return [n for (n,) in batch.select("batch_no").distinct().collect()]

    def _take(self, batch: DataFrame, batch_id: int) -> list[int]:
        late_dfs = []
        batch_numbers = sorted(self._deliveries_in(batch))
        for batch_no in batch_numbers:
            rows = batch.where(f"batch_no = {batch_no}")
            is_in_order = batch_no >= next(self._received.newest_ids(), batch_no)
            if self._received.has(batch_no):
                applied_positions = self._received.batch(batch_no)
                late_rows = rows.join(applied_positions, self.position, "left_anti")
                late_dfs.append(
                    late_rows.selectExpr("*", "'delivery_already_applied' AS reason")
                )
                rows = rows.join(applied_positions, self.position, "left_semi")
            elif not is_in_order:
                is_expired = batch_no < self._received.kept_from()
                reason = "delivery_expired" if is_expired else "later_delivery_applied"
                late_dfs.append(rows.selectExpr("*", f"'{reason}' AS reason"))
            if is_in_order:
                # If a failure left the latest delivery partially applied, this completes it.
                self._apply_delivery(rows, batch_no)
        if late_dfs:
            self.late.append(
                batch_id, reduce(DataFrame.unionByName, late_dfs).distinct()
            )
        return list(filter(self._received.has, batch_numbers))

    def _apply_delivery(self, rows: DataFrame, batch_no: int) -> None:
        with scratch_scope(self.spark):
            run_concurrently(
                self.spark,
                lambda: self.process(rows, batch_no),
                lambda: self._received.append(batch_no, rows),
            )
