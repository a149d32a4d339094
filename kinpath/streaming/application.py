"""End-to-end pipeline from text lines to published lineages and a text dump, as three chained streams."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kinpath.functions.lineages import format_dump_line
from kinpath.jobs.lineages import dump_store
from kinpath.parallel import run_concurrently
from kinpath.sources.catalog import PAIR_LINES
from kinpath.sources.pair_lines import (
    PAIR_SEQ_TYPE,
    PAIRS_SCHEMA,
    REJECTED_INPUT_SCHEMA,
    get_accepted_pairs,
    pair_updates,
    get_rejected_input,
)
from kinpath.state.lineages import LineageStore
from kinpath.storage.tables import BatchLog
from kinpath.streaming.base import Source, StreamJob, start_query


class PairIngestionJob(StreamJob):
    """Appends accepted pairs from incoming lines to ``pairs`` and invalid input to ``rejected``."""

    reads = PAIR_LINES

    def __init__(self, spark: SparkSession, source: Source, output: str) -> None:
        super().__init__(spark, source, output)
        self.pairs = BatchLog(spark, f"{output}/pairs", PAIRS_SCHEMA)
        self.rejected = BatchLog(spark, f"{output}/rejected", REJECTED_INPUT_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.pairs.append(batch_id, get_accepted_pairs(batch)),
            lambda: self.rejected.append(batch_id, get_rejected_input(batch)),
        )


class PairMaintenanceJob(StreamJob):
    """Incrementally updates a lineage store from a stream of accepted pairs."""

    def __init__(self, spark: SparkSession, pairs: DataFrame, output: str) -> None:
        super().__init__(spark, pairs, output)
        self.store = LineageStore(spark, output, PAIR_SEQ_TYPE)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.store.apply(batch_id, pair_updates(batch))


class PairApplication:
    """Chains ingestion, maintenance and a change consumer, each reading the previous stage's log.

    The consumer writes every published change, with its text line, to ``output/delivered``.
    """

    def __init__(self, spark: SparkSession, source: Source, output: str) -> None:
        self._spark = spark
        self._output = output
        self.intake = PairIngestionJob(spark, source, f"{output}/intake")
        self.maintenance = PairMaintenanceJob(
            spark, self.intake.pairs.follow(), f"{output}/hierarchy"
        )
        self._starters = (
            self.intake.start,
            self.maintenance.start,
            self._start_follower,
        )

    @contextmanager
    def running(self, interval: str) -> Iterator[list[StreamingQuery]]:
        """Trigger all three streams every ``interval``, and stop them when the block exits."""
        with ExitStack() as stack:
            queries = []
            for start_stream in self._starters:
                queries.append(start_stream(interval))
                stack.callback(queries[-1].stop)
            yield queries

    def drain(self) -> None:
        """Process all available lines through the three streams, then stop."""
        for start_stream in self._starters:
            start_stream(None).awaitTermination()

    def dump(self) -> DataFrame:
        """Write the latest lineages to ``output/dump``; return ``id, line`` (null line for cycles)."""
        return dump_store(self._spark, self.maintenance.output, f"{self._output}/dump")

    def _start_follower(self, interval: str | None) -> StreamingQuery:
        changes = self.maintenance.store.lineages.changes.follow().withColumn(
            "line", format_dump_line()
        )
        writer = changes.writeStream.format("parquet").option(
            "path", f"{self._output}/delivered"
        )
        return start_query(writer, f"{self._output}/follower/checkpoint", interval)
