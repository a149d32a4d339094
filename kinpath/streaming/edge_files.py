"""A streaming job that imports updates from CSV and JSON files as they land."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from kinpath.parallel import run_concurrently
from kinpath.sources.edge_files import (
    IMPORTED_EDGE_SCHEMA,
    QUARANTINE_SCHEMA,
    EdgeFiles,
    get_latest_edges_with_counts,
    edge_records,
    build_import_report,
    get_quarantined_records,
)
from kinpath.state.keyed import KeyedTable
from kinpath.storage.scratch import materialize
from kinpath.storage.tables import BatchLog
from kinpath.streaming.base import UpdateJob


class EdgeFileImporter(UpdateJob):
    """Upserts updates from files into ``edges`` and quarantines invalid records in ``rejected``.

    Once the job has caught up, both tables match a single batch import of all the files.
    """

    takes_broken_records = True

    def __init__(
        self, spark: SparkSession, inputs: EdgeFiles, output: str, **options: Any
    ) -> None:
        # Sort the inputs because a checkpoint identifies a stream's sources by position.
        records = edge_records(spark, dict(sorted(inputs.items())), as_stream=True)
        super().__init__(spark, records, output, **options)
        self.edges = KeyedTable(
            spark, f"{output}/edges", IMPORTED_EDGE_SCHEMA, ["child_id"]
        )
        self.rejected = BatchLog(spark, f"{output}/rejected", QUARANTINE_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        records = materialize(batch)
        edges = get_latest_edges_with_counts(
            records, self.null_parent, self.edges.near(records, batch_id)
        )
        run_concurrently(
            self.spark,
            lambda: self.edges.upsert(batch_id, edges),
            lambda: self.rejected.append(batch_id, get_quarantined_records(records)),
        )

    def report(self) -> DataFrame:
        """Return the import report covering all records processed so far."""
        return build_import_report(self.edges.read(), self.rejected.read())
