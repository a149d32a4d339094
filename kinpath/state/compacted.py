"""A log that retention compacts to the latest record per key, like a compacted Kafka topic."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from kinpath.operators.latest import aggregate_sorted
from kinpath.storage.files import Folder
from kinpath.storage.retention import (
    ExpiredFolder,
    abandoned,
    find_superseded_partitions,
)
from kinpath.storage.scratch import ZSTD_OPTIONS
from kinpath.storage.tables import BATCH_ID, BatchLog, with_batch_id


class CompactedLog(BatchLog):
    """A batch log that compacts the records before its retention watermark.

    For each ``key``, compaction keeps the record with the highest ``seq`` and its batch id.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str) -> None:
        super().__init__(spark, path, schema)
        self._key = key
        self._survivors = Folder(spark, f"{path}/_compacted")

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all retained records by default, with their ``batch_id``."""
        if batch_ids is not None or (snapshot_id := self._base()) is None:
            return super().read(batch_ids)
        reader = self._spark.read.schema(with_batch_id(self.schema))
        return reader.parquet(f"{self._survivors.path}/through={snapshot_id}").union(
            super().read()
        )

    def retain(self, min_batch_id: int) -> list[ExpiredFolder]:
        watermark = self.mark_for(min_batch_id)
        if (last_batch_id := next(self.newest_ids(watermark), None)) is not None:
            writer = self._survivors_before(watermark).write
            self._survivors.publish(
                f"through={last_batch_id}", writer.options(**ZSTD_OPTIONS).parquet
            )
        expired = super().retain(watermark) + abandoned(self._survivors)
        if (snapshot_id := self._base()) is None:
            return expired
        return expired + find_superseded_partitions(
            self._survivors, "through", snapshot_id, "snapshot"
        )

    def _survivors_before(self, watermark: int) -> DataFrame:
        older_records = self.read().where(f"{BATCH_ID} < {watermark}")
        value_columns = (c for c in self.schema.names if c not in (self._key, "seq"))
        record_expr = f"struct({', '.join(['seq', BATCH_ID, *value_columns])})"
        latest_records = aggregate_sorted(
            older_records, [self._key], record=f"max({record_expr})"
        )
        return latest_records.select(self._key, "record.*").select(
            older_records.columns
        )

    def _base(self) -> int | None:
        """Return the last batch id covered by the active compacted snapshot, or None.

        A snapshot becomes active only once the watermark has passed all the batches it covers.
        """
        watermark = self.kept_from()
        return max(
            (n for n in self._survivors.numbers("through") if n < watermark),
            default=None,
        )
