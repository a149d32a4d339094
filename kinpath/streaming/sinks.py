"""Sinks for the keyed records that streaming jobs publish."""

from collections.abc import Mapping
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinpath.storage.tables import BATCH_ID, BatchLog

# The topic for incoming updates.
SOURCE_TOPIC = "source"


class Topics(NamedTuple):
    """The output topic for each relation. All except the child ``transitions`` may be compacted."""

    lineages: str = "destination"
    parent_changes: str = "child-parent-transition"
    transitions: str = "parent-child-transition"
    child_sets: str = "children"


class TopicSink(Protocol):
    def send(self, batch_id: int, messages: DataFrame) -> None:
        """Write a batch's ``topic, key, value`` rows. The same rows are resent after a failure."""


class FolderSink:
    """An idempotent file-based sink. Each batch is written once, even if it is resent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._log = BatchLog(spark, path, "topic STRING, key BINARY, value BINARY")

    def send(self, batch_id: int, messages: DataFrame) -> None:
        self._log.append(batch_id, messages)

    def read(self, topic: str) -> DataFrame:
        """Return ``key, value, offset`` for a topic. Messages in the same batch share an offset."""
        messages = self._log.read().where(col("topic") == topic)
        return messages.selectExpr("key", "value", f"{BATCH_ID} AS offset")


class KafkaSink:
    """Writes to Kafka topics through Spark's connector, configured with ``options``.

    The connector is not transactional, so a failed batch may be written twice with the same values.
    """

    def __init__(self, options: Mapping[str, str]) -> None:
        self._options = dict(options)

    def send(self, batch_id: int, messages: DataFrame) -> None:
        messages.write.format("kafka").options(**self._options).save()
