"""Replay a retained table through a streaming job, for example to backfill it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from kinpath.storage.files import Folder
from kinpath.storage.scratch import new_scratch_path

_DELIVERY = "delivery"


class Inbox:
    """A source directory, ``path``, that receives a table's rows as is, one delivery at a time."""

    def __init__(self, rows: DataFrame, delivery_id: Column) -> None:
        root = Folder(rows.sparkSession, new_scratch_path(rows.sparkSession, "inbox"))
        self._waiting = root / "waiting"
        self._arrived = (root / "arrived").create()
        self.path = self._arrived.path
        tagged = rows.withColumn(_DELIVERY, delivery_id)
        tagged.write.partitionBy(_DELIVERY).parquet(
            self._waiting.path, compression="zstd"
        )

    @classmethod
    def in_order(
        cls, rows: DataFrame, order_col: str, num_deliveries: int = 2
    ) -> "Inbox":
        """Split ``rows`` into similarly sized deliveries by ranges of the numeric ``order_col``."""
        probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
        quantiles = rows.approxQuantile(order_col, probabilities, relativeError=0.01)
        return cls(
            rows, sum(((col(order_col) > q).cast("int") for q in quantiles), lit(0))
        )

    def deliver_next(self) -> bool:
        """Move the next delivery into ``path`` in one rename. Return False if none remain."""
        pending = self._waiting.numbers(_DELIVERY)
        if pending:
            partition_dir = f"{_DELIVERY}={pending[0]}"
            (self._waiting / partition_dir).rename_to(self._arrived / partition_dir)
        return bool(pending)


def replay(drain: Callable[[], None], *inboxes: Inbox) -> None:
    """After each delivery, call ``drain`` to resume a job from its checkpoint and then stop it."""
    while sum(inbox.deliver_next() for inbox in inboxes):
        drain()
