"""Tuning settings read from the Spark session. They affect query plans, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default value."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Broadcast threshold for materialized tables.
SMALL_TABLE_BYTES = Setting("spark.kinpath.smallTableBytes", 16 << 20)

# Broadcast threshold for the measured size of a batch's ids, or of a Bloom filter built from them.
KEY_FILTER_BYTES = Setting("spark.kinpath.keyFilterBytes", 64 << 20)

# Minimum row count for a hot key to be split across tasks.
HOT_KEY_ROWS = Setting("spark.kinpath.hotKeyRows", 50_000)

# In temporal joins, nodes with more versions than this are joined by time bucket.
BUSY_NODE_SPANS = Setting("spark.kinpath.busyNodeSpans", 256)

# Maximum path length, in nodes, used to find common ancestors. Must be at least 2.
DEPTH_BAND_HEIGHT = Setting("spark.kinpath.storeyHeight", 64)

# Maximum updates per interdependent group that a strict replay task validates. Must be at least 1.
REPLAY_ROWS = Setting("spark.kinpath.replayRows", 500_000)

# In a snapshot, a parent or ancestor with more rows than this is split into parts.
HUB_ROWS = Setting("spark.kinpath.hubRows", 4096)

# A keyed table with small changes is eligible for compaction after this many batches. Compaction
# is forced after the square of this number.
COMPACT_AFTER_BATCHES = Setting("spark.kinpath.compactAfterBatches", 24)
