"""Merge-on-read upserts on plain Parquet: each batch writes only its changed rows."""

from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from kinpath.operators.hot_keys import estimate_size_bytes
from kinpath.operators.joins import fits_in_bloom_filter, is_small, prefilter_by_keys
from kinpath.operators.latest import aggregate_sorted
from kinpath.settings import COMPACT_AFTER_BATCHES, SMALL_TABLE_BYTES
from kinpath.state.snapshots import Snapshots
from kinpath.storage.retention import ExpiredFolder
from kinpath.storage.scratch import materialize
from kinpath.storage.tables import BATCH_ID, BatchLog, find_missing_rows, with_batch_id

# Estimated cost of rewriting a table, in full scans.
_REWRITE_SCANS = 2
# Estimated cost of a key lookup, in table bytes scanned per byte of key.
LOOKUP_COST = 16


class Layers(NamedTuple):
    """The latest snapshot, if any, and the change batches written after it."""

    snapshot: int | None
    batches: list[int]


class KeyedTable:
    """A table in which each batch upserts rows by key.

    A batch writes only its changed rows, so ``changes`` is also the table's change feed. Reads
    accept a batch id, ``before``, and return the state prior to that batch. This makes retries
    idempotent: a failed batch recomputes the same rows regardless of what it already wrote.

    Older changes are compacted into a bucketed snapshot. A lookup scans the changes since that
    snapshot and prunes the snapshot by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
    ) -> None:
        self._spark = spark
        self.key = list(key)
        self.changes = BatchLog(spark, f"{path}/changes", schema)
        versioned_schema = with_batch_id(self.changes.schema)
        self.snapshots = Snapshots(spark, f"{path}/snapshots", versioned_schema, key)

    def layers(self, before: int | None = None) -> Layers:
        if before is not None and before < self.changes.kept_from():
            raise ValueError(f"the state before batch {before} has not been retained")
        snapshot_id = self.snapshots.newest(before)
        batch_ids_desc = self.changes.newest_ids(before)
        return Layers(
            snapshot_id, sorted(takewhile(lambda n: n != snapshot_id, batch_ids_desc))
        )

    def is_unwritten(self, before: int | None = None) -> bool:
        """Return True if no batch has been applied, not even an empty one."""
        return self.layers(before) == (None, [])

    def is_small(self, before: int | None = None) -> bool:
        """Return True if even a few full scans of the table are cheaper than a key lookup."""
        return self._scan_if_small(before) is not None

    def versions(self, before: int | None = None) -> DataFrame:
        """Scan the current rows and any uncompacted older versions, with their ``batch_id``."""
        snapshot_id, batch_ids = self.layers(before)
        return self._with_snapshot(self.changes.read(batch_ids), snapshot_id)

    def log(self) -> DataFrame:
        """Return all versions since the retention watermark, plus each key's latest before it."""
        return self._with_snapshot(
            self.changes.read(), self.snapshots.newest(self.changes.kept_from())
        )

    def near(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return a superset of the ``versions`` that match ``keys_df`` on its key columns."""
        if self._is_searched_for(keys_df, before):
            return prefilter_by_keys(self.versions(before), keys_df, self.key)
        snapshot_id, batch_ids = self.layers(before)
        key_cols = [column for column in self.key if column in keys_df.columns]
        changes_df = prefilter_by_keys(self.changes.read(batch_ids), keys_df, key_cols)
        if snapshot_id is None:
            return changes_df
        return changes_df.unionByName(self.snapshots.near(snapshot_id, keys_df))

    def fetch(
        self, keys: DataFrame | Callable[[], DataFrame], before: int | None = None
    ) -> DataFrame:
        """Like ``near``, but materialize the result for reuse if the lookup is selective.

        Pass a callable if ``keys`` is expensive to compute; it is not called for a small table.
        """
        if (full_df := self._scan_if_small(before)) is not None:
            return full_df
        keys = materialize(keys()) if callable(keys) else keys
        candidates_df = self.near(keys, before)
        return (
            candidates_df
            if self._is_searched_for(keys, before)
            else materialize(candidates_df)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current row for each key by merging later changes over the base data."""
        return self._current_versions(before).drop(BATCH_ID)

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the current rows for the given keys."""
        versions_df = self.near(keys_df, before).join(
            keys_df.distinct(), self.key, "left_semi"
        )
        return self._current(versions_df).drop(BATCH_ID)

    def finder(self, before: int | None = None) -> Callable[[DataFrame], DataFrame]:
        """Return a reusable lookup function that scans for a superset of the keys' current rows."""
        snapshot_id, batch_ids = self.layers(before)
        latest_df = materialize(self._current(self.changes.read(batch_ids)))
        if snapshot_id is None:
            return lambda keys_df: latest_df
        return lambda keys_df: self._without(
            self.snapshots.near(snapshot_id, keys_df), latest_df
        ).union(latest_df)

    def newer(
        self, df: DataFrame, order_col: str, before: int | None = None
    ) -> DataFrame:
        """Apply ``newer_than`` against the table's state prior to batch ``before``."""
        return self.newer_than(self.near(df, before), df, order_col)

    def newer_than(
        self, existing_df: DataFrame, df: DataFrame, order_col: str
    ) -> DataFrame:
        """Return each key's latest row in ``df`` by ``order_col``, if newer than ``existing_df``.

        The ``stored`` struct holds the existing values of the same columns, or null for a new key.
        """
        fields = ", ".join(
            [order_col, *(c for c in df.columns if c not in (*self.key, order_col))]
        )
        incoming_df = df.selectExpr(*self.key, f"struct({fields}) AS offered")
        stored_df = existing_df.selectExpr(*self.key, f"struct({fields}) AS stored")
        combined_df = incoming_df.unionByName(stored_df, allowMissingColumns=True)
        return (
            aggregate_sorted(
                combined_df, self.key, offered="max(offered)", stored="max(stored)"
            )
            .where(f"stored IS NULL OR offered.{order_col} > stored.{order_col}")
            .selectExpr(*self.key, "offered.*", "stored")
        )

    def upsert(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Apply a batch idempotently and return its stored rows."""
        if self.changes.append(batch_id, df):
            self.compact_if_due()
        return self.changes.batch(batch_id)

    def sync(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert the rows not already in the table as ``batch_id`` (default: the next batch)."""
        missing_df = df if self.is_unwritten() else find_missing_rows(df, self.read())
        if missing_df is not None:
            self.upsert(
                self.next_batch_id() if batch_id is None else batch_id, missing_df
            )

    def next_batch_id(self) -> int:
        return self.changes.next_batch_id()

    def compact_if_due(self) -> None:
        """Compact the current rows into a snapshot when due, so reads skip the batches it covers.

        Every batch scans the preceding changes. Compaction runs once the cumulative scan cost
        reaches the cost of a rewrite, unless the changes are few and small. It always runs once
        too many batch folders have accumulated.
        """
        min_batches = COMPACT_AFTER_BATCHES.get(self._spark)
        snapshot_id, batch_ids = self.layers()
        changes_df = self.changes.read(batch_ids)
        if not batch_ids or (len(batch_ids) < min_batches and is_small(changes_df)):
            return
        snapshot_bytes = (
            0 if snapshot_id is None else self.snapshots.expected_bytes(snapshot_id)
        )
        scanned_bytes = estimate_size_bytes(changes_df) * len(batch_ids) / 2
        if (
            scanned_bytes >= _REWRITE_SCANS * snapshot_bytes
            or len(batch_ids) >= min_batches**2
        ):
            self._write_snapshot(batch_ids[-1])

    def retain(self, needed_from: int) -> list[ExpiredFolder]:
        """Compact the batches before ``needed_from`` into a snapshot and return expired folders."""
        watermark = self.changes.mark_for(needed_from)
        if (last_id := next(self.changes.newest_ids(watermark), None)) is not None:
            # Snapshots store only the declared columns, so any others would be lost permanently.
            if (
                self._spark.read.parquet(self.changes.path_of(last_id)).schema
                != self.changes.schema
            ):
                raise ValueError(
                    f"{self.changes.path_of(last_id)} belongs to another kind of table"
                )
            self._write_snapshot(last_id)
        return self.changes.retain(watermark) + self.snapshots.retain(watermark)

    def _write_snapshot(self, batch_id: int) -> None:
        if not self.snapshots.has(batch_id):
            versions_df = self.versions(batch_id + 1)
            self.snapshots.write(
                batch_id,
                versions_df,
                estimate_size_bytes(versions_df),
                version=BATCH_ID,
            )

    def _is_searched_for(self, df: DataFrame, before: int | None) -> bool:
        """Return True if ``df`` has so many keys that a filtered scan is cheaper than a lookup."""
        if not set(self.key) <= set(df.columns):
            return False
        keys_df = df.select(*self.key)
        is_scan_cheaper = LOOKUP_COST * estimate_size_bytes(
            keys_df
        ) > estimate_size_bytes(self.versions(before))
        return is_scan_cheaper and fits_in_bloom_filter(keys_df)

    def _scan_if_small(self, before: int | None) -> DataFrame | None:
        snapshot_id, batch_ids = self.layers(before)
        changes_df = self.changes.read(batch_ids)
        snapshot_bytes = (
            0 if snapshot_id is None else self.snapshots.expected_bytes(snapshot_id)
        )
        if snapshot_bytes + estimate_size_bytes(changes_df) > SMALL_TABLE_BYTES.get(
            self._spark
        ):
            return None
        return self._with_snapshot(changes_df, snapshot_id)

    def _with_snapshot(
        self, changes_df: DataFrame, snapshot_id: int | None
    ) -> DataFrame:
        return (
            changes_df
            if snapshot_id is None
            else changes_df.unionByName(self.snapshots.read(snapshot_id))
        )

    def _current_versions(self, before: int | None) -> DataFrame:
        snapshot_id, batch_ids = self.layers(before)
        if snapshot_id is None:
            base_df = self.changes.read(batch_ids[:1])
            batch_ids = batch_ids[1:]
        else:
            base_df = self.snapshots.read(snapshot_id)
        if not batch_ids:
            return base_df
        changes_df = self.changes.read(batch_ids)
        latest_df = self._current(changes_df) if batch_ids[1:] else changes_df
        return self._without(base_df, changes_df).unionByName(latest_df)

    def _without(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return base_df.join(changes_df, self.key, "left_anti").selectExpr(
            *base_df.columns
        )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        max_batch_id = expr(
            f"max({BATCH_ID}) OVER (PARTITION BY {', '.join(self.key)})"
        )
        latest_df = versions_df.withColumn("_newest", max_batch_id).where(
            f"{BATCH_ID} = _newest"
        )
        return latest_df.selectExpr(*self.changes.schema.names, BATCH_ID)
