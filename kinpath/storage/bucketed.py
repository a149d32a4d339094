"""Bucketed, sorted Spark tables optimized for batch key lookups.

Rows are bucketed and sorted by *slot*, a hash value shared by a few rows. For small key sets, the
slots are pushed down as a filter, enabling bucket pruning in Spark and dictionary-based row group
skipping in Parquet. For any number of keys, only the keys are shuffled, never the table.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from kinpath.operators.hot_keys import estimate_size_bytes
from kinpath.storage.files import Folder
from kinpath.storage.scratch import ZSTD_OPTIONS

# With n buckets, each holds about n times this many bytes. File count and file size therefore both
# grow with the square root of the table size: 64 MB files for a 1 TB table.
_BUCKET_SCALE_BYTES = 4096
_ROW_GROUP_BYTES = 1 << 20
_SLOT_BYTES = 512
_MIN_SLOTS = 1 << 16
_MAX_BUCKETS = 100_000
# A filter on more slots than this costs more planning time than it saves.
_MAX_FILTERED_SLOTS = 100_000
# Larger key sets are never broadcast; they are shuffled to match the buckets for a sort-merge join.
_MAX_BROADCAST_BYTES = 1 << 20

_WRITE_OPTIONS = {
    **ZSTD_OPTIONS,
    "parquet.enable.dictionary#_slot": "true",
    "parquet.block.size": _ROW_GROUP_BYTES,
}


class BucketedTable:
    """A table created by ``write``. Its path encodes the bucket count, so it needs no metastore."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._schema = schema
        (self._buckets,) = Folder(spark, path).numbers("buckets")
        self._path = _absolute_location(spark, path, self._buckets)

    @staticmethod
    def write(
        df: DataFrame,
        path: str,
        schema: StructType,
        key_cols: Sequence[str],
        expected_bytes: int,
        version: str | None = None,
    ) -> None:
        """Write ``df``, co-locating rows with the same ``_place`` hash and sorting them by key.

        Given a ``version`` column, deduplicate to each key's highest version with no extra shuffle.
        """
        spark = df.sparkSession
        num_buckets = min(
            _MAX_BUCKETS, isqrt(expected_bytes // _BUCKET_SCALE_BYTES) + 1
        )
        slotted_df = df.selectExpr(_slot(num_buckets), *schema.names).repartition(
            num_buckets, "_slot"
        )
        if version:
            max_version = expr(
                f"max({version}) OVER (PARTITION BY _slot, {', '.join(key_cols)})"
            )
            with_max_version_df = slotted_df.withColumn("_newest", max_version)
            slotted_df = with_max_version_df.where(f"{version} = _newest").drop(
                "_newest"
            )
        writer = slotted_df.write.bucketBy(num_buckets, "_slot").sortBy(
            "_slot", *key_cols
        )
        writer = writer.options(
            path=_absolute_location(spark, path, num_buckets), **_WRITE_OPTIONS
        )
        with _temporary_table_name(spark) as table_name:
            writer.saveAsTable(table_name, format="parquet")

    @property
    def expected_bytes(self) -> int:
        return _capacity_bytes(self._buckets)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._path)

    def lookup(self, keys_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return a superset of the rows that match ``keys_df`` on ``_place`` and ``key_cols``.

        Keys are compared by hash. The table is scanned once and ``keys_df`` twice.
        """
        key_hash = f"xxhash64({', '.join(key_cols)})"
        hashed_df = keys_df.selectExpr(_slot(self._buckets), f"{key_hash} AS hash")
        slot_hashes_df = hashed_df.groupBy(expr("_slot AS slot")).agg(
            expr("collect_set(hash) AS hashes")
        )
        partitioned_df = slot_hashes_df.repartition(self._buckets, "slot")
        matched_df = self._pruned(hashed_df.select("_slot").distinct()).join(
            (
                partitioned_df
                if estimate_size_bytes(keys_df) <= _MAX_BROADCAST_BYTES
                else partitioned_df.hint("merge")
            ),
            expr(f"_slot = slot AND array_contains(hashes, {key_hash})"),
            "left_semi",
        )
        return matched_df.drop("_slot")

    def _pruned(self, slots_df: DataFrame) -> DataFrame:
        """Read the table, filtering by slot if ``slots_df`` is small enough to skip row groups."""
        with _temporary_table_name(self._spark) as table_name:
            location = self._path.replace("\\", "\\\\").replace("'", "\\'")
            self._spark.sql(
                f"CREATE TABLE {table_name} (_slot BIGINT, {self._schema.toDDL()}) USING parquet "
                f"CLUSTERED BY (_slot) SORTED BY (_slot) INTO {self._buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            table_df = self._spark.table(table_name)
        num_row_groups = max(self._buckets, self.expected_bytes // _ROW_GROUP_BYTES)
        max_slots = min(_MAX_FILTERED_SLOTS, 4 * num_row_groups)
        slot_literals = [f"{slot}L" for (slot,) in slots_df.take(max_slots + 1)]
        if len(slot_literals) > max_slots:
            return table_df
        return table_df.where(
            f"_slot IN ({', '.join(slot_literals)})" if slot_literals else "false"
        )


def _capacity_bytes(num_buckets: int) -> int:
    return num_buckets**2 * _BUCKET_SCALE_BYTES


def _slot(num_buckets: int) -> str:
    return f"pmod(_place, {max(_MIN_SLOTS, _capacity_bytes(num_buckets) // _SLOT_BYTES)}L) AS _slot"


def _absolute_location(spark: SparkSession, path: str, num_buckets: int) -> str:
    """Return the absolute table path; the catalog resolves relative paths against the warehouse."""
    return Folder(spark, f"{path}/buckets={num_buckets}").absolute_path


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. It is external, so its files remain."""
    table_name = f"kinpath_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
