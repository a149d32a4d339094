"""Full snapshots of a table as of a given batch, bucketed for key lookups.

Rows are clustered by their first key column, such as the parent. If the key has a second column,
such as the child, a hot key (a *hub*) is salted: its rows are split into parts by a hash of the
second column, and each part is bucketed independently. One child of a hub can then be looked up
without reading the others, and no single bucket or task receives an entire hub.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from kinpath.operators.joins import prefilter_by_keys, skew_join, join_lookup_table
from kinpath.settings import HUB_ROWS, SMALL_TABLE_BYTES
from kinpath.storage.bucketed import BucketedTable
from kinpath.storage.files import Folder
from kinpath.storage.retention import (
    ExpiredFolder,
    abandoned,
    find_superseded_partitions,
)
from kinpath.storage.scratch import (
    SNAPPY_OPTIONS,
    materialize,
    materialize_with_metrics,
)
from kinpath.storage.tables import BATCH_ID, to_nullable_schema

# Hot keys are detected by sampling. Misclassifying a key affects its layout, not correctness.
_SAMPLED_ROWS_PER_HUB = 128


def part_id_sql(column: str, num_parts: str) -> str:
    """Return SQL for a value's part id. ``num_parts`` is a power of two, so finer parts nest."""
    return f"pmod(xxhash64({column}), {num_parts})"


def part_count_sql(row_count: str, rows_per_part: int) -> str:
    """Return SQL for the smallest power-of-two part count with at most ``rows_per_part`` each."""
    extra_parts = f"({row_count} - 1) DIV {rows_per_part}"
    return f"IF({extra_parts} > 0, shiftleft(1L, length(bin({extra_parts}))), 1L)"


class Snapshots:
    """A table's snapshots. Each ``batch_id=N`` folder holds the state after batch ``N``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = to_nullable_schema(schema)
        self._key = list(key)

    def newest(self, before: int | None = None) -> int | None:
        earlier_ids = (
            n for n in self._folder.numbers(BATCH_ID) if before is None or n < before
        )
        return max(earlier_ids, default=None)

    def has(self, batch_id: int) -> bool:
        return self._of(batch_id).exists()

    def write(
        self,
        batch_id: int,
        df: DataFrame,
        expected_bytes: int,
        version: str | None = None,
    ) -> None:
        """Write a snapshot unless it exists. Given a ``version`` column, keep each key's latest."""

        def write_snapshot(path: str) -> None:
            hot_keys_df = self._find_hubs(df)
            if hot_keys_df is None:
                hashed_df = self._placed(df, "0L")
            else:
                hot_keys_df.write.options(**SNAPPY_OPTIONS).parquet(f"{path}/_hubs")
                with_parts_df = join_lookup_table(
                    df, hot_keys_df, self._key[0], "left"
                ).fillna({"_parts": 1})
                hashed_df = self._placed(
                    with_parts_df, part_id_sql(self._key[1], "_parts")
                )
            BucketedTable.write(
                hashed_df, path, self._schema, self._key, expected_bytes, version
            )

        self._folder.publish(f"{BATCH_ID}={batch_id}", write_snapshot)

    def expected_bytes(self, batch_id: int) -> int:
        return self._table(batch_id).expected_bytes

    def read(self, batch_id: int) -> DataFrame:
        return self._table(batch_id).read()

    def near(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows that match ``keys_df`` on the key prefix it contains.

        Instead of the second key column, ``keys_df`` may have ``part, parts`` columns to select
        the values that ``part_id_sql`` assigns to that part.
        """
        table = self._table(batch_id)
        if table.expected_bytes <= SMALL_TABLE_BYTES.get(self._spark):
            return table.read()
        key = [column for column in self._key if column in keys_df.columns]
        # Hashes depend on the data type, so cast the keys to the stored types.
        keys_df = keys_df.withColumns(
            {c: col(c).cast(self._schema[c].dataType) for c in key}
        )
        hot_keys_folder = self._of(batch_id) / "_hubs"
        hashed_df = (
            self._in_parts(keys_df, key, hot_keys_folder)
            if hot_keys_folder.exists()
            else self._placed(keys_df, "0L")
        )
        return table.lookup(hashed_df, key)

    def retain(self, needed_from: int) -> list[ExpiredFolder]:
        """List the snapshots older than the base snapshot for a read as of ``needed_from``."""
        return self.older_than(self.newest(needed_from))

    def older_than(self, batch_id: int | None) -> list[ExpiredFolder]:
        """List the snapshots before ``batch_id``, if given, and folders left by failed writes."""
        superseded = (
            []
            if batch_id is None
            else find_superseded_partitions(
                self._folder, BATCH_ID, batch_id, "snapshot"
            )
        )
        return superseded + abandoned(self._folder)

    def _find_hubs(self, df: DataFrame) -> DataFrame | None:
        if not self._key[1:]:
            return None
        threshold = HUB_ROWS.get(self._spark)
        sample_weight = max(1, threshold // _SAMPLED_ROWS_PER_HUB)
        sample_by_key = (
            df.select(self._key[0])
            .sample(1 / sample_weight, seed=0)
            .groupBy(self._key[0])
        )
        hot_counts_df = sample_by_key.agg(
            expr(f"count(*) * {sample_weight} AS count")
        ).where(f"count > {threshold}")
        parts_sql = f"{part_count_sql('count', threshold)} AS _parts"
        hot_keys_df, metrics = materialize_with_metrics(
            hot_counts_df.selectExpr(self._key[0], parts_sql), hubs="count(*)"
        )
        return hot_keys_df if metrics["hubs"] else None

    def _in_parts(
        self, keys_df: DataFrame, key: list[str], hot_keys_folder: Folder
    ) -> DataFrame:
        if key[1:]:
            lookup_cols = key
            part_sql = part_id_sql(key[1], "_parts")
        elif "parts" in keys_df.columns:
            lookup_cols = [*key, "part", "parts"]
            step = "least(parts, _parts)"
            part_sql = f"explode(sequence(part % {step}, _parts - 1, {step}))"
        else:
            lookup_cols = key
            part_sql = "explode(sequence(0L, _parts - 1))"
        schema = StructType([self._schema[key[0]]]).add("_parts", "long")
        hot_keys_df = prefilter_by_keys(
            self._spark.read.schema(schema).parquet(hot_keys_folder.path),
            keys_df,
            key[:1],
        )
        with_parts_df = skew_join(
            keys_df.select(lookup_cols).distinct(),
            hot_keys_df,
            key[0],
            "left",
            like=keys_df,
        )
        return materialize(self._placed(with_parts_df.fillna({"_parts": 1}), part_sql))

    def _placed(self, df: DataFrame, part_sql: str) -> DataFrame:
        salted_df = df.selectExpr("*", f"{part_sql} AS _part")
        return salted_df.selectExpr("*", f"xxhash64({self._key[0]}, _part) AS _place")

    def _of(self, batch_id: int) -> Folder:
        return self._folder / f"{BATCH_ID}={batch_id}"

    def _table(self, batch_id: int) -> BucketedTable:
        return BucketedTable(self._spark, self._of(batch_id).path, self._schema)
