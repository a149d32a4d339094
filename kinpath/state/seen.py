"""Deduplication state: the numbers a job has processed, to detect arbitrarily late duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kinpath.state.keyed import KeyedTable

# The size in bits of the bitmaps built by Spark's bitmap aggregate functions.
_BITS_PER_BLOCK = 1 << 15
_BYTE = "int(conv('0' || hex(substring(bitmap, bit DIV 8 + 1, 1)), 16, 10))"
_IS_SET = f"getbit({_BYTE}, int(bit % 8)) <=> 1"
_TRIMMED_BITMAP = (
    "substring(bitmap, 1, int(ceil(length(trim(TRAILING '0' FROM hex(bitmap))) / 2)))"
)


class SeenNumbers(KeyedTable):
    """Stores one ``bitmap`` per ``block`` of 32,768 numbers, with trailing zeros trimmed.

    Consecutive numbers take one bit each, and a batch reads and writes only its own blocks. If the
    numbers interleave several counters, as ``counter * num_shards + shard``, each counter gets its
    own blocks.
    """

    def __init__(
        self, spark: SparkSession, path: str, number_col: str, num_shards: int = 1
    ) -> None:
        super().__init__(spark, path, "block BIGINT, bitmap BINARY", ["block"])
        shard_sql = f"pmod({number_col}, {num_shards})"
        bit_sql = (
            f"pmod(({number_col} - {shard_sql}) DIV {num_shards}, {_BITS_PER_BLOCK})"
        )
        # A block is identified by its first number.
        self._position = (
            f"{number_col} - {bit_sql} * {num_shards} AS block",
            f"{bit_sql} AS bit",
        )

    def bitmaps_for(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Return a superset of the bitmaps covering ``df``, as they were before the batch."""
        return self.fetch(df.selectExpr(*self._position), batch_id).select(
            "block", "bitmap"
        )

    def unseen(self, df: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
        """Return the distinct rows whose number is not set in ``bitmaps_df``."""
        indexed_df = df.distinct().selectExpr("*", *self._position)
        return indexed_df.join(_merge_bitmaps(bitmaps_df), "block", "left").where(
            f"NOT {_IS_SET}"
        )[df.columns]

    def remember(self, batch_id: int, df: DataFrame, bitmaps_df: DataFrame) -> None:
        """Mark the numbers in ``df`` as seen, upserting only the bitmaps that change."""
        by_block = df.selectExpr(*self._position).groupBy("block")
        incoming_df = by_block.agg(expr("bitmap_construct_agg(bit) AS bitmap"))
        combined_df = incoming_df.unionByName(
            bitmaps_df.selectExpr("*", "bitmap AS known"), allowMissingColumns=True
        )
        changed_df = _merge_bitmaps(combined_df, "bitmap_or_agg(known) AS known").where(
            "bitmap != known"
        )
        self.upsert(
            batch_id, changed_df.selectExpr("block", f"{_TRIMMED_BITMAP} AS bitmap")
        )


def _merge_bitmaps(bitmaps_df: DataFrame, *extra_aggregates: str) -> DataFrame:
    aggregates = ("bitmap_or_agg(bitmap) AS bitmap", *extra_aggregates)
    return bitmaps_df.groupBy("block").agg(*map(expr, aggregates))
