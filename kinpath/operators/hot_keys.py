"""Detect hot (skewed) keys that have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from kinpath.settings import HOT_KEY_ROWS

# Any key beyond this limit has less than 0.01% of the rows and uses the regular plan.
MAX_HOT_KEYS = 10_000
MAX_TASKS = 1 << 14
MAX_TASK_ROWS = 5_000_000

_SPLITS_PER_TASK = 8
_SAMPLED_ROWS_PER_HOT_KEY = 100
_BYTES_PER_ROW = 100


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot keys, and the number of tasks and splits to distribute them over.

    Misclassifying a key as hot or cold changes how it is processed, but not the result.
    """

    hashes: tuple[int, ...] = ()
    tasks: int = 1
    drawn: tuple = ()

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], draw: str | None = None
    ) -> HotKeys:
        """Estimate in one scan of the key columns which keys exceed half the rows per core.

        If ``draw`` names a column, ``drawn`` holds a sample of its values from the hot keys' rows:
        about one per split, in ascending order.
        """
        min_rows = HOT_KEY_ROWS.get(df.sparkSession)
        if estimate_size_bytes(df) < min_rows * _BYTES_PER_ROW:
            # The entire input is small enough for a single task.
            return cls()
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
        columns = f"{_key_hash_sql(keys)} AS key", f"{draw or 0} AS value"
        sample = df.selectExpr(*columns).sample(fraction, seed=0).persist()
        try:
            row_counts = _estimate_hot_key_counts(sample, fraction, min_rows)
            if not row_counts:
                return cls()
            cores = df.sparkSession.sparkContext.defaultParallelism
            hot_rows = sum(row_counts.values())
            hot_keys = cls(
                tuple(sorted(row_counts)),
                min(MAX_TASKS, max(cores, hot_rows // MAX_TASK_ROWS)),
            )
            if not draw:
                return hot_keys
            values = (
                sample.where(col("key").isin(*hot_keys.hashes)).select("value").dropna()
            )
            subsample = values.sample(
                min(1.0, hot_keys.pieces / (hot_rows * fraction)), seed=1
            )
            split_points = subsample.orderBy("value").take(2 * hot_keys.pieces)
            return replace(hot_keys, drawn=tuple(value for (value,) in split_points))
        finally:
            sample.unpersist()

    @property
    def pieces(self) -> int:
        return self.tasks * _SPLITS_PER_TASK

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def test(self, keys: Sequence[str]) -> str:
        """Return a SQL predicate that is true where ``keys`` is a hot key, and never null."""
        return f"{_key_hash_sql(keys)} IN ({', '.join(f'{value}L' for value in self.hashes)})"


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _estimate_hot_key_counts(
    sample: DataFrame, fraction: float, min_rows: int
) -> dict[int, int]:
    """Estimate the row count for each hot key hash. The rollup's null key is the grand total."""
    sample_counts = (
        sample.rollup("key").count().where(f"count >= {min_rows * fraction}")
    )
    top_keys = sample_counts.orderBy(desc("count")).take(MAX_HOT_KEYS + 1)
    row_counts = {key: int(count / fraction) for key, count in top_keys}
    half_rows_per_core = row_counts.pop(None, 0) / (
        2 * sample.sparkSession.sparkContext.defaultParallelism
    )
    threshold = max(min_rows, min(half_rows_per_core, MAX_TASK_ROWS))
    return {
        key: row_count
        for key, row_count in row_counts.items()
        if row_count >= threshold
    }
