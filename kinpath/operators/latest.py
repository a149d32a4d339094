"""Aggregate a log to one row per key. Partial aggregation before the shuffle handles hot keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def aggregate_by(df: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by ``keys`` and apply SQL aggregates that buffer strings, arrays or structs.

    Spark uses sort-based aggregation for these and compares the first eight bytes of the key before
    the rest. Ids often share a longer prefix, so a hash of the key is used as the leading sort key.
    """
    return _aggregate_by_hash(df, keys, aggregates).drop("_hash")


def aggregate_sorted(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate like ``aggregate_by``, but sort by the keys instead of their hash.

    The sort is slower, but similar ids stay adjacent in shuffle and output files and compress well.
    """
    agg_exprs = (
        expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    )
    return df.groupBy(*keys).agg(*agg_exprs)


def aggregate_cogrouped(
    keys: Sequence[str], *sides: tuple[DataFrame, Mapping[str, str]]
) -> DataFrame:
    """Aggregate two tables like ``aggregate_by`` and full outer join them with no extra shuffle."""
    left, right = (_aggregate_by_hash(df, keys, aggregates) for df, aggregates in sides)
    return left.join(right, ["_hash", *keys], "full").drop("_hash")


def _aggregate_by_hash(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    hashed = df.selectExpr("*", f"xxhash64({', '.join(keys)}) AS _hash")
    agg_exprs = (
        expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    )
    return hashed.groupBy("_hash", *keys).agg(*agg_exprs)


def get_latest_records(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest ``order`` for each key."""
    value_columns = ", ".join(column for column in df.columns if column not in keys)
    latest = aggregate_by(df, keys, _last=f"max_by(struct({value_columns}), {order})")
    return latest.selectExpr(*(c if c in keys else f"_last.{c}" for c in df.columns))
