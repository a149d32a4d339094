"""Skew-resistant joins that stay balanced when one key has a large share of the rows."""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from kinpath.operators.hot_keys import HotKeys, estimate_size_bytes
from kinpath.settings import BUSY_NODE_SPANS, KEY_FILTER_BYTES, SMALL_TABLE_BYTES
from kinpath.storage.scratch import materialize, materialize_with_metrics

BROADCAST_ROW_OVERHEAD = 32

# Each value takes one word in its row or array; variable-length values are padded to whole words.
_WORD_BYTES = 8
_SPANS_PER_PERIOD = 16
# With 64-bit words, these settings give the Bloom filter a false positive rate of about 1%.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 4
_STORED_KEY_BYTES = 32


def is_small(table: DataFrame) -> bool:
    """Return whether a file-backed table is small enough to broadcast."""
    return estimate_size_bytes(table) <= SMALL_TABLE_BYTES.get(table.sparkSession)


def measure_for_broadcast(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run ``materialize_with_metrics`` and add ``is_light``: whether the table can be broadcast.

    The check uses the estimated in-memory size. File size is a poor proxy for that when arrays
    repeat across rows, as lineages do.
    """
    row_bytes_sql = " + ".join(
        _estimated_bytes_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    table, metrics = materialize_with_metrics(
        rows, _bytes=f"sum({row_bytes_sql} + {BROADCAST_ROW_OVERHEAD})", **aggregates
    )
    can_broadcast = (metrics["_bytes"] or 0) < SMALL_TABLE_BYTES.get(rows.sparkSession)
    return table, {**metrics, "is_light": can_broadcast}


def _estimated_bytes_sql(value: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates the in-memory size of a value in bytes."""
    if isinstance(data_type, StructType):
        content_bytes_sql = " + ".join(
            _estimated_bytes_sql(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        content_bytes_sql = f"{2 * _WORD_BYTES}L * array_size({value})"
        if isinstance(data_type.elementType, StringType):
            content_bytes_sql += f" + octet_length(concat_ws('', {value}))"
    elif isinstance(data_type, (StringType, BinaryType)):
        content_bytes_sql = f"octet_length({value})"
    else:
        return f"{_WORD_BYTES}L"
    return f"{_WORD_BYTES}L + coalesce({content_bytes_sql}, 0)"


def matching(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``rows`` to the keys of ``others``, broadcasting the keys if they are small."""
    key_bytes_sql = " + ".join(f"octet_length(string({key}))" for key in keys)
    filter_keys, metrics = materialize_with_metrics(
        others.selectExpr(*keys).distinct(),
        bytes=f"coalesce(sum({key_bytes_sql} + {BROADCAST_ROW_OVERHEAD}), 0)",
    )
    if metrics["bytes"] <= KEY_FILTER_BYTES.get(rows.sparkSession):
        return rows.join(broadcast(filter_keys), list(keys), "left_semi")
    return skew_join(rows, filter_keys, keys, "left_semi")


def sifted(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key is in ``others``, plus false positives, without shuffling them.

    Broadcasts a Bloom filter instead of the keys. Its size is capped, so the false positive rate
    rises once the keys exceed its capacity. ``others`` is scanned twice.
    """
    # Hashes depend on the data type, so the key types must match on both sides.
    filter_keys = others.select(
        *(col(key).cast(rows.schema[key].dataType) for key in keys)
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    (num_keys,) = filter_keys.selectExpr(f"approx_count_distinct({key_hash})").first()
    max_words = KEY_FILTER_BYTES.get(rows.sparkSession) // BROADCAST_ROW_OVERHEAD
    num_words = max(1, min(max_words, num_keys // _KEYS_PER_WORD))
    word_index = f"pmod(shiftright({key_hash}, {6 * _BITS_PER_KEY}), {num_words})"
    bit_positions = (
        f"int(shiftright({key_hash}, {6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    )
    mask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    bloom = filter_keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    might_contain = expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0")
    return rows.join(broadcast(bloom), might_contain, "left_semi")


def has_common_key(large_df: DataFrame, small_df: DataFrame, key: str) -> bool:
    """Return whether two tables share a key. Only the keys of ``small_df`` may be broadcast."""
    return not join_lookup_table(
        large_df.select(key), small_df.select(key), key, "left_semi"
    ).isEmpty()


def fits_in_bloom_filter(keys: DataFrame) -> bool:
    """Return whether a table of keys is expected to fit in the Bloom filter used by ``sifted``."""
    max_words = KEY_FILTER_BYTES.get(keys.sparkSession) // BROADCAST_ROW_OVERHEAD
    return estimate_size_bytes(keys) < max_words * _KEYS_PER_WORD * _STORED_KEY_BYTES


def prefilter_by_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``stored`` rows whose key is in ``batch``.

    Unmatched rows are kept when filtering them out would cost as much as processing them.
    """
    batch_keys = batch.select(*keys)
    if is_small(stored) or estimate_size_bytes(stored) < estimate_size_bytes(
        batch_keys
    ):
        return stored
    return (sifted if fits_in_bloom_filter(batch_keys) else matching)(
        stored, batch_keys, keys
    )[stored.columns]


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    where: str = "true",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with few rows per key, salting any hot keys.

    Supports inner, left, semi and anti joins. The facts of a hot key are spread over many tasks,
    and only that key's lookup rows are replicated to each. ``where`` is an additional join
    condition. ``like`` is sampled for hot keys instead of ``facts``: pass a table with the same
    skew when the facts are expensive to compute.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hot_keys = HotKeys.find(facts if like is None else like, keys)
    if hot_keys:
        is_hot = hot_keys.test(keys)
        salt = f"pmod(hash({', '.join(facts.columns)}), {hot_keys.pieces})"
        facts = facts.selectExpr("*", f"IF({is_hot}, {salt}, 0) AS _salt")
        salts = f"sequence(0, IF({is_hot}, {hot_keys.pieces - 1}, 0))"
        lookup = lookup.selectExpr("*", f"explode({salts}) AS _salt")
        keys.append("_salt")
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(
        [*(f"{key} = {alias}" for key, alias in key_aliases.items()), f"({where})"]
    )
    joined = facts.join(lookup.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.drop("_salt", *key_aliases.values())


def join_lookup_table(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join a materialized lookup table if it is small; otherwise use ``skew_join``."""
    if is_small(lookup):
        return facts.join(broadcast(lookup), on, how)
    return skew_join(facts, lookup, on, how)


class Span(NamedTuple):
    """SQL expressions for the start and end of a time interval, both inclusive."""

    first: str
    last: str

    def overlaps(self, other: "Span") -> str:
        return f"{self.first} <= {other.last} AND {other.first} <= {self.last}"


def find_high_churn_keys(versions: DataFrame, on: str, start: str) -> DataFrame:
    """Return keys with many versions, with the time range and version count used to bucket them."""
    return (
        versions.groupBy(on)
        .agg(
            expr(f"min({start}) AS _begin"),
            expr(f"max({start}) AS _end"),
            expr("count(*) AS _versions"),
        )
        .where(f"_versions > {BUSY_NODE_SPANS.get(versions.sparkSession)}")
    )


def span_join(
    facts: DataFrame,
    fact_span: Span,
    versions: DataFrame,
    version_span: Span,
    on: str,
    how: str = "left",
) -> DataFrame:
    """Join each fact to the versions of its key whose ``version_span`` overlaps ``fact_span``.

    A plain range join would compare every fact of a key with every version of it. For high-churn
    keys, both sides are instead exploded into the time buckets they overlap and joined per bucket.
    For a left join, a fact that matches at all must match at the start of its span.
    """
    overlap = fact_span.overlaps(version_span)
    high_churn_keys, metrics = materialize_with_metrics(
        find_high_churn_keys(versions, on, version_span.first), keys="count(*)"
    )
    if not metrics["keys"]:
        return skew_join(facts, versions, on, how, where=overlap)

    def bucket_sql(time: str) -> str:
        num_buckets = f"_versions DIV {_SPANS_PER_PERIOD} + 1"
        return f"coalesce(width_bucket({time}, _begin, _end, {num_buckets}), 0)"

    def explode_buckets(rows: DataFrame, span: Span, start_flag_col: str) -> DataFrame:
        first = bucket_sql(span.first)
        last = bucket_sql(span.last)
        with_bounds = join_lookup_table(rows, high_churn_keys, on, "left")
        exploded = with_bounds.selectExpr(
            "*", f"posexplode(sequence({first}, {last})) AS (_nth, _period)"
        )
        return exploded.selectExpr(
            *rows.columns, "_period", f"_nth = 0 AS {start_flag_col}"
        )

    # Two spans may share several buckets, but only the first contains the start of either span.
    # Matching only in that bucket avoids duplicates.
    joined = skew_join(
        materialize(explode_buckets(facts, fact_span, "_fact_starts")),
        explode_buckets(versions, version_span, "_version_starts"),
        [on, "_period"],
        how,
        where=f"{overlap} AND (_fact_starts OR _version_starts)",
    )
    return joined.where("_fact_starts OR _version_starts").drop(
        "_period", "_fact_starts", "_version_starts"
    )
