"""Serialize and deserialize rows for Spark's Kafka connector. Keys are ids and values are JSON."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, to_json

from kinpath.operators.latest import get_latest_records

# Offsets are only unique within a partition, so the record number combines offset and partition.
MAX_PARTITIONS = 1 << 16
_RECORD_NUMBER = f"""IF(partition < {MAX_PARTITIONS}, offset * {MAX_PARTITIONS} + partition,
                       raise_error('a topic may have {MAX_PARTITIONS} partitions at most'))"""

# Large child sets are split into parts. For every part after the first, the key is suffixed with
# this byte, which never occurs in valid UTF-8, and the part number.
_PART_SEPARATOR = "X'FF'"

_LINEAGE_VALUE_SCHEMA = "lineage ARRAY<STRING>, status STRING"


def records_from_topic(messages: DataFrame) -> DataFrame:
    """Convert messages to source records.

    A child's updates share a partition, so they are ordered by offset.
    """
    return messages.selectExpr(
        f"{_RECORD_NUMBER} AS record_offset",
        "key AS record_key",
        "value AS record_value",
        "timestamp AS sent_at",
    )


def lineages_to_topic(lineages: DataFrame) -> DataFrame:
    """Encode ``id, lineage, status`` rows as messages keyed by id, safe for log compaction."""
    return _encode(lineages, "binary(id)", "lineage", "status")


def lineage_feed_from_topic(messages: DataFrame) -> DataFrame:
    """Decode messages written by ``lineages_to_topic`` into a lineage feed. Supports streaming."""
    return messages.selectExpr(
        f"{_RECORD_NUMBER} AS record_offset",
        "string(key) AS id",
        f"from_json(string(value), '{_LINEAGE_VALUE_SCHEMA}').lineage AS lineage",
        "timestamp AS published_at",
    )


def lineages_from_topic(messages: DataFrame) -> DataFrame:
    """Return the latest published ``id, lineage, status`` for each id."""
    return _decode(
        _get_latest_messages(messages), "string(key) AS id", _LINEAGE_VALUE_SCHEMA
    )


def parent_changes_to_topic(changes: DataFrame) -> DataFrame:
    """Encode each child's latest change as a message keyed by child, safe for log compaction."""
    latest_changes = get_latest_records(changes, ["child_id"], "seq")
    return _encode(
        latest_changes, "binary(child_id)", "seq", "old_parent_id", "new_parent_id"
    )


def parent_changes_from_topic(messages: DataFrame) -> DataFrame:
    """Return ``child_id, seq, old_parent_id, new_parent_id`` for each child's latest change."""
    value_schema = "seq BIGINT, old_parent_id STRING, new_parent_id STRING"
    return _decode(
        _get_latest_messages(messages), "string(key) AS child_id", value_schema
    )


def child_transitions_to_topic(transitions: DataFrame) -> DataFrame:
    """Encode additions and removals as messages keyed by parent. ``seq`` defines their order."""
    return _encode(transitions, "binary(parent_id)", "seq", "child_id", "is_add")


def child_transitions_from_topic(messages: DataFrame) -> DataFrame:
    """Decode every message into ``parent_id, seq, child_id, is_add``."""
    value_schema = "seq BIGINT, child_id STRING, is_add BOOLEAN"
    return _decode(messages, "string(key) AS parent_id", value_schema)


def child_sets_to_topic(parts: DataFrame) -> DataFrame:
    """Encode the ``parent_id, part, children`` rows of changed sets, safe for log compaction."""
    key_expr = f"binary(parent_id) || IF(part = 0, X'', {_PART_SEPARATOR} || binary(string(part)))"
    return _encode(parts, key_expr, "children")


def child_sets_from_topic(messages: DataFrame) -> DataFrame:
    """Explode the latest sets into ``parent_id, child_id``, with a null child for empty sets."""
    parent_id_expr = (
        f"substring_index(string(key), string({_PART_SEPARATOR}), 1) AS parent_id"
    )
    parts = _decode(
        _get_latest_messages(messages), parent_id_expr, "children ARRAY<STRING>"
    )
    child_sets = parts.groupBy("parent_id").agg(
        expr("every(size(children) = 0) AS is_empty")
    )
    members = parts.selectExpr("parent_id", "explode(children) AS child_id")
    return members.unionByName(
        child_sets.where("is_empty").drop("is_empty"), allowMissingColumns=True
    )


def _encode(df: DataFrame, key_expr: str, *value_columns: str) -> DataFrame:
    value = to_json(struct(*value_columns), {"ignoreNullFields": "false"})
    return df.select(expr(key_expr).alias("key"), value.cast("binary").alias("value"))


def _decode(messages: DataFrame, key_expr: str, value_schema: str) -> DataFrame:
    parsed = messages.selectExpr(
        key_expr, f"from_json(string(value), '{value_schema}') AS value"
    )
    return parsed.select(parsed.columns[0], "value.*")


def _get_latest_messages(messages: DataFrame) -> DataFrame:
    return get_latest_records(
        messages.select("key", "value", "offset"), ["key"], "offset"
    )
