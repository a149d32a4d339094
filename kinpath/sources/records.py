"""Raw key-value records: the key is the child id and the value is the parent id, both in UTF-8."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, when

from kinpath.functions.ids import reject_reason
from kinpath.operators.latest import get_latest_records
from kinpath.sources.catalog import SOURCE_RECORDS
from kinpath.sources.edge_log import NullParentPolicy, apply_null_parent_policy
from kinpath.sources.text_records import FAULT_COLUMN

REJECTED_RECORDS_SCHEMA = f"{SOURCE_RECORDS.schema}, reason STRING"


def _with_rejection_reason(records: DataFrame) -> DataFrame:
    decoded = records.selectExpr(
        "*",
        "CAST(record_key AS STRING) AS child_id",
        "CAST(record_value AS STRING) AS parent_id",
    )
    has_invalid_utf8 = expr(
        "child_id IS NOT NULL AND NOT (is_valid_utf8(child_id) AND is_valid_utf8(parent_id))"
    )
    reason = when(has_invalid_utf8, "bad_utf8").otherwise(reject_reason())
    return decoded.withColumn(
        "reason",
        coalesce(FAULT_COLUMN, reason) if FAULT_COLUMN in decoded.columns else reason,
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Decode valid records into ``seq, child_id, parent_id``. A null value yields a null parent."""
    accepted = _with_rejection_reason(records).where("reason IS NULL")
    return accepted.selectExpr("record_offset AS seq", "child_id", "parent_id")


def records_to_updates(
    records: DataFrame, null_parent: NullParentPolicy = "root"
) -> DataFrame:
    """Convert valid records to updates.

    ``null_parent`` controls whether a null value maps to the root or drops the record.
    """
    return apply_null_parent_policy(decode_records(records), null_parent)


def edge_log_to_records(log: DataFrame) -> DataFrame:
    """Encode edge log rows back into raw records, keeping ``sent_at`` and ``batch_no``."""
    record_exprs = (
        "seq record_offset",
        "binary(child_id) record_key",
        "binary(parent_id) record_value",
    )
    return log.selectExpr(*record_exprs, "sent_at", "batch_no")


def with_batch_no(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add each record's ``batch_no`` from ``arrivals``, defaulting to 0 if there is no match."""
    return records.join(arrivals, "record_offset", "left").fillna({"batch_no": 0})


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return invalid records with their original bytes and the rejection ``reason``."""
    return (
        _with_rejection_reason(records)
        .where("reason IS NOT NULL")
        .drop("child_id", "parent_id")
    )


def compact_records(records: DataFrame) -> DataFrame:
    """Return the latest record per non-null key. Null values are kept, as they mark root nodes."""
    return get_latest_records(
        records.where("record_key IS NOT NULL"), ["record_key"], "record_offset"
    )
