"""Batch jobs that decode, quarantine and compact raw source records."""

from pyspark.sql import DataFrame, SparkSession

from kinpath.sources.catalog import SOURCE_RECORDS, FileFormat
from kinpath.sources.records import (
    compact_records,
    decode_records,
    get_rejected_records,
)
from kinpath.storage.tables import VersionedTable


def decode_source(
    spark: SparkSession,
    records_path: str,
    output: str,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Decode valid records and write them as a log of ``seq, child_id, parent_id``."""
    records = SOURCE_RECORDS.read(spark, records_path, file_format)
    return VersionedTable(spark, output).replace(decode_records(records))


def quarantine_source(
    spark: SparkSession,
    records_path: str,
    output: str,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Quarantine invalid records byte for byte so they can be corrected and resubmitted."""
    records = SOURCE_RECORDS.read(spark, records_path, file_format)
    return VersionedTable(spark, output).replace(get_rejected_records(records))


def compact_source(spark: SparkSession, records_path: str, output: str) -> DataFrame:
    """Write the latest record per key, replacing the previous log only once the write completes."""
    return VersionedTable(spark, output).replace(
        compact_records(SOURCE_RECORDS.read(spark, records_path))
    )
