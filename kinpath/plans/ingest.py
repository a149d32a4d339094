"""Ingestion queries on raw input: keyed records and text lines of edge pairs."""

from pyspark.sql import DataFrame, SparkSession

from kinpath.jobs.pair_files import import_lines, merge_lines, split_lines, store_edges
from kinpath.jobs.records import compact_source, decode_source, quarantine_source
from kinpath.sources.catalog import EDGE_LOG, PAIR_LINES, SOURCE_RECORDS
from kinpath.storage.scratch import new_scratch_path

_AS_HEX = ("hex(record_key) AS key_hex", "hex(record_value) AS value_hex")


def edge_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the valid source records into an update log."""
    return decode_source(
        spark, SOURCE_RECORDS.path_in(data_dir), new_scratch_path(spark, "decoded")
    )


def edge_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected source records with the rejection reason and hex-encoded key and value."""
    output_path = new_scratch_path(spark, "quarantine")
    rejected = quarantine_source(spark, SOURCE_RECORDS.path_in(data_dir), output_path)
    return rejected.selectExpr("record_offset", "reason", *_AS_HEX)


def source_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest source record per key, which is all a cold start needs to replay."""
    output_path = new_scratch_path(spark, "compacted")
    compacted = compact_source(spark, SOURCE_RECORDS.path_in(data_dir), output_path)
    return compacted.selectExpr(*_AS_HEX, "record_offset", "sent_at")


def edge_pairs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse complete lines into pairs, and emit one row with ``pair_no`` 0 per incomplete line."""
    output_path = new_scratch_path(spark, "pairs")
    pairs, incomplete_lines = split_lines(
        spark, PAIR_LINES.path_in(data_dir), output_path
    )
    rejected = incomplete_lines.selectExpr(
        "line_no", "0 AS pair_no", "false AS accepted"
    )
    return pairs.selectExpr("*", "true AS accepted").unionByName(
        rejected, allowMissingColumns=True
    )


def pair_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lineages of the hierarchy defined by the pair file."""
    return import_lines(
        spark, PAIR_LINES.path_in(data_dir), new_scratch_path(spark, "import")
    )


def pair_file_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pair file into the edge log's current edges and return each child's outcome."""
    output_path = new_scratch_path(spark, "merge")
    store_edges(spark, EDGE_LOG.path_in(data_dir), output_path)
    return merge_lines(spark, PAIR_LINES.path_in(data_dir), output_path)
