"""Batch job that imports edge updates from CSV and JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kinpath.functions.ids import is_valid_edge
from kinpath.parallel import run_concurrently
from kinpath.sources.edge_files import (
    EdgeFiles,
    get_latest_edges_with_counts,
    edge_records,
    build_import_report,
    get_quarantined_records,
)
from kinpath.sources.edge_log import NullParentPolicy
from kinpath.sources.text_records import ORIGINAL_COLUMN
from kinpath.storage.scratch import cleans_up, materialize
from kinpath.storage.tables import VersionedTable


@cleans_up
def import_edge_files(
    spark: SparkSession,
    inputs: EdgeFiles,
    output: str,
    null_parent: NullParentPolicy = "root",
) -> DataFrame:
    """Overwrite ``edges`` from update files and quarantine invalid records in ``rejected``.

    Each line is parsed once. Returns an import report that accounts for every record.
    """
    raw_text_if_invalid = when(~is_valid_edge(), col(ORIGINAL_COLUMN))
    records = materialize(
        edge_records(spark, inputs).withColumn(ORIGINAL_COLUMN, raw_text_if_invalid)
    )
    edges, rejected = run_concurrently(
        spark,
        lambda: VersionedTable(spark, f"{output}/edges").replace(
            get_latest_edges_with_counts(records, null_parent)
        ),
        lambda: VersionedTable(spark, f"{output}/rejected").replace(
            get_quarantined_records(records)
        ),
    )
    return build_import_report(edges, rejected)
