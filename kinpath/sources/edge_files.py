"""Ingest edge updates from CSV or JSON Lines files."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from kinpath.operators.latest import aggregate_by
from kinpath.sources.catalog import EDGE_RECORDS
from kinpath.sources.edge_log import (
    NullParentPolicy,
    get_accepted_updates,
    get_rejected_updates,
)
from kinpath.sources.text_records import (
    FAULT_COLUMN,
    ORIGINAL_COLUMN,
    TextFormat,
    text_format,
)

EdgeFiles = Mapping[str, str | TextFormat]
"""Mapping from input path to file format."""

IMPORTED_EDGE_SCHEMA = (
    "child_id STRING, parent_id STRING, seq BIGINT, record_count BIGINT"
)
QUARANTINE_SCHEMA = (
    f"outcome STRING, reason STRING, {ORIGINAL_COLUMN} STRING, location STRING"
)


def edge_records(
    spark: SparkSession, inputs: EdgeFiles, *, as_stream: bool = False
) -> DataFrame:
    """Read all ``inputs`` recursively, keeping malformed records and adding ``location``."""
    if not inputs or not all(map(text_format, inputs.values())):
        raise ValueError(
            f"expected locations of CSV or JSON lines, but got {dict(inputs)}"
        )
    load = EDGE_RECORDS.stream if as_stream else EDGE_RECORDS.read
    input_dfs = (
        load(spark, path, file_format, recursiveFileLookup="true").withColumn(
            "location", lit(path)
        )
        for path, file_format in inputs.items()
    )
    return reduce(DataFrame.union, input_dfs)


def get_quarantined_records(records: DataFrame) -> DataFrame:
    """Return records that fail parsing (``malformed``) or validation (``invalid``)."""
    outcome = f"IF({FAULT_COLUMN} IS NULL, 'invalid', 'malformed') AS outcome"
    return get_rejected_updates(records).selectExpr(
        outcome, "reason", ORIGINAL_COLUMN, "location"
    )


def get_latest_edges_with_counts(
    records: DataFrame,
    null_parent: NullParentPolicy = "root",
    previous_edges: DataFrame | None = None,
) -> DataFrame:
    """Return each child's latest accepted record by ``seq``, with its accepted ``record_count``.

    Ties on ``seq`` go to the greatest parent id. For incremental runs, ``previous_edges`` must
    include this function's previous output for the same children, which is merged into the result.
    """
    updates = get_accepted_updates(records, null_parent).selectExpr(
        "child_id", "parent_id", "seq", "bigint(NULL) AS record_count"
    )
    edges = aggregate_by(
        (
            updates
            if previous_edges is None
            else updates.union(previous_edges.select(updates.columns))
        ),
        ["child_id"],
        last="max(struct(seq, parent_id))",
        counted="coalesce(max(record_count), 0)",
        added="count_if(record_count IS NULL)",
    )
    return edges.where("added > 0").selectExpr(
        "child_id", "last.parent_id", "last.seq", "counted + added AS record_count"
    )


def build_import_report(edges: DataFrame, rejected: DataFrame) -> DataFrame:
    """Build a report of the accepted edges and the rejected record count per outcome.

    The columns are ``outcome, child_id, parent_id, seq, record_count``.
    """
    rejected_counts = rejected.groupBy("outcome").agg(expr("count(*) AS record_count"))
    accepted = edges.selectExpr("'accepted' AS outcome", "*")
    return accepted.unionByName(rejected_counts, allowMissingColumns=True)
