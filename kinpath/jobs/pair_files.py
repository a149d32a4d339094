"""Batch jobs that bulk load child-parent pairs from text lines."""

from pyspark.sql import DataFrame, SparkSession

from kinpath.operators.edges import get_current_edges, classify_merge_outcomes
from kinpath.operators.lineage import build_lineages
from kinpath.parallel import run_concurrently
from kinpath.sources.catalog import EDGE_LOG, PAIR_LINES
from kinpath.sources.edge_log import get_accepted_updates
from kinpath.sources.pair_lines import (
    get_accepted_pairs,
    get_incomplete_lines,
    pair_updates,
    parse_pairs,
    read_text,
    get_rejected_input,
)
from kinpath.state.keyed import KeyedTable
from kinpath.storage.scratch import cleans_up, materialize_with_metrics
from kinpath.storage.tables import VersionedTable

_IS_EDGE_CHANGE = "outcome IN ('inserted', 'moved')"


def split_lines(
    spark: SparkSession, lines_path: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Split the input into parsed pairs and incomplete lines, then write and return both."""
    lines = PAIR_LINES.read(spark, lines_path)
    pairs, incomplete_lines = run_concurrently(
        spark,
        lambda: VersionedTable(spark, f"{output}/pairs").replace(parse_pairs(lines)),
        lambda: VersionedTable(spark, f"{output}/rejected").replace(
            get_incomplete_lines(lines)
        ),
    )
    return pairs, incomplete_lines


@cleans_up
def import_lines(spark: SparkSession, lines_path: str, output: str) -> DataFrame:
    """Import pair lines into ``updates``, ``rejected`` and ``lineages``; return the lineages."""
    return _import_lines(spark, PAIR_LINES.read(spark, lines_path), output)


@cleans_up
def import_text(spark: SparkSession, text_path: str, output: str) -> DataFrame:
    """Import plain text files in filename order, with the same outputs as ``import_lines``."""
    return _import_lines(spark, read_text(spark, text_path), output)


def _import_lines(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    def write_lineages() -> DataFrame:
        pairs = VersionedTable(spark, f"{output}/updates").replace(
            get_accepted_pairs(lines)
        )
        return VersionedTable(spark, f"{output}/lineages").replace(
            build_lineages(pair_updates(pairs))
        )

    lineages, _ = run_concurrently(
        spark,
        write_lineages,
        lambda: VersionedTable(spark, f"{output}/rejected").replace(
            get_rejected_input(lines)
        ),
    )
    return lineages


def adjacency_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the current edges table in ``output``, used by ``store_edges`` and ``merge_lines``."""
    return KeyedTable(
        spark, f"{output}/edges", "child_id STRING, parent_id STRING", ["child_id"]
    )


def store_edges(spark: SparkSession, log_path: str, output: str) -> None:
    """Upsert the current edges of an edge log into the adjacency table."""
    edges = get_current_edges(get_accepted_updates(EDGE_LOG.read(spark, log_path)))
    adjacency_table(spark, output).sync(edges)


def merge_lines(spark: SparkSession, lines_path: str, output: str) -> DataFrame:
    """Upsert pair lines into the adjacency table and return the merge outcome for each child."""
    lines = PAIR_LINES.read(spark, lines_path)
    table = adjacency_table(spark, output)

    def merge_edges() -> DataFrame:
        incoming_edges = get_current_edges(pair_updates(get_accepted_pairs(lines)))
        outcomes, metrics = materialize_with_metrics(
            classify_merge_outcomes(table.read(), incoming_edges),
            altered=f"count_if({_IS_EDGE_CHANGE})",
        )
        if metrics["altered"]:
            table.upsert(table.next_batch_id(), outcomes.where(_IS_EDGE_CHANGE))
        return outcomes

    outcomes, _ = run_concurrently(
        spark,
        merge_edges,
        lambda: VersionedTable(spark, f"{output}/rejected").replace(
            get_rejected_input(lines)
        ),
    )
    return outcomes
