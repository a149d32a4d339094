"""Compute the ancestors of every node."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinpath.functions.ids import ROOT, effective_parent_id
from kinpath.functions.lineages import lineage_status, lineage_segment
from kinpath.operators.climb import (
    Fold,
    fold_ancestors,
    joined,
    parent_flag_columns,
    topmost,
)
from kinpath.operators.edges import get_current_nodes


def build_lineages(updates: DataFrame) -> DataFrame:
    """Return ``id, lineage, status`` for every node referenced in ``updates``."""
    return with_status(
        resolve_lineages(build_lineage_links(get_current_nodes(updates)))
    )


def build_lineage_links(nodes: DataFrame) -> DataFrame:
    """Replace each node's ``parent_id`` with an ``up`` pointer and its own ``lineage`` segment."""
    return nodes.withColumns(
        {"up": effective_parent_id(), "lineage": lineage_segment()}
    ).drop("parent_id")


def resolve_lineages(
    links: DataFrame,
    other_folds: Mapping[str, Fold] | None = None,
    *,
    few_spans: bool = False,
) -> DataFrame:
    """Resolve the full ``lineage`` of each link, or set it to null on or below a cycle."""
    folded = fold_ancestors(
        links, {"lineage": joined, **(other_folds or {})}, few_spans=few_spans
    )
    resolved = folded.withColumn("lineage", expr("IF(reached, lineage, NULL)"))
    return resolved.drop("reached", "depth")


def with_status(lineages: DataFrame) -> DataFrame:
    return lineages.withColumn("status", lineage_status())


def fold_to_top(
    nodes: DataFrame, *extra_columns: str, **fold_specs: tuple[Fold, str]
) -> DataFrame:
    """Fold per-node values along the path from each node to its top-level node, inclusive.

    Each keyword pairs a fold with the SQL expression for a node's own value. Returns ``id``,
    ``extra_columns``, the folded values and ``depth`` for nodes that reach a top-level node.
    """
    value_exprs = [f"{value} AS {name}" for name, (_, value) in fold_specs.items()]
    columns = ["id", "up", *parent_flag_columns(nodes), *extra_columns, *value_exprs]
    links = nodes.withColumn("up", effective_parent_id()).selectExpr(*columns)
    folded = fold_ancestors(
        links, {name: fold for name, (fold, _) in fold_specs.items()}
    )
    return folded.where("reached").drop("reached")


# Predefined fold specs for ``fold_to_top``.
ANCESTORS = (joined, "IF(up IS NULL, array(), array(up))")
IS_ROOTED = (topmost, f"parent_id <=> '{ROOT}'")
TOP_ID = (topmost, "IF(up IS NULL, id, NULL)")


def with_ancestors(nodes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``id, ancestors, depth`` for nodes that reach a top-level node.

    ``ancestors`` excludes reserved ids.
    """
    return fold_to_top(nodes, *extra_columns, ancestors=ANCESTORS)
