"""Aggregate values over subtrees in a logarithmic number of passes, without ancestor lists.

After each pass, a node holds the aggregate of all values less than one *stride* below it.
Propagating that to the ancestor one stride up doubles the stride without double-counting.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, explode_outer, expr

from kinpath.operators.climb import PrunedLinks, get_step_columns
from kinpath.operators.lineage import fold_to_top
from kinpath.storage.scratch import materialize, materialize_with_metrics


def materialize_tree_nodes(nodes: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize ``id, above, depth`` for the nodes that reach a top-level node."""
    return materialize(fold_to_top(nodes, "up AS above", *extra_cols))


def aggregate_subtrees(
    tree_nodes: DataFrame, values: DataFrame, combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate, for each ``ancestor_id``, the ``values`` of that node and all its descendants.

    ``tree_nodes`` comes from ``materialize_tree_nodes``, and ``values`` is keyed by its non-leaf
    nodes. ``combine`` reduces rows to one or a few per ``ancestor_id``, keeping the same columns.
    """
    parents = tree_nodes.selectExpr("above AS id").distinct()
    links = tree_nodes.where("above IS NOT NULL").selectExpr("id", "above AS up")
    table = materialize(links.join(parents, "id", "left_semi"))
    aggregated = combine(values)
    while True:
        links = table.select("id", "up").where("up IS NOT NULL")
        joined, hops = PrunedLinks(links, table).jump(crowded=False)
        receivers_sql = (
            f"array_compact(array(id_0, {', '.join(get_step_columns('up', hops - 1))}))"
        )
        table, metrics = materialize_with_metrics(
            joined.selectExpr(
                "id_0 AS id", f"up_{hops} AS up", f"{receivers_sql} AS receivers"
            ),
            unfinished="count(up)",
        )
        messages = aggregated.join(
            table.selectExpr("id ancestor_id", "receivers"), "ancestor_id", "left"
        )
        receiver_id = explode_outer(coalesce("receivers", array("ancestor_id")))
        aggregated = combine(
            messages.withColumn("ancestor_id", receiver_id).drop("receivers")
        )
        if not metrics["unfinished"]:
            return aggregated


def make_combiner(**aggregates: str) -> Callable[[DataFrame], DataFrame]:
    """Build a ``combine`` function that applies the given aggregate function to each column."""
    columns = [
        expr(f"{function}({name}) AS {name}") for name, function in aggregates.items()
    ]
    return lambda df: df.groupBy("ancestor_id").agg(*columns)
