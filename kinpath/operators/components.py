"""Connected components of a graph, treating edges as undirected."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinpath.functions.ids import ROOT
from kinpath.operators.climb import fold_ancestors, topmost
from kinpath.operators.joins import skew_join
from kinpath.operators.latest import aggregate_by
from kinpath.storage.scratch import materialize, materialize_with_metrics


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id, group_id`` for every endpoint of the ``a, b`` edges.

    ``group_id`` is the minimum id in the component. Each pass merges every node with its minimum
    neighbour (Boruvka's algorithm), so the number of unresolved nodes at least halves, regardless
    of path length or node degree. Ids may be of any orderable type.
    """
    mappings = []
    while True:
        mappings.append(_merge_min_neighbours(edges))
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, mappings[-1]), remaining="count(*)"
        )
        if not metrics["remaining"]:
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_ids = components.selectExpr("id AS group_id", "group_id AS final_id")
        components = skew_join(mapping, final_ids, "group_id", "left").selectExpr(
            "id", "coalesce(final_id, group_id) AS group_id"
        )
    return components


def _merge_min_neighbours(edges: DataFrame) -> DataFrame:
    """Group nodes by following minimum-neighbour pointers until two nodes point at each other."""
    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (id, other)")
    min_neighbours = materialize(
        aggregate_by(adjacency, ["id"], choice="min(nullif(other, id))")
    )
    next_hops = min_neighbours.selectExpr("id AS choice", "choice AS answer")
    forest = skew_join(min_neighbours, next_hops, "choice", "left").selectExpr(
        "id", "IF(answer = id AND id < choice, NULL, choice) AS up", "id AS group_id"
    )
    return materialize(
        fold_ancestors(forest, {"group_id": topmost}).select("id", "group_id")
    )


def _contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    labeled_edges = edges
    for endpoint in "ab":
        labels = components.selectExpr(
            f"id AS {endpoint}", f"group_id AS group_{endpoint}"
        )
        labeled_edges = skew_join(labeled_edges, labels, endpoint, like=edges)
    cross_component_edges = labeled_edges.where("group_a != group_b")
    return cross_component_edges.selectExpr(
        "least(group_a, group_b) AS a", "greatest(group_a, group_b) AS b"
    ).distinct()


def find_linked_groups(updates: DataFrame) -> DataFrame:
    """Return ``id, group_id, group_size`` for components over all historical child-parent edges."""
    edges = updates.selectExpr(
        "child_id AS a", f"IF(parent_id = '{ROOT}', child_id, parent_id) AS b"
    )
    components = materialize(find_connected_components(materialize(edges.distinct())))
    component_sizes = components.groupBy("group_id").agg(expr("count(*) AS group_size"))
    return skew_join(components, component_sizes, "group_id")
