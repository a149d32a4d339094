"""Find the strongly connected components of a directed graph of ``a, b`` edges."""

from pyspark.sql import DataFrame

from kinpath.operators.joins import skew_join, join_lookup_table
from kinpath.operators.latest import aggregate_by
from kinpath.storage.scratch import materialize, materialize_with_metrics


def prune_acyclic_edges(edges: DataFrame) -> DataFrame:
    """Return a materialized subset of the distinct ``edges`` that includes every edge on a cycle.

    An edge with no predecessor or no successor cannot be on a cycle. Such edges are pruned
    repeatedly for as long as each pass removes more than half of the remaining edges.
    """
    edges, previous_metrics = materialize_with_metrics(edges, rows="count(*)")
    while True:
        with_predecessor = skew_join(
            edges, edges.selectExpr("b AS a").distinct(), "a", "left_semi"
        )
        source_ids = edges.selectExpr("a AS b").distinct()
        edges, metrics = materialize_with_metrics(
            skew_join(with_predecessor, source_ids, "b", "left_semi", like=edges),
            rows="count(*)",
        )
        if not metrics["rows"] or 2 * metrics["rows"] >= previous_metrics["rows"]:
            return edges
        previous_metrics = metrics


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id, group_id`` component assignments covering at least every node on a cycle.

    Each node is labelled with the minimum node reachable forward and backward, ordered by hash. If
    the labels match, it belongs to that node's component. An edge whose endpoints differ on either
    label cannot be on a cycle. Removing those edges splits the rest of the graph into subgraphs,
    which are processed in the next iteration.
    """
    components = edges.selectExpr("a AS id", "a AS group_id").limit(0)
    while not (edges := prune_acyclic_edges(edges)).isEmpty():
        labels = materialize(_propagate_min_labels(edges))
        components = components.union(
            labels.where("ahead = behind").select("id", "ahead")
        )
        labelled_edges = edges
        unassigned = labels.where("ahead != behind")
        for endpoint in "ab":
            endpoint_labels = unassigned.selectExpr(
                f"id AS {endpoint}", f"struct(ahead, behind) AS label_{endpoint}"
            )
            labelled_edges = skew_join(
                labelled_edges, endpoint_labels, endpoint, like=edges
            )
        edges = labelled_edges.where("label_a = label_b").select("a", "b")
    return components


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Propagate minimum labels in both directions until convergence.

    In each pass a node reads the labels of its neighbours and, to converge faster, the label of its
    current minimum node (pointer jumping).
    """
    keys = ["is_forward", "id"]
    arcs = edges.selectExpr(
        "stack(2, true, a, b, false, b, a) AS (is_forward, id, asked)"
    )
    reachable = arcs.selectExpr(
        "is_forward", "stack(3, id, id, asked, asked, id, asked) AS (id, seen)"
    )
    candidates = reachable.selectExpr(
        *keys, "struct(xxhash64(seen) AS rank, seen AS id) AS label"
    )
    labels = materialize(aggregate_by(candidates, keys, label="min(label)"))
    while True:
        lookup_keys = arcs.union(labels.selectExpr(*keys, "label.id"))
        label_lookup = labels.selectExpr("is_forward", "id AS asked", "label")
        candidates = join_lookup_table(
            lookup_keys, label_lookup, ["is_forward", "asked"]
        ).unionByName(
            labels.selectExpr(*keys, "label", "label AS old"), allowMissingColumns=True
        )
        labels, metrics = materialize_with_metrics(
            aggregate_by(candidates, keys, label="min(label)", old="min(old)"),
            changed="count_if(label != old)",
        )
        if not metrics["changed"]:
            return aggregate_by(
                labels,
                ["id"],
                ahead="min(label.id) FILTER (WHERE is_forward)",
                behind="min(label.id) FILTER (WHERE NOT is_forward)",
            )
