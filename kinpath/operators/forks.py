"""Find lowest common ancestors (LCA) at any depth, without building full ancestor lists.

Trees are split into *depth bands* of a fixed height, and each node stores only its path within its
own band. The bands form a much shallower tree, which is solved first by recursion. That gives the
band containing the LCA and the nodes at which both paths enter it, so only two short paths remain
to be compared. Most hierarchies fit in a single band.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, col, expr, size

from kinpath.operators.joins import skew_join
from kinpath.operators.lineage import with_ancestors
from kinpath.settings import DEPTH_BAND_HEIGHT
from kinpath.storage.scratch import materialize, materialize_with_metrics

_ENDPOINTS = ("a", "b")


def find_lowest_common_ancestors(tree_nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``a, b, common_id, a_steps, b_steps`` for distinct ``a, b`` pairs in the same tree.

    ``tree_nodes`` is a materialized table of ``id, above, depth``. ``common_id`` is the deepest
    node at or above both endpoints, and the steps are the distances from each endpoint to it.
    """
    pairs = materialize(pairs.distinct())
    required_ids = tree_nodes.selectExpr("above AS id").union(
        pairs.selectExpr("explode(array(a, b))")
    )
    tree_nodes, metrics = materialize_with_metrics(
        tree_nodes.select("id", "above", "depth").join(
            required_ids.distinct(), "id", "left_semi"
        ),
        height="coalesce(max(depth), 0)",
    )
    result = branch_points = _find_branch_points(tree_nodes, pairs, metrics["height"])
    for id_col in (*_ENDPOINTS, "common_id"):
        depths = tree_nodes.selectExpr(f"id AS {id_col}", f"depth AS {id_col}_depth")
        result = skew_join(result, depths, id_col, like=branch_points)
    step_exprs = (f"{end}_depth - common_id_depth AS {end}_steps" for end in _ENDPOINTS)
    return result.selectExpr(*_ENDPOINTS, "common_id", *step_exprs)


def _find_branch_points(
    tree_nodes: DataFrame, pairs: DataFrame, height: int
) -> DataFrame:
    """Return ``a, b, common_id`` and ``to_a, to_b``: the LCA's child toward each end, if any."""
    band_height = DEPTH_BAND_HEIGHT.get(tree_nodes.sparkSession)
    band_nodes = tree_nodes.selectExpr(
        "id", f"IF(depth % {band_height} = 0, NULL, above) AS parent_id"
    )
    paths = materialize(
        with_ancestors(band_nodes).selectExpr(
            "id", "array_append(ancestors, id) AS path"
        )
    )
    if height < band_height:
        pair_entries = pairs.withColumns(
            {f"from_{end}": col(end) for end in _ENDPOINTS}
        )
        pair_entries = pair_entries.selectExpr(
            "*", "string(NULL) AS to_a", "string(NULL) AS to_b"
        )
    else:
        pair_entries = _with_common_band_entries(
            tree_nodes, paths, pairs, height, band_height
        )

    pair_paths = pair_entries
    for end in _ENDPOINTS:
        entry_paths = paths.toDF(f"from_{end}", f"path_{end}")
        pair_paths = skew_join(
            pair_paths, entry_paths, f"from_{end}", like=pair_entries
        )
    # The intersection of two paths from the same root is exactly their common prefix.
    pair_paths = pair_paths.withColumn(
        "shared", size(array_intersect("path_a", "path_b"))
    )
    child_exprs = (
        f"coalesce(get(path_{end}, shared), to_{end}) AS to_{end}" for end in _ENDPOINTS
    )
    connected = pair_paths.where("shared > 0")
    return materialize(
        connected.selectExpr(
            *_ENDPOINTS, "get(path_a, shared - 1) AS common_id", *child_exprs
        )
    )


def _with_common_band_entries(
    tree_nodes: DataFrame,
    paths: DataFrame,
    pairs: DataFrame,
    height: int,
    band_height: int,
) -> DataFrame:
    """Add the nodes at which each pair's paths enter their lowest common band.

    ``from_a`` is the entry node for ``a`` and ``to_a`` is its child on that path; same for ``b``.
    """
    # A band is identified by the id of its root node.
    node_bands = paths.selectExpr("id", "path[0] AS home")
    band_roots = tree_nodes.where(f"depth % {band_height} = 0").withColumnRenamed(
        "above", "entry"
    )
    bands = skew_join(band_roots, node_bands.toDF("entry", "above"), "entry", "left")
    bands = materialize(bands.withColumn("depth", expr(f"depth DIV {band_height}")))

    banded_pairs = pairs
    for end in _ENDPOINTS:
        banded_pairs = skew_join(
            banded_pairs, node_bands.toDF(end, f"home_{end}"), end, like=pairs
        )
    banded_pairs = materialize(banded_pairs)
    band_cols = ["home_a", "home_b"]
    distinct_band_pairs = materialize(
        banded_pairs.select(band_cols).distinct().toDF(*_ENDPOINTS)
    )
    band_entries = branch_points = _find_branch_points(
        bands.drop("entry"), distinct_band_pairs, height // band_height
    )
    for end in _ENDPOINTS:
        entries = bands.selectExpr(f"id AS to_{end}", f"entry AS entry_{end}")
        band_entries = skew_join(
            band_entries, entries, f"to_{end}", "left", like=branch_points
        )
    pair_entries = skew_join(
        banded_pairs,
        band_entries.withColumnsRenamed(dict(zip(_ENDPOINTS, band_cols))),
        band_cols,
    )
    entry_exprs = (f"coalesce(entry_{end}, {end}) AS from_{end}" for end in _ENDPOINTS)
    return materialize(
        pair_entries.selectExpr(*_ENDPOINTS, *entry_exprs, "to_a", "to_b")
    )
