"""Propagate catalog attributes down the hierarchy.

Details are joined to each node once and carried through the ancestor traversal, which avoids
joining a node to the details of every ancestor. Nodes that reach no top-level node are excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join

from kinpath.operators.climb import joined, nearest, steps_to_nearest
from kinpath.operators.lineage import IS_ROOTED, fold_to_top


def _with_detail(
    nodes: DataFrame, details: DataFrame, column: str, condition: str
) -> DataFrame:
    return nodes.join(
        details.where(condition).selectExpr("category_id AS id", column), "id", "left"
    )


def build_breadcrumbs(
    nodes: DataFrame, details: DataFrame, separator: str = " > "
) -> DataFrame:
    """Return ``id, breadcrumb, is_rooted``, joining names top-down. Unnamed nodes use their id."""
    enriched = _with_detail(nodes, details, "display_name", "display_name != ''")
    resolved = fold_to_top(
        enriched,
        labels=(joined, "array(coalesce(display_name, id))"),
        is_rooted=IS_ROOTED,
    )
    return resolved.select(
        "id", array_join("labels", separator).alias("breadcrumb"), "is_rooted"
    )


def inherited_owners(nodes: DataFrame, details: DataFrame) -> DataFrame:
    """Resolve ``id, owner_team, source_id, distance`` from a node or its nearest owned ancestor."""
    enriched = _with_detail(nodes, details, "owner_team", "owner_team IS NOT NULL")
    source = (
        "struct(nvl2(owner_team, id, NULL) AS found, nvl2(owner_team, 0L, 1L) AS steps)"
    )
    resolved = fold_to_top(
        enriched, owner_team=(nearest, "owner_team"), source=(steps_to_nearest, source)
    )
    distance = "nvl2(source.found, source.steps, NULL) AS distance"
    return resolved.selectExpr(
        "id", "owner_team", "source.found AS source_id", distance
    )


def visible_hierarchy(nodes: DataFrame, details: DataFrame) -> DataFrame:
    """Return visible nodes with their visible ancestors and the number of hidden ones skipped."""
    enriched = _with_detail(nodes, details, "is_hidden", "is_hidden")
    resolved = fold_to_top(
        enriched, "is_hidden", shown=(joined, "IF(is_hidden, array(), array(id))")
    )
    return resolved.where("is_hidden IS NULL").selectExpr(
        "id",
        "try_element_at(shown, -2) AS visible_parent_id",
        "slice(shown, 1, size(shown) - 1) AS visible_ancestors",
        "depth + 1 - size(shown) AS skipped",
    )
