"""Propagate published lineages one level, from parents to their children."""

from pyspark.sql import DataFrame

from kinpath.functions.lineages import is_own_ancestor
from kinpath.operators.child_sets import (
    explode_child_sets,
    members,
    memberships,
    set_sizes,
)
from kinpath.operators.joins import skew_join


def join_children_with_lineage(child_feed: DataFrame, lineages: DataFrame) -> DataFrame:
    """Return ``id, child_id, lineage`` for ids with a lineage and a (possibly empty) child set."""
    child_memberships = memberships(child_feed)
    parents = set_sizes(child_memberships).join(
        lineages.selectExpr("id AS parent_id", "lineage"), "parent_id"
    )
    exploded = explode_child_sets(child_memberships, parents, like=child_feed)
    return exploded.selectExpr("parent_id AS id", "child_id", "lineage")


def guard_cycles(child_feed: DataFrame, lineages: DataFrame) -> DataFrame:
    """Return ``id, lineage, child_count, blocked`` for each parent.

    A parent that appears in its own lineage is blocked from propagating it.
    """
    child_counts = set_sizes(memberships(child_feed)).withColumnRenamed(
        "parent_id", "id"
    )
    parents = lineages.selectExpr("id", "lineage").join(child_counts, "id")
    return parents.withColumn("blocked", is_own_ancestor())


def propagate_lineages(child_feed: DataFrame, lineages: DataFrame) -> DataFrame:
    """Derive a lineage for each child of an unblocked parent and flag whether it changed."""
    unblocked_parents = lineages.where(~is_own_ancestor()).selectExpr(
        "id AS parent_id", "array_append(lineage, id) AS lineage"
    )
    propagated = skew_join(
        members(memberships(child_feed)),
        unblocked_parents,
        "parent_id",
        like=child_feed,
    )
    published = lineages.selectExpr("id AS child_id", "lineage AS published")
    return skew_join(
        propagated, published, "child_id", "left", like=child_feed
    ).selectExpr(
        "child_id AS id",
        "parent_id",
        "lineage",
        "NOT lineage <=> published AS is_change",
    )
