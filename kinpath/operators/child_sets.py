"""Build each parent's set of direct children from add and remove events.

Sets are stored as one row per member rather than as an array, so they can grow to any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinpath.operators.joins import skew_join
from kinpath.operators.ordered import OrderedRows, lag_scan, sum_before


def memberships(transitions: DataFrame, order_col: str = "record_offset") -> DataFrame:
    """Return ``parent_id, child_id, is_member`` and the latest ``order_col`` for every pair seen.

    Removed members are kept as tombstones, so that emptied sets are retained and late-arriving
    additions can be detected.
    """
    valid_transitions = transitions.where(
        "parent_id IS NOT NULL AND child_id IS NOT NULL"
    )
    return valid_transitions.groupBy("parent_id", "child_id").agg(
        expr(f"max_by(is_add, {order_col}) AS is_member"),
        expr(f"max({order_col}) AS {order_col}"),
    )


def members(pairs: DataFrame) -> DataFrame:
    """Return ``parent_id, child_id`` for active memberships."""
    return pairs.where("is_member").selectExpr("parent_id", "child_id")


def set_sizes(pairs: DataFrame) -> DataFrame:
    """Compute ``parent_id, child_count`` from memberships, with 0 for an emptied set."""
    return pairs.groupBy("parent_id").agg(expr("count_if(is_member) AS child_count"))


def explode_child_sets(
    pairs: DataFrame, sets: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Expand ``sets`` to one row per member, or one row with a null ``child_id`` for an empty set.

    ``sets`` must have one row per ``parent_id`` and include a ``child_count`` column.
    """
    member_rows = skew_join(members(pairs), sets, "parent_id", like=like)
    return member_rows.unionByName(
        sets.where("child_count = 0"), allowMissingColumns=True
    )


def child_sets(feed: DataFrame) -> DataFrame:
    """Return ``parent_id, child_id, child_count`` for every member and every emptied set."""
    pairs = memberships(feed)
    return explode_child_sets(pairs, set_sizes(pairs), like=feed)


def child_count_history(feed: DataFrame) -> DataFrame:
    """Return the records that change a set, each with its ``delta`` and the resulting set size."""
    changes = (
        OrderedRows.by(feed, ["parent_id", "child_id"], "record_offset")
        .scan(was_member=lag_scan("is_add"))
        .where("is_add != coalesce(was_member, false)")
        .rows.selectExpr("record_offset", "parent_id", "IF(is_add, 1, -1) AS delta")
    )
    return (
        OrderedRows.by(changes, ["parent_id"], "record_offset", like=feed)
        .scan(size_before=sum_before("delta"))
        .rows.selectExpr(*changes.columns, "size_before + delta AS child_count")
    )
