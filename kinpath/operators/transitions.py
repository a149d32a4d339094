"""Parent changes per child, and the resulting additions and removals per parent."""

from pyspark.sql import DataFrame

from kinpath.functions.ids import is_self_parent
from kinpath.operators.ordered import OrderedRows, lead_scan, max_before, lag_scan

_CHANGE_COLUMNS = ("seq", "child_id", "old_parent_id", "parent_id AS new_parent_id")


def with_old_parent(updates: DataFrame) -> OrderedRows:
    """Order each child's distinct updates and add the previous parent as ``old_parent_id``.

    Self-parent updates are excluded: they mark a node as undefined without assigning a parent.
    """
    ordered = OrderedRows.by(updates.where(~is_self_parent()), ["child_id"], "seq")
    return ordered.scan(old_parent_id=lag_scan("parent_id"))


def get_ordered_changes(updates: DataFrame) -> OrderedRows:
    """Filter ``with_old_parent`` to the updates that change the parent."""
    return with_old_parent(updates).where("NOT old_parent_id <=> parent_id")


def get_prior_parents(updates: DataFrame) -> DataFrame:
    """Return ``seq, child_id, old_parent_id, new_parent_id`` for each non-self-parent update."""
    return with_old_parent(updates).rows.selectExpr(*_CHANGE_COLUMNS)


def parent_changes(updates: DataFrame) -> DataFrame:
    """Return the rows of ``get_prior_parents`` that first assign or change a child's parent."""
    return get_ordered_changes(updates).rows.selectExpr(*_CHANGE_COLUMNS)


def get_incremental_parent_changes(
    applied_updates: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute ``parent_changes`` for a batch, given at least each child's last applied update.

    Late updates, which are not newer than all of the child's ``applied_updates``, are skipped.
    """
    columns = ("seq", "child_id", "parent_id")
    batch = updates.where(~is_self_parent()).selectExpr(*columns, "seq AS position")
    # Applied updates get a null position, so they sort first regardless of seq.
    combined = batch.unionByName(
        applied_updates.selectExpr(*columns), allowMissingColumns=True
    )
    return (
        OrderedRows.by(combined, ["child_id"], "position", prefer="seq", like=batch)
        .scan(taken=max_before("struct(seq, parent_id)"))
        .where("position IS NOT NULL")
        .where("taken IS NULL OR (seq > taken.seq AND parent_id != taken.parent_id)")
        .define(old_parent_id="taken.parent_id")
        .rows.selectExpr(*_CHANGE_COLUMNS)
    )


def child_transitions(changes: DataFrame) -> DataFrame:
    """Unpivot each change into a removal from the old parent, if any, and an addition to the new.

    Returns ``seq, parent_id, child_id, is_add``.
    """
    unpivot_expr = (
        "stack(2, old_parent_id, false, new_parent_id, true) AS (parent_id, is_add)"
    )
    transitions = changes.selectExpr("seq", "child_id", unpivot_expr).where(
        "parent_id IS NOT NULL"
    )
    return transitions.selectExpr("seq", "parent_id", "child_id", "is_add")


def build_parent_intervals(updates: DataFrame) -> DataFrame:
    """Build the validity intervals of each child's parent (SCD Type 2), including self-parents."""
    return (
        OrderedRows.by(updates, ["child_id"], "seq")
        .runs("parent_id", before="old_parent_id", length="update_count")
        .scan(to_seq=lead_scan("seq"), valid_to=lead_scan("sent_at"))
        .rows.selectExpr(
            "child_id",
            "parent_id",
            "seq AS from_seq",
            "to_seq",
            "sent_at AS valid_from",
            "valid_to",
            "update_count",
        )
    )
