"""Reserved ids and validation rules for edge updates."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Reserved ids: ROOT is the parent of a top-level node, and UNDEFINED is the first element of a
# lineage that does not reach a root.
ROOT = "__root__"
UNDEFINED = "__undef__"


def parent_or_root() -> Column:
    """Return ``parent_id``, or ``ROOT`` if it is null."""
    return expr(f"coalesce(parent_id, '{ROOT}')")


def is_self_parent() -> Column:
    """Return whether a child is its own parent, using null-safe equality."""
    return expr("child_id <=> parent_id")


def is_valid_edge() -> Column:
    """Return whether ``reject_reason`` is null, as a predicate that file sources can push down."""
    return expr(
        f"child_id IS NOT NULL AND child_id NOT IN ('{ROOT}', '{UNDEFINED}') "
        f"AND NOT parent_id <=> '{UNDEFINED}'"
    )


def reject_reason() -> Column:
    """Return the rejection reason for a ``child_id``, ``parent_id`` row, or null if it is valid."""
    return expr(f"""CASE WHEN child_id IS NULL THEN 'null_child'
                 WHEN child_id IN ('{ROOT}', '{UNDEFINED}') THEN 'reserved_child'
                 WHEN parent_id = '{UNDEFINED}' THEN 'reserved_parent' END""")


def top_level_reason() -> Column:
    """Return the reason an ``id``, ``parent_id`` node has no ancestor, or null if it has one."""
    return expr(f"""CASE WHEN parent_id = '{ROOT}' THEN 'root'
                 WHEN parent_id = id THEN 'self_parent'
                 WHEN parent_id IS NULL THEN 'missing_parent' END""")


def effective_parent_id() -> Column:
    """Return ``parent_id``, or null if it is a reserved id or the node's own ``id``."""
    return expr(
        f"CASE WHEN parent_id NOT IN ('{ROOT}', '{UNDEFINED}', id) THEN parent_id END"
    )
