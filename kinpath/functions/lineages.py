"""Column expressions for lineages: top-down arrays of ancestors, excluding the node itself."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from kinpath.functions.ids import ROOT, UNDEFINED

# Text format of a published lineage: the id followed by a delimited list of its ancestors.
DUMP_LINE_FORMAT = "ID %s has parents [%s]"
DUMP_SEPARATOR = ", "


def lineage_segment() -> Column:
    """Return the segment that an ``id``, ``parent_id`` node appends to its parent's lineage.

    For a top-level node this is the full lineage: empty under the root, otherwise ``[UNDEFINED]``.
    """
    return expr(f"""CASE WHEN parent_id = '{ROOT}' THEN array()
                 WHEN parent_id != id THEN array(parent_id)
                 ELSE array('{UNDEFINED}') END""")


def lineage_status() -> Column:
    """Classify ``lineage`` as ``rooted``, ``undefined`` or, if it is null, ``cycle``."""
    return expr(f"""CASE WHEN lineage IS NULL THEN 'cycle'
                 WHEN get(lineage, 0) = '{UNDEFINED}' THEN 'undefined'
                 ELSE 'rooted' END""")


def lineage_parent() -> Column:
    """Return the parent implied by ``lineage``: its last element, or ``ROOT`` if it is empty."""
    return expr(f"IF(size(lineage) = 0, '{ROOT}', try_element_at(lineage, -1))")


def is_own_ancestor() -> Column:
    """Return whether ``id`` appears in its own ``lineage``."""
    return expr("array_contains(lineage, id)")


def format_dump_line() -> Column:
    """Format ``id`` and ``lineage`` as a text dump line, or return null for a null lineage."""
    return expr(
        f"""CASE WHEN lineage IS NOT NULL THEN
            format_string('{DUMP_LINE_FORMAT}', id, array_join(lineage, '{DUMP_SEPARATOR}')) END"""
    )
