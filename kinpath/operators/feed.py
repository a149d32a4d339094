"""Read, validate and repair a feed of published lineage versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kinpath.functions.ids import UNDEFINED
from kinpath.functions.lineages import lineage_parent
from kinpath.operators.child_sets import memberships
from kinpath.operators.joins import skew_join
from kinpath.operators.latest import aggregate_by, get_latest_records
from kinpath.operators.lineage import resolve_lineages
from kinpath.operators.ordered import OrderedRows

_HAS_PARENT = f"size(lineage) > 0 AND lineage != array('{UNDEFINED}')"


def compact_feed(feed: DataFrame) -> DataFrame:
    """Return the record with the highest offset for each id."""
    return get_latest_records(feed, ["id"], "record_offset")


def get_published_lineages(feed: DataFrame) -> DataFrame:
    """Return the latest published ``id, lineage`` for each id, without validating it."""
    # Joins would infer this filter. Making it explicit gives all consumers of the result the same
    # plan, so they reuse one shuffle.
    keyed_records = feed.where("id IS NOT NULL")
    return aggregate_by(keyed_records, ["id"], lineage="max_by(lineage, record_offset)")


def get_feed_changes(feed: DataFrame) -> DataFrame:
    """Return records that change a lineage, with the previous lineage and the repeat count."""
    return (
        OrderedRows.by(
            feed.selectExpr("record_offset", "id", "lineage"), ["id"], "record_offset"
        )
        .runs("lineage", before="old_lineage", length="records")
        .rows.selectExpr(
            "record_offset",
            "id",
            "old_lineage",
            "lineage",
            "records - 1 AS repeat_count",
        )
    )


def with_parent_id(lineages: DataFrame) -> DataFrame:
    """Keep the rows whose lineage has a parent, and add it as ``parent_id``."""
    return lineages.where(_HAS_PARENT).withColumn("parent_id", lineage_parent())


def audit_lineages(feed: DataFrame) -> DataFrame:
    """Return the latest lineages that contain their own id or do not extend their parent's."""
    published = get_published_lineages(feed)
    expected = published.selectExpr(
        "id AS parent_id", "array_append(lineage, id) AS expected"
    )
    return (
        skew_join(
            with_parent_id(published),
            expected,
            "parent_id",
            "left",
            like=with_parent_id(feed),
        )
        .selectExpr(
            "id",
            "parent_id",
            """CASE WHEN array_contains(lineage, id) THEN 'own_ancestor'
                    WHEN expected IS NULL THEN 'parent_unpublished'
                    WHEN lineage != expected THEN 'stale' END AS finding""",
            "lineage",
            "expected",
        )
        .where("finding IS NOT NULL")
    )


def recover_edges(published: DataFrame) -> DataFrame:
    """Derive ``child_id, parent_id`` from the latest lineages. Undefined nodes yield no edge."""
    declared = published.where(f"lineage != array('{UNDEFINED}')")
    return declared.select(
        col("id").alias("child_id"), lineage_parent().alias("parent_id")
    )


def compute_lineage_corrections(published: DataFrame) -> DataFrame:
    """Return ``id, old_lineage, lineage`` where the latest lineages conflict with their own edges.

    Only the last element of each lineage is trusted. A parent without a lineage gets a placeholder.
    """
    links = published.selectExpr(
        "id",
        f"IF({_HAS_PARENT}, element_at(lineage, -1), NULL) AS up",
        "lineage AS old_lineage",
        "slice(lineage, -1, 1) AS lineage",
    )
    parents = links.where("up IS NOT NULL").selectExpr("up AS id").distinct()
    placeholders = parents.join(published, "id", "left_anti").selectExpr(
        "id", f"array('{UNDEFINED}') AS lineage"
    )
    resolved = resolve_lineages(
        links.unionByName(placeholders, allowMissingColumns=True)
    )
    return resolved.where("NOT lineage <=> old_lineage")


def audit_memberships(child_feed: DataFrame, published: DataFrame) -> DataFrame:
    """Return children that are not in exactly one child set, that of their published parent."""
    set_parents = (
        memberships(child_feed)
        .groupBy("child_id")
        .agg(
            expr(
                "sort_array(collect_list(parent_id) FILTER (WHERE is_member)) AS set_parents"
            )
        )
    )
    lineage_parents = published.select(
        col("id").alias("child_id"), lineage_parent().alias("lineage_parent")
    )
    return (
        set_parents.join(lineage_parents, "child_id", "left")
        .selectExpr(
            "child_id",
            """CASE WHEN size(set_parents) > 1 THEN 'several_sets'
                    WHEN size(set_parents) = 0 THEN 'no_set'
                    WHEN lineage_parent IS NULL THEN 'unpublished'
                    WHEN set_parents[0] != lineage_parent THEN 'mismatch' END AS finding""",
            "set_parents",
            "lineage_parent",
        )
        .where("finding IS NOT NULL")
    )
